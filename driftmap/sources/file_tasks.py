"""Executor-side file I/O for cases Spark's sources cannot handle: Parquet footers, hidden files, many small files.

Each row has a file's user-facing ``path`` and the ``address`` that PyArrow opens. This module imports
nothing from the package and is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import json
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

PARQUET_MAGIC = b"PAR1"
GZIP_SUFFIX = ".gz"

# Approximate output batch size, including a fixed per-row overhead for the key columns.
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 512

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_COLUMN_STRUCT = pa.struct(
    {"column_name": pa.string(), "data_type": pa.string(), "is_nullable": pa.bool_()}
)

# Spark has no unsigned types and reads each as the next wider signed type.
_UNSIGNED_TYPES = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}

FOOTER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified": pa.int64(),
        "row_count": pa.int64(),
        "columns": pa.list_(_COLUMN_STRUCT),
    }
)


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores a file or folder with this name when reading a table."""
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )


def can_open(address: str) -> bool:
    """Return whether PyArrow supports the URI scheme and the path exists and is accessible."""
    try:
        file_system, location = _resolve_filesystem(address)
        return file_system.get_file_info(location).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def make_folder(address: str) -> None:
    """Create a folder and any missing parents."""
    file_system, location = _resolve_filesystem(address)
    file_system.create_dir(location)


def open_folders(
    recursive: bool, entries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each entry flagged ``may_be_folder`` into its contents, skipping hidden folders."""
    for batch in entries:
        yield batch.filter(pc.invert(batch["may_be_folder"]))
        folders = batch.filter(batch["may_be_folder"]).to_pylist()
        children = (
            entry for folder in folders for entry in _list_entries(folder, recursive)
        )
        for chunk in itertools.batched(children, _BATCH_BYTES // _ROW_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def read_whole(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each file in full, replacing its ``address`` with its binary ``content``."""

    def read_file(address: str) -> Iterator[tuple]:
        with _open_input_file(address) as file:
            yield (file.read(),)

    return _flat_map_files(files, read_file, content=pa.binary())


def read_lines(
    marks: Mapping[str, bytes], files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file's lines as ``line_no`` and UTF-8 ``data``, detecting ``encoding`` from the byte order mark.

    An empty file still produces one row. Files are streamed, so they can be of any size.
    """

    def read_file(address: str) -> Iterator[tuple]:
        with _stream(address) as file:
            head, line_no = file.peek(), None
            encoding = next(
                (name for name, bom in marks.items() if head.startswith(bom)), "utf-8"
            )
            file.read(len(marks.get(encoding, b"")))
            lines = (
                file
                if encoding.startswith("utf-8")
                else _transcode_lines(file, encoding)
            )
            for line_no, line in enumerate(lines, start=1):
                yield encoding, line_no, line.removesuffix(b"\n")
            if line_no is None:
                yield encoding, None, None

    return _flat_map_files(
        files, read_file, encoding=pa.string(), line_no=pa.int64(), data=pa.binary()
    )


def read_csv_records(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each CSV file into one row per record, with a zero-based ``record_no`` and its ``fields``."""

    def read_file(address: str) -> Iterator[tuple]:
        with io.TextIOWrapper(
            _stream(address), "utf-8", "replace", newline="\n"
        ) as file:
            yield from enumerate(filter(None, csv.reader(file, strict=True)))

    csv.field_size_limit(2**31 - 1)
    return _flat_map_files(
        files, read_file, record_no=pa.int64(), fields=pa.list_(pa.string())
    )


def read_footers(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each Parquet footer into a ``FOOTER_SCHEMA`` row, from ``tail`` if present, else from ``address``."""

    def read_footer(entry: dict) -> dict | None:
        with (
            pa.BufferReader(entry["tail"])
            if "tail" in entry
            else _open_input_file(entry["address"])
        ) as file:
            if file.read(len(PARQUET_MAGIC)) != PARQUET_MAGIC:
                return None
            try:
                footer = pq.read_metadata(file)
            except (pa.ArrowException, OSError) as error:
                raise OSError(f"The footer of {entry['path']} is damaged") from error
        fields = footer.schema.to_arrow_schema()
        columns = [
            (field.name, dtype, field.nullable)
            for field, dtype in zip(fields, _infer_spark_types(footer))
        ]
        return entry | {"row_count": footer.num_rows, "columns": columns}

    for batch in files:
        yield pa.RecordBatch.from_pylist(
            list(filter(None, map(read_footer, batch.to_pylist()))), FOOTER_SCHEMA
        )


def write_files(
    staging_dir: str, lines: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the ``data`` of sorted rows to their ``address``, gzip-compressed if it ends in ``.gz``.

    Each address must belong to a single task. Files are written to ``staging_dir`` first,
    so a retried task replaces each one atomically.
    """

    def gzip_blocks(blocks: Iterable[bytes]) -> Iterator[bytes]:
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
        yield from map(compressor.compress, blocks)
        yield compressor.flush()

    for address, file_rows in itertools.groupby(
        _iter_rows(lines, "address", "data"), lambda row: row[0]
    ):
        blocks = (data for _, data in file_rows)
        _move_file(
            _write_temp_file(
                staging_dir,
                gzip_blocks(blocks) if address.endswith(GZIP_SUFFIX) else blocks,
            ),
            address,
        )
    yield from ()


def write_parts(
    header: str, staging_dir: str, records: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a header and the ``data`` of sorted rows to their final ``address`` or to their ``part`` file.

    Only a task's first and last files can span tasks, so only those are written as parts for ``concat_parts``.
    """
    pending_move = None
    files = itertools.groupby(
        _iter_rows(records, "address", "part", "data"), lambda row: row[:2]
    )
    for index, ((address, part), file_rows) in enumerate(files):
        if pending_move:
            _move_file(*pending_move)
        temp_address = _write_temp_file(
            staging_dir,
            itertools.chain([header.encode()], (row[-1] for row in file_rows)),
        )
        pending_move = temp_address, address if index else part
    if pending_move:
        _move_file(temp_address, part)
    yield from ()


def concat_parts(targets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each target's ``parts`` under a single header (``heading``), unless its ``address`` exists.

    The file is assembled in the staging directory (the ``workshop`` column), so it is published atomically.
    """

    def iter_blocks(header: bytes, folder: str) -> Iterator[bytes]:
        yield header
        file_system, location = _resolve_filesystem(folder)
        parts = file_system.get_file_info(FileSelector(location, allow_not_found=True))
        for path in sorted(part.path for part in parts):
            with file_system.open_input_file(path) as file:
                file.seek(len(header))
                while block := file.read(1 << 20):
                    yield block

    for address, header, parts_dir, staging_dir in _iter_rows(
        targets, "address", "heading", "parts", "workshop"
    ):
        file_system, location = _resolve_filesystem(address)
        if not file_system.get_file_info(location).is_file:
            _move_file(
                _write_temp_file(staging_dir, iter_blocks(header.encode(), parts_dir)),
                address,
            )
    yield from ()


def _iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in names))
    )


def _write_temp_file(folder: str, blocks: Iterable[bytes]) -> str:
    """Write ``blocks`` to a hidden temporary file and return its address. Readers ignore it until it is moved."""
    address = f"{folder}/.{uuid.uuid4().hex}"
    file_system, location = _resolve_filesystem(address)
    with file_system.open_output_stream(location, None, 1 << 16) as file:
        for block in blocks:
            file.write(block)
    return address


def _move_file(source_address: str, address: str) -> None:
    file_system, location = _resolve_filesystem(address)
    file_system.create_dir(location.rpartition("/")[0])
    file_system.move(_resolve_filesystem(source_address)[1], location)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(address, safe=":/@").replace("s3a://", "s3://", 1))


def _open_input_file(address: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(address)
    return file_system.open_input_file(location)


def _stream(address: str) -> io.BufferedReader:
    file_system, location = _resolve_filesystem(address)
    compression = "gzip" if address.endswith(GZIP_SUFFIX) else None
    return io.BufferedReader(
        file_system.open_input_stream(location, compression), 1 << 16
    )


def _transcode_lines(file: io.BufferedReader, encoding: str) -> Iterator[bytes]:
    # The decoder is never flushed, so a partial character at the end of a truncated file is dropped.
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    remainder = b""
    while block := file.read(1 << 20):
        *complete_lines, remainder = (remainder + decoder.decode(block).encode()).split(
            b"\n"
        )
        yield from complete_lines
    if remainder:
        yield remainder


def _flat_map_files(
    files: Iterable[pa.RecordBatch],
    read_file: Callable[[str], Iterable[tuple]],
    **output_types: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``address`` with the rows read from it. The large payload must be each row's last value."""
    for batch in files:
        addresses, passthrough = batch["address"].to_pylist(), batch.drop_columns(
            "address"
        )
        for chunk in _chunk_rows(
            (i, *row)
            for i, address in enumerate(addresses)
            for row in read_file(address)
        ):
            file_indices, *values = zip(*chunk)
            columns = [
                *passthrough.take(list(file_indices)).columns,
                *map(pa.array, values, output_types.values()),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough.schema.names, *output_types]
            )


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _ROW_BYTES + len(row[-1] or ())
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _list_entries(folder: dict, recursive: bool) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(folder["address"])
    root = file_system.get_file_info(location)
    entries = (
        [root]
        if root.is_file
        else file_system.get_file_info(FileSelector(location, recursive=recursive))
    )
    for entry in entries:
        relative_path = entry.path[len(location) :]
        folders = (
            relative_path.split("/")[:-1] if entry.is_file else relative_path.split("/")
        )
        if (entry.is_file or not recursive) and not any(map(is_hidden, folders)):
            path_fields = {
                name: folder[name] + relative_path for name in ("path", "address")
            }
            yield path_fields | {
                "may_be_folder": not entry.is_file,
                "modified": entry.mtime_ns,
                "size": entry.size,
            }


def _infer_spark_types(footer: pq.FileMetaData) -> list[str]:
    """Infer the Spark SQL type of each column from a Parquet footer."""
    schema_json = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY)
    if schema_json:
        return [
            field.dataType.simpleString()
            for field in StructType.fromJson(json.loads(schema_json))
        ]
    legacy_timestamps = {
        leaf.path for leaf in footer.schema if leaf.physical_type == "INT96"
    }

    def to_spark_type(field: pa.Field) -> str:
        if field.name in legacy_timestamps:
            return "timestamp"
        try:
            return from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
        except TypeError:
            return _UNSIGNED_TYPES.get(str(field.type), str(field.type))

    return [to_spark_type(field) for field in footer.schema.to_arrow_schema()]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
