"""Binary shard files written by Spark tasks to one directory and committed through a manifest.

Each file is written to a temporary path and then renamed to a name containing its content hash. This
makes task retries idempotent, and a failed task leaves no partial output visible to readers. The
manifest is published last, and readers open only the files it lists.

File I/O uses PyArrow, which supports local, HDFS, S3, GCS and Azure paths, including mounted ones, and
takes credentials from the environment rather than from Spark. Directories are validated up front.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from driftmap.errors import InvalidInputError
from driftmap.files import list_directory, temporary_folder
from driftmap.sources.listing import resolve_direct_uri

MANIFEST_FILENAME = "manifest.jsonl"
FILE_FIELDS = "file string, bytes long, sha256 string"


class PendingFile:
    """An in-progress output file, hidden from readers until it is published."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._temporary = f"{self._folder}/.{uuid.uuid4().hex}.tmp"
        self._stream = self._files.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append bytes and update the checksum and size."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, filename: str) -> dict:
        """Close the file, rename it to ``filename`` with ``{digest}`` filled in, and return its ``FILE_FIELDS``."""
        self._stream.close()
        filename = filename.format(digest=self._digest.hexdigest()[:12])
        self._files.move(self._temporary, f"{self._folder}/{filename}")
        return {
            "file": filename,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }


def resolve_uncommitted_folder(spark: SparkSession, folder: str) -> str:
    """Return the full URI of an output directory, raising if it has already been committed."""
    if MANIFEST_FILENAME in list_directory(spark, folder):
        raise InvalidInputError(f"{folder} already holds a finished output.")
    with temporary_folder(spark, folder, "_trial"):
        return _resolve_folder_uri(spark, folder)


def commit_manifest(folder: str, entries: Iterable[dict]) -> None:
    """Publish the manifest with one line per file, sorted by filename."""
    manifest = PendingFile(folder)
    for entry in sorted(entries, key=lambda entry: entry["file"]):
        manifest.write(f"{json.dumps(entry)}\n".encode())
    manifest.publish(MANIFEST_FILENAME)


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest entries, add each file's full ``path``, and repartition them evenly across tasks."""
    if MANIFEST_FILENAME not in list_directory(spark, folder):
        raise InvalidInputError(
            f"{folder} has no {MANIFEST_FILENAME}, so it was never finished."
        )
    manifest_df = spark.read.schema(schema).json(
        f"{folder}/{MANIFEST_FILENAME}", mode="FAILFAST"
    )
    with_paths_df = manifest_df.withColumn(
        "path", concat(lit(f"{_resolve_folder_uri(spark, folder)}/"), "file")
    )
    return with_paths_df.repartition(max(1, manifest_df.count()))


def open_manifest_entry(entry: dict) -> pa.NativeFile:
    """Open the file for a manifest entry, raising if its size does not match the manifest."""
    filesystem, path = _resolve_filesystem(entry["path"])
    file = filesystem.open_input_file(path)
    if file.size() != entry["bytes"]:
        raise OSError(
            f"{entry['path']} has {file.size()} bytes, but its manifest lists {entry['bytes']}."
        )
    return file


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    if not (uri := resolve_direct_uri(spark, folder)):
        raise InvalidInputError(
            f"PyArrow cannot open {folder}. Use a local, HDFS, S3, GCS or Azure folder."
        )
    return uri


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
