"""Read UTF-8 or UTF-16 files as numbered lines or whole texts.

Small and gzipped files are streamed by tasks, which number the lines as they go. Spark's built-in readers
handle large files and any that tasks cannot open directly.

The text source splits a file of any size into blocks that are read in parallel, and splits those into
*fragments* at every 0x0A byte, without numbering or decoding them. A fragment's file offset is derived from
the sizes of the preceding blocks. In UTF-8, each fragment is a line. In UTF-16, 0x0A also occurs inside many
other characters, so fragments are rejoined where the offset and adjacent byte show it was not a line feed.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    expr,
    first,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    row_number,
    rtrim,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from driftmap.operators.relational import join_lookup, union_all
from driftmap.scratch import save_with_metrics, stage
from driftmap.session import settings, task_count
from driftmap.sources import file_tasks
from driftmap.sources.listing import DirectScan, FileSet, scan_paths

UTF_8 = "utf-8"
MARKED_UTF_8 = "utf-8-bom"
UTF_16LE = "utf-16le"
UTF_16BE = "utf-16be"

# The byte order mark (BOM) of each encoding. A file without one is read as UTF-8.
_BYTE_ORDER_MARKS = {
    MARKED_UTF_8: codecs.BOM_UTF8,
    UTF_16LE: codecs.BOM_UTF16_LE,
    UTF_16BE: codecs.BOM_UTF16_BE,
}

# Decode invalid bytes as the replacement character, so they corrupt one line instead of failing the job.
_LENIENT_DECODING_CONF = {"spark.sql.legacy.codingErrorAction": "true"}

# In a multi-file text, the line numbers of part n are offset by n times this value.
_LINES_PER_PART = 1 << 40

# Larger files are read in blocks by several tasks, except gzip files, which are not splittable.
STREAMED_FILE_BYTES = 16 << 20

_COMPRESSION_SUFFIX_PATTERN = r"(?i)\.(?:bz2|deflate|gzip|gz|lz4|snappy|zstd?)\z"

_BLOCK_KEY_COLS = ["path", "block"]
_LINE_COLS = ["path", "encoding", "line_no", "line_text"]


def read_text_lines(file_set: FileSet) -> DataFrame:
    """Return one row per line, with the file's columns, ``encoding``, 1-based ``line_no`` and ``line_text``.

    Trailing carriage returns are preserved, as in the line tables. A file with no lines yields one
    row with a null line number and text.
    """
    if not isinstance(file_set.scan, DirectScan):
        return _read_lines_from_blocks(file_set)
    spark = file_set.files.sparkSession
    path = col("path")
    size = col("size")
    is_small = (size <= STREAMED_FILE_BYTES) & ~path.rlike(_COMPRESSION_SUFFIX_PATTERN)
    is_streamed = is_small | path.endswith(file_tasks.GZIP_SUFFIX)
    files_df, n_scanned, n_streamed, streamed_bytes = save_with_metrics(
        file_set.files.join(file_set.scan.listed, "path"),
        count_if(~is_streamed),
        count_if(is_streamed),
        F.sum(when(is_streamed, size)),
    )
    n_partitions = min(
        max(task_count(spark), (streamed_bytes or 0) // STREAMED_FILE_BYTES),
        n_streamed or 1,
    )
    streamed_df = files_df.filter(is_streamed).select(
        *file_set.files.columns, "address"
    )
    line_dfs = [_read_streamed_lines(streamed_df.repartition(n_partitions))]
    if n_scanned:
        scanned_df = files_df.filter(~is_streamed).select(*file_set.files.columns)
        paths = scanned_df.select(path).distinct().toArrow()["path"].to_pylist()
        line_dfs.append(
            _read_lines_from_blocks(
                FileSet(scanned_df, partial(scan_paths, spark, paths))
            )
        )
    return union_all(line_dfs)


def _read_streamed_lines(files_df: DataFrame) -> DataFrame:
    line_fields = StructType.fromDDL("encoding STRING, line_no BIGINT, data BINARY")
    schema = StructType([*files_df.drop("address").schema, *line_fields])
    lines_df = files_df.mapInArrow(
        partial(file_tasks.read_lines, _BYTE_ORDER_MARKS), schema
    )
    return lines_df.withColumn(
        "line_text", make_valid_utf8(col("data").cast("string"))
    ).drop("data")


def _read_lines_from_blocks(file_set: FileSet) -> DataFrame:
    data = col("value").cast("binary")
    # Materialize the fragments to keep their IDs stable. IDs are consecutive within a block.
    fragments_df = stage(
        file_set.scan("text").select(
            "path",
            col("_metadata.file_block_start").alias("block"),
            col("_metadata.file_size").alias("file_size"),
            monotonically_increasing_id().alias("number"),
            data.alias("data"),
            (length(data) + 1).alias("size"),
            substring(data, 1, 2).alias("head"),
            substring(data, -1, 1).alias("tail"),
        )
    )
    is_utf16 = col("encoding").isin(UTF_16LE, UTF_16BE)
    is_empty = col("block").isNull()
    blocks_df, n_utf16, n_empty = save_with_metrics(
        file_set.files.select("path")
        .distinct()
        .join(_compute_block_offsets(fragments_df), "path", "left"),
        count_if(is_utf16),
        count_if(is_empty),
    )
    with_offsets_df = join_lookup(
        fragments_df.drop("file_size"), blocks_df, _BLOCK_KEY_COLS
    )
    line_no = col("fragments_before") + col("number") - col("first_number") + 1
    text = make_valid_utf8(col("data").cast("string"))
    line_dfs = [
        with_offsets_df.filter(~is_utf16)
        .select("path", "encoding", line_no, text)
        .toDF(*_LINE_COLS)
    ]
    if n_utf16:
        bom_only_df = blocks_df.filter(
            is_utf16 & (col("file_size") == len(codecs.BOM_UTF16))
        )
        line_dfs += [
            _decode_utf16_lines(with_offsets_df.filter(is_utf16)),
            bom_only_df.select("path", "encoding"),
        ]
    if n_empty:
        line_dfs.append(_files_without_fragments(file_set, blocks_df.filter(is_empty)))
    enriched_df = join_lookup(union_all(line_dfs), file_set.files, ["path"])
    return enriched_df.select(*file_set.files.columns, *_LINE_COLS[1:])


def read_contents(file_set: FileSet) -> DataFrame:
    """Return the ``path`` and full binary ``content`` of each file."""
    contents_df = file_set.scan("binaryFile").select("path", "content")
    empty_files_df = file_set.files.join(contents_df, "path", "left_anti")
    return contents_df.union(empty_files_df.select("path", lit(b"")))


def decode_contents(contents_df: DataFrame) -> DataFrame:
    """Replace each file's binary ``content`` with its decoded text in ``line_text``."""
    content = col("content")
    text = make_valid_utf8(col("content").cast("string"))
    for encoding, bom in _BYTE_ORDER_MARKS.items():
        decoded = decode(
            substr(content, lit(len(bom) + 1)), encoding.removesuffix("-bom")
        )
        text = when(substring(content, 1, len(bom)) == bom, decoded).otherwise(text)
    with settings(contents_df.sparkSession, _LENIENT_DECODING_CONF):
        return contents_df.withColumn("line_text", text).drop("content")


def number_parts(files_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Treat each key's files as parts of one text and add a 0-based ``part`` index, ordered by path."""
    return stage(
        files_df.withColumn(
            "part", row_number().over(Window.partitionBy(*key_cols).orderBy("path")) - 1
        )
    )


def read_parts(parts: FileSet) -> DataFrame:
    """Read the files from ``number_parts`` as lines, with ``line_no`` unique and increasing across a text's parts."""
    global_line_no = col("part").cast("bigint") * _LINES_PER_PART + coalesce(
        "line_no", lit(0)
    )
    return read_text_lines(parts).withColumn("line_no", global_line_no)


def locate_lines(
    errors_df: DataFrame, parts_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Map a ``line_no`` from ``read_parts`` back to a ``path`` and a line number within that file.

    A row without a line number is assigned the first file of its text, if there is one.
    """
    with_part_df = errors_df.withColumn(
        "part", expr(f"INT(coalesce(line_no, 0) DIV {_LINES_PER_PART})")
    )
    with_path_df = join_lookup(
        with_part_df,
        parts_df.select(*key_cols, "part", "path"),
        [*key_cols, "part"],
        "left",
    )
    return with_path_df.withColumn("line_no", col("line_no") % _LINES_PER_PART).drop(
        "part"
    )


def _compute_block_offsets(fragments_df: DataFrame) -> DataFrame:
    """Return each block's file ``encoding``, ``first_number``, and counts of preceding fragments and bytes."""
    file_window = Window.partitionBy("path").orderBy("block")
    leading_bytes = first("head").over(file_window)
    total_bytes = F.sum("bytes").over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    encoding = (
        when(leading_bytes == _BYTE_ORDER_MARKS[UTF_16LE], UTF_16LE)
        .when(leading_bytes == _BYTE_ORDER_MARKS[UTF_16BE], UTF_16BE)
        # The reader strips the UTF-8 BOM, so it can only be detected as bytes missing from the fragments.
        .when(total_bytes < col("file_size"), MARKED_UTF_8)
        .otherwise(UTF_8)
    )
    blocks_df = fragments_df.groupBy(*_BLOCK_KEY_COLS, "file_size").agg(
        F.min("number").alias("first_number"),
        min_by("head", "number").alias("head"),
        count("*").alias("fragments"),
        F.sum("size").alias("bytes"),
    )
    offsets = [
        _exclusive_running_sum(name, file_window).alias(f"{name}_before")
        for name in ("fragments", "bytes")
    ]
    return blocks_df.select(
        *_BLOCK_KEY_COLS,
        "file_size",
        "first_number",
        encoding.alias("encoding"),
        *offsets,
    )


def _decode_utf16_lines(fragments_df: DataFrame) -> DataFrame:
    """Reassemble and decode UTF-16 lines, where a line feed is 0A 00 or 00 0A at an even offset."""
    is_le = col("encoding") == UTF_16LE
    offset = col("offset")
    size = col("size")
    block_window = Window.partitionBy(*_BLOCK_KEY_COLS).orderBy("number")
    starts_line = (offset % 2 == 1) & (substring("head", 1, 1) == b"\0")
    has_delimiter = offset + size <= col("file_size")
    ends_line = ((offset + size) % 2 == 0) & (col("tail") == b"\0")
    flagged_df = fragments_df.withColumn(
        "offset", col("bytes_before") + _exclusive_running_sum("size", block_window)
    ).withColumn("breaks", when(is_le, starts_line).otherwise(ends_line).cast("int"))
    prior_breaks = _exclusive_running_sum(
        "breaks", Window.partitionBy("path").orderBy("block")
    ).alias("earlier")
    totals_df = (
        flagged_df.groupBy(*_BLOCK_KEY_COLS)
        .agg(F.sum("breaks").alias("breaks"))
        .select(*_BLOCK_KEY_COLS, prior_breaks)
    )
    line_no = (
        col("earlier")
        + _exclusive_running_sum("breaks", block_window)
        + is_le.cast("int") * col("breaks")
        + 1
    )
    restored_bytes = (
        when(has_delimiter, concat("data", lit(b"\n")))
        .otherwise(col("data"))
        .alias("data")
    )

    sorted_fragments = sort_array(collect_list(struct("number", restored_bytes)))[
        "data"
    ]
    line_bytes = unhex(
        array_join(transform(sorted_fragments, lambda fragment: F.hex(fragment)), "")
    )
    # A line starts after the BOM, or after the second byte of a little-endian line feed.
    skip_bytes = when(col("line_no") == 1, 2).otherwise(is_le.cast("int"))
    code_units = substring("data", 1, length("data") - length("data") % 2)
    text = when(is_le, decode(code_units, UTF_16LE)).otherwise(
        decode(code_units, UTF_16BE)
    )
    lines_df = (
        flagged_df.join(totals_df, _BLOCK_KEY_COLS)
        .withColumn("line_no", line_no)
        .groupBy("line_no", "path", "encoding")
        .agg(substr(line_bytes, skip_bytes + 1).alias("data"))
        .filter(length("data") > 0)
    )
    with settings(fragments_df.sparkSession, _LENIENT_DECODING_CONF):
        return lines_df.withColumn("line_text", rtrim(text, lit("\n"))).select(
            *_LINE_COLS
        )


def _files_without_fragments(file_set: FileSet, empty_files_df: DataFrame) -> DataFrame:
    bom_only_df = file_set.scan("binaryFile").filter(
        col("_metadata.file_size") == len(codecs.BOM_UTF8)
    )
    encodings_df = bom_only_df.select("path", lit(MARKED_UTF_8).alias("encoding"))
    return (
        empty_files_df.select("path")
        .join(encodings_df, "path", "left")
        .fillna({"encoding": UTF_8})
    )


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        col_name
    )
