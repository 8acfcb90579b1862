"""Store web pages as sharded, compressed WARC files that are byte-for-byte reproducible on any cluster.

Records are sorted by URL. Spark's built-in range partitioning resamples on every run, so this module
computes range boundaries from a deterministic, hash-based sample of the pages. Each range rolls over
to a new file based on compressed size, and ``shard_files`` commits the files.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from driftmap.llm.shard_files import (
    FILE_FIELDS,
    PendingFile,
    commit_manifest,
    open_manifest_entry,
    read_manifest,
    resolve_uncommitted_folder,
)
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from driftmap.operators.relational import join_lookup

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SAMPLES_PER_RANGE = 20
_HEADER_BYTES = 500
_READ_BYTES = 8 << 20
_PAYLOAD_KEY = ["sha1", "checksum", "size"]
_MANIFEST_SCHEMA = f"{FILE_FIELDS}, n_pages long"
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 29,
    range_bytes: int = 1 << 31,
    min_ranges: int = 16,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes a ``response`` and the rest become ``revisit`` records, whose payloads are dropped before
    the sort. Files roll over before exceeding ``file_bytes``, unless a single record exceeds it. Pages
    are partitioned into at least ``min_ranges`` ranges, targeting ``range_bytes`` each before compression.

    A null ``html`` is written as an empty payload, and payloads are never split across records. A null
    or empty URL is read back as null, and spaces and control characters in URLs are percent-encoded.
    A null id is treated as the smallest. Duplicate rows are written once, extra columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = pages_df.sparkSession
    folder = resolve_uncommitted_folder(spark, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
        xxhash64(payload).alias("checksum"),
        length(payload).cast("long").alias("size"),
    )
    metadata_df = settle(records_df.drop("payload").distinct())

    page_key = struct("page_id", "url")
    originals_df = settle(
        metadata_df.where(col("size") >= min_revisit_bytes)
        .groupBy(*_PAYLOAD_KEY)
        .agg(F.max(page_key).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )

    def join_originals(df: DataFrame) -> DataFrame:
        joined_df = join_lookup(df, originals_df, _PAYLOAD_KEY, "left")
        return joined_df.withColumn(
            "original", when(col("original") != page_key, col("original"))
        )

    bounds = _compute_range_bounds(join_originals(metadata_df), range_bytes, min_ranges)
    date = f"{captured_at.replace(tzinfo=captured_at.tzinfo or UTC).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest_df = (
        join_originals(records_df)
        .withColumn(
            "payload", when(col("original").isNull(), col("payload")).otherwise(b"")
        )
        .withColumn("range", _assign_range(_sort_key(), bounds))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("range", _sort_key(), "url", *_PAYLOAD_KEY)
        .mapInArrow(partial(_write_ranges, folder, date, file_bytes), _MANIFEST_SCHEMA)
    )
    commit_manifest(folder, [entry.asDict() for entry in settle(manifest_df).collect()])
    return read_manifest(spark, folder, _MANIFEST_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from a committed folder, streaming each file and verifying record digests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload, ``payload`` (responses
    only), and the source ``file``.
    """
    return read_manifest(spark, folder, _MANIFEST_SCHEMA).mapInArrow(
        _read_files, from_arrow_schema(_PAGE_SCHEMA)
    )


def _sort_key() -> Column:
    """Build a sort key from the URL and page id, so that a heavily skewed URL can span multiple ranges."""
    return format_string("%s %020d", coalesce("url", lit("")), "page_id")


def _compute_range_bounds(
    metadata_df: DataFrame, range_bytes: int, min_ranges: int
) -> list[str]:
    """Return boundary keys for ranges of roughly equal size. Collects a small sample per range to the driver."""
    record_bytes = (
        when(col("original").isNull(), col("size")).otherwise(0) + _HEADER_BYTES
    )
    total = metadata_df.agg(F.sum(record_bytes)).first()[0]
    interval = num_partitions_for(
        total,
        max(min_ranges, num_partitions_for(total, range_bytes)) * _SAMPLES_PER_RANGE,
    )
    sample_df = metadata_df.where(
        pmod(xxhash64("page_id", "url"), interval) < record_bytes
    )
    keys = sorted(key for key, in sample_df.select(_sort_key()).distinct().collect())
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _assign_range(key: Column, bounds: list[str]) -> Column:
    @arrow_udf("int")
    def find_range_ids(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            np.array(bounds, object), keys.to_numpy(zero_copy_only=False), "right"
        )
        return pa.array(range_ids, pa.int32())

    return find_range_ids(key)


def _write_ranges(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    distinct_pages = (
        page
        for page, _ in itertools.groupby(
            row for batch in batches for row in batch.to_pylist()
        )
    )
    for range_id, range_pages in itertools.groupby(
        distinct_pages, lambda page: page["range"]
    ):
        records = (build_page_record(page, date) for page in range_pages)
        record, part = next(records), 0
        while record:
            name = f"pages-{range_id:06d}-{part:04d}"
            file = PendingFile(folder)
            n_pages = 0
            file.write(build_warcinfo_record(name, date))
            while record and (not n_pages or file.size + len(record) <= file_bytes):
                file.write(record)
                record, n_pages = next(records, None), n_pages + 1
            entry = file.publish(f"{name}-{{digest}}.warc.gz")
            yield pa.RecordBatch.from_pylist([entry | {"n_pages": n_pages}])
            part += 1


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            pa.CompressedInputStream(open_manifest_entry(entry), "gzip"), 1 << 20
        ) as stream:
            buffer, buffered_bytes = [], 0
            for page in read_pages(stream):
                buffer.append(page | {"file": entry["file"]})
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _READ_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
