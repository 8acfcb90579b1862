"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, groups with multiple rows are split by a prefix hash, and only the remaining
candidates are compared by a full-text digest. The first two steps use just two numbers per row. A Bloom
filter selects the candidates in a second scan, so finding them does not shuffle any text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from driftmap.llm.staging import settle
from driftmap.llm.words import clean_text
from driftmap.operators.bloom import BloomFilter
from driftmap.operators.relational import join_lookup
from driftmap.scratch import save_with_metrics

PREFIX_CHARS = 256


def content_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the UTF-8 text after lowercasing ASCII letters."""
    return sha2(_ascii_lower(text), 256)


def find_exact_duplicates(
    documents: DataFrame, *extra_cols: Column, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group the rows of ``documents`` (``doc_id``, ``text``) that have identical text, ignoring ASCII case.

    Returns each row's ``doc_id``, its group's ``keep_id`` (the largest id) and ``group_size``, a ``kept``
    flag marking the one row retained per group, and the ``extra_cols`` expressions.

    Null text is treated as empty, and invalid UTF-8 bytes as the replacement character. Text is never
    truncated. Null ids sort first. Duplicate rows are all counted, and exactly one row is kept when
    several share the largest id. Other columns are ignored, and empty input returns an empty result.
    """
    rank = struct("doc_id", monotonically_increasing_id().alias("row")).alias("rank")
    digest = when(
        _is_duplicate_candidate(documents, prefix_chars),
        unhex(content_digest(clean_text())),
    )
    aliased_cols = [column.alias(f"carried_{i}") for i, column in enumerate(extra_cols)]
    rows = settle(documents.select(rank, digest.alias("digest"), *aliased_cols))

    candidates = rows.filter(col("digest").isNotNull())
    groups = settle(
        candidates.groupBy("digest").agg(
            F.max("rank").alias("best"), count("*").alias("size")
        )
    )
    singletons = rows.filter(col("digest").isNull()).withColumns(
        {"best": col("rank"), "size": lit(1)}
    )
    extra_names = documents.select(*extra_cols).columns
    return singletons.unionByName(join_lookup(candidates, groups, ["digest"])).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("rank.row") == col("best.row")).alias("kept"),
        *[col(f"carried_{i}").alias(name) for i, name in enumerate(extra_names)],
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps from each group, with all its columns.

    Only duplicate candidates are shuffled, and each task emits at most one row per group.
    """
    is_candidate = _is_duplicate_candidate(documents, prefix_chars)
    max_id_row = max_by(struct("*"), struct("doc_id")).alias("best")
    deduplicated = (
        documents.filter(is_candidate)
        .groupBy(content_digest(clean_text()))
        .agg(max_id_row)
    )
    return documents.filter(~is_candidate).union(deduplicated.select("best.*"))


def _is_duplicate_candidate(documents: DataFrame, prefix_chars: int) -> Column:
    """Build a predicate for rows that share their length and prefix with another row, with rare false positives."""
    length = octet_length(clean_text()).alias("length")
    prefix_hash = xxhash64(
        _ascii_lower(substring(clean_text(), 1, prefix_chars))
    ).alias("prefix")
    signatures = settle(documents.select(length, prefix_hash))

    def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)

    same_length = join_lookup(
        signatures,
        settle(find_duplicate_keys(signatures, "length")),
        ["length"],
        "left_semi",
    )
    same_prefix = find_duplicate_keys(same_length, "length", "prefix").select(
        xxhash64("length", "prefix").alias("hash")
    )
    bloom_filter = BloomFilter(*save_with_metrics(same_prefix, count("*"), save=settle))
    return bloom_filter.might_contain(xxhash64(length, prefix_hash))


def _ascii_lower(text: Column) -> Column:
    # lower() is much faster than translate() but also changes non-ASCII letters, so use it only on ASCII text.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)
