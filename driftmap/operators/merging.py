"""Three-way schema merge that applies a baseline's later changes to the databases copied from it.

The common *ancestor* is a copy's first snapshot, i.e. the baseline at the time it was copied. If a column
still matches the ancestor on one side, the change from the other side can be applied without conflict.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, max_by, struct, when

from driftmap.functions.changes import ADDED, CHANGED, DELETED, UNCHANGED
from driftmap.operators.comparison import (
    ATTRIBUTES,
    HASH_ATTRIBUTE,
    RANK_ATTRIBUTE,
    join_documents_by_version,
)
from driftmap.operators.snapshots import explode_records
from driftmap.operators.versions import baseline_comparisons, source_version

ANCESTOR, COPY, BASELINE = SIDES = ("ancestor", "copy", "baseline")
AGREED = "agreed"
TAKE_BASELINE = "take_baseline"
KEEP_COPY = "keep_copy"
CONFLICT = "conflict"

MERGE_KEY = ["database_id", "baseline_id", "file_key", "field_key"]


def merge_with_baselines(documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge each copied database with its baseline, returning one row per copy and column found on any side.

    Each row contains a record for each of the ``SIDES`` (null if that side lacks the column), the
    ``copy_action`` and ``baseline_action`` relative to the ancestor, the ``resolution``, and the ``merged``
    record. Columns are resolved independently and as whole records; conflicts keep the copy's record.
    Hashes and load ranks are excluded from the comparison.
    """
    first_versions = documents.groupBy("database_id").agg(
        F.min("version_no").alias("first_version_no")
    )
    versions = {
        ANCESTOR: source_version("database_id", "first_version_no"),
        COPY: source_version("database_id", "version_no"),
        BASELINE: source_version("previous_database_id", "previous_version_no"),
    }
    sides = array(
        *[
            struct(*version, lit(side).alias("side"))
            for side, version in versions.items()
        ]
    )
    copies = baseline_comparisons(documents, registry).join(
        first_versions, "database_id"
    )
    side_versions = copies.select(
        "database_id", col("previous_database_id").alias("baseline_id"), inline(sides)
    )

    records = explode_records(
        join_documents_by_version(documents, side_versions).repartition(
            "file_key", "database_id"
        )
    )
    record = struct(
        *[name for name in records.columns if name not in (*MERGE_KEY, "side")]
    )
    latest_record_aggs = [
        max_by(record, when(col("side") == side, col("list_position"))).alias(side)
        for side in SIDES
    ]
    resolution = (
        when(_sides_match(COPY, BASELINE), AGREED)
        .when(col("copy_action") == UNCHANGED, TAKE_BASELINE)
        .when(col("baseline_action") == UNCHANGED, KEEP_COPY)
        .otherwise(CONFLICT)
    )
    merged = when(col("resolution") == TAKE_BASELINE, col(BASELINE)).otherwise(
        col(COPY)
    )
    return (
        records.groupBy(*MERGE_KEY)
        .agg(*latest_record_aggs)
        .withColumns(
            {f"{side}_action": _classify_side_action(side) for side in (COPY, BASELINE)}
        )
        .withColumn("resolution", resolution)
        .withColumn("merged", merged)
    )


def get_merged_records(merge_result: DataFrame) -> DataFrame:
    """Return the full record of each column present in a copy after the merge."""
    merged_records = merge_result.filter(col("merged").isNotNull())
    return merged_records.select("database_id", "baseline_id", "resolution", "merged.*")


def merge_conflicts(merge_result: DataFrame) -> DataFrame:
    """Return the columns with conflicting changes, including their ancestor, copy and baseline records."""
    conflicts = merge_result.filter(col("resolution") == CONFLICT)
    return conflicts.select(
        *_aliased_merge_key(), "copy_action", "baseline_action", *SIDES
    )


def summarize_merge(merge_result: DataFrame) -> DataFrame:
    """Return each column's merge resolution and its resulting data type, including size."""
    result_cols = (
        col("merged").isNotNull().alias("in_merged"),
        "merged.data_type_with_size",
    )
    return merge_result.select(
        *_aliased_merge_key(),
        "copy_action",
        "baseline_action",
        "resolution",
        *result_cols,
    )


def _aliased_merge_key() -> list[Column]:
    aliases = ["database_id", "baseline_id", "file_name", "full_field_name"]
    return [col(key).alias(name) for key, name in zip(MERGE_KEY, aliases)]


def _sides_match(left: str, right: str) -> Column:
    diff_conditions = [
        attr.differs(left, right)
        for attr in ATTRIBUTES
        if attr.name not in (HASH_ATTRIBUTE, RANK_ATTRIBUTE)
    ]
    return (isnull(left) == isnull(right)) & ~reduce(operator.or_, diff_conditions)


def _classify_side_action(side: str) -> Column:
    change_type = (
        when(isnull(ANCESTOR), ADDED).when(isnull(side), DELETED).otherwise(CHANGED)
    )
    return when(_sides_match(side, ANCESTOR), UNCHANGED).otherwise(change_type)
