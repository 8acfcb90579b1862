"""Schema evolution analysis across snapshots: column history, breaking changes and rename detection.

Each function takes snapshot documents and reads only the record fields that it needs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lower,
    max_by,
    min_by,
    transform,
    when,
)

from driftmap.functions.changes import CHANGED, DELETED, select_flagged_names
from driftmap.functions.column_types import is_narrower
from driftmap.operators.comparison import match_documents, match_snapshots
from driftmap.operators.pairs import newest
from driftmap.operators.relational import join_lookup, join_tiled
from driftmap.operators.similarity import exact_similarity_join
from driftmap.operators.snapshots import (
    flatten_columns,
    format_hash,
    prune_record_fields,
)
from driftmap.operators.versions import successive_comparisons, build_version_sequence
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import stage


def build_column_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per column and run of consecutive versions with the same hash."""
    column_key_cols = ["database_id", "file_key", "field_key"]
    window = Window.partitionBy(*column_key_cols).orderBy("version_no")
    is_consecutive = lag("version_no").over(window) == col("previous_version_no")
    same_hash = lag("sha256_hash").over(window) == col("sha256_hash")
    in_next_version = lead("version_no").over(window) == col("next_version_no")
    ended_by = when(in_next_version, CHANGED).when(
        col("next_version_no").isNotNull(), DELETED
    )
    return (
        prune_record_fields(documents, ["sha256_hash", "data_type_with_size"])
        .transform(join_lookup, build_version_sequence(documents), VERSION_KEY_COLS)
        .transform(flatten_columns)
        .withColumn("sha256_hash", format_hash(col("sha256_hash")))
        .withColumns(
            {
                "continues": (is_consecutive & same_hash).eqNullSafe(True),
                "ended_by": ended_by,
            }
        )
        .withColumn(
            "from_version_no",
            F.max(when(~col("continues"), col("version_no"))).over(window),
        )
        .groupBy(*column_key_cols, "from_version_no")
        .agg(
            max_by("next_version_no", "version_no").alias("until_version_no"),
            count("*").alias("version_count"),
            F.min("sha256_hash").alias("sha256_hash"),
            min_by("data_type_with_size", "version_no").alias("data_type_with_size"),
            max_by("ended_by", "version_no").alias("ended_by"),
        )
        .withColumnsRenamed({"file_key": "file_name", "field_key": "full_field_name"})
    )


def detect_breaking_changes(documents: DataFrame) -> DataFrame:
    """Find changes that can break readers or loads, with one row per column and triggered rule."""
    new_type, old_type = _lowercase_field_pair("data_type")
    new_nullable, old_nullable = _lowercase_field_pair("is_nullable")
    new_unique, old_unique = _lowercase_field_pair("is_unique")
    rules = {
        "dropped": col("new").isNull(),
        "type_changed": new_type != old_type,
        "narrowed": (new_type == old_type)
        & is_narrower(*_lowercase_field_pair("data_type_with_size")),
        "now_required": (old_nullable == "yes") & (new_nullable == "no"),
        "key_changed": new_unique != old_unique,
    }
    pairs = _match_successive_versions(
        documents, "data_type", "data_type_with_size", "is_nullable", "is_unique"
    )
    return pairs.select(
        *VERSION_KEY_COLS,
        col("file_key").alias("file_name"),
        col("field_key").alias("full_field_name"),
        explode(select_flagged_names(rules)).alias("rule"),
    )


def count_type_transitions(documents: DataFrame) -> DataFrame:
    """Count the occurrences and affected databases of each data type transition, including size changes."""
    new_type, old_type = _lowercase_field_pair("data_type_with_size")
    counts = (
        _match_successive_versions(documents, "data_type_with_size")
        .filter(new_type != old_type)
        .groupBy(old_type.alias("old_type"), new_type.alias("new_type"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct("database_id").alias("database_count"),
        )
    )
    # Window partitions stay small: one row per type pair, regardless of how many columns changed.
    old_type_total = F.sum("transition_count").over(Window.partitionBy("old_type"))
    return counts.withColumn(
        "share_of_old_type", col("transition_count") / old_type_total
    )


def find_column_rename_candidates(documents: DataFrame) -> DataFrame:
    """Pair deleted and added columns of the same table that match on ordinal position, data type and size."""
    join_keys = [*VERSION_KEY_COLS, "file_name", "column_order", "sized_type"]
    unmatched = stage(
        _match_successive_versions(documents, "column_order", "data_type_with_size")
        .filter(col("new").isNull() | col("old").isNull())
        .select(
            *VERSION_KEY_COLS,
            col("file_key").alias("file_name"),
            newest("column_order").alias("column_order"),
            lower(newest("data_type_with_size")).alias("sized_type"),
            col("old.full_field_name").alias("old_field_name"),
            col("new.full_field_name").alias("new_field_name"),
        )
    )
    deleted = unmatched.select(*join_keys, "old_field_name").dropna()
    added = unmatched.select(*join_keys, "new_field_name").dropna()
    return join_tiled(deleted, added, join_keys).select(
        *VERSION_KEY_COLS,
        "file_name",
        "old_field_name",
        "new_field_name",
        "column_order",
    )


def find_table_rename_candidates(
    documents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair deleted and added tables in each comparison whose column name similarity meets ``threshold``."""
    pruned_documents = prune_record_fields(documents, ["column_name"])
    column_names = transform(
        newest("column_list")["column_name"], lambda name: lower(name)
    )
    unmatched = stage(
        match_documents(pruned_documents, successive_comparisons(documents))
        .filter(col("new").isNull() | col("old").isNull())
        .select(
            *VERSION_KEY_COLS,
            col("file_key").alias("item"),
            array_distinct(array_compact(column_names)).alias("tokens"),
            col("old").isNull().alias("is_added"),
        )
    )
    deleted = unmatched.filter(~col("is_added"))
    added = unmatched.filter("is_added")
    renames = {
        "item": "old_file_name",
        "other_item": "new_file_name",
        "shared": "shared_columns",
    }
    return exact_similarity_join(
        deleted, VERSION_KEY_COLS, threshold, others=added
    ).withColumnsRenamed(renames)


def _match_successive_versions(documents: DataFrame, *fields: str) -> DataFrame:
    return match_snapshots(
        prune_record_fields(documents, fields), successive_comparisons(documents)
    )


def _lowercase_field_pair(field: str) -> tuple[Column, Column]:
    return lower(col("new")[field]), lower(col("old")[field])
