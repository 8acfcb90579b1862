"""Track schema changes across catalog export versions using ids, which are stable across renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from driftmap.functions.digests import group_digest
from driftmap.functions.names import format_bracketed_name
from driftmap.operators.export import CatalogExport
from driftmap.operators.relational import join_lookup, union_all
from driftmap.operators.versions import build_version_sequence
from driftmap.schemas import (
    TABLE_JOIN_KEYS,
    COLUMN_KEY_COLS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
    VERSIONED_RELATION_SCHEMAS,
)
from driftmap.scratch import stage
from driftmap.session import task_count

# The exported fields that define a column, excluding its key.
DEFINITION_COLUMNS = [
    "column_name",
    "system_type_id",
    "user_type_id",
    "max_length",
    "num_precision",
    "num_scale",
    "is_nullable",
]

# Schema of the current-columns table. A row's version is the latest one merged for its database.
CURRENT_COLUMNS_SCHEMA = f"""
    {VERSIONED_RELATION_SCHEMAS["sys_columns"]},
    inserted_version_no INT, changed_version_no INT, update_count BIGINT"""

# The column metadata fields that determine whether two versions have the same schema.
SCHEMA_IDENTITY_COLUMNS = [
    "schema_name",
    "table_name",
    "column_name",
    "data_type_with_size",
    "is_nullable",
]


def find_retained_tables(export: CatalogExport) -> DataFrame:
    """Return tables that also exist in the previous version, with ``old_name`` and ``new_name``."""
    tables = join_lookup(
        export.tables,
        build_version_sequence(export.relation("sys_tables")),
        VERSION_KEY_COLS,
    )
    named_tables = tables.withColumn(
        "new_name", format_bracketed_name("schema_name", "table_name")
    )
    return (
        _with_last_seen_version(
            named_tables, ["object_id"], col("new_name"), "old_name"
        )
        .filter(col("last_seen_no") == col("previous_version_no"))
        .select(*TABLE_KEY_COLS, "previous_version_no", "old_name", "new_name")
    )


def detect_renames_by_id(export: CatalogExport) -> DataFrame:
    """Return tables and columns with the same id as in the previous version but a different name."""
    tables = find_retained_tables(export)
    is_renamed = col("old_name") != col("new_name")
    # Versions with no exported tables are skipped, so their columns must be excluded too.
    columns = (
        join_lookup(
            export.columns,
            export.distinct("sys_tables", *VERSION_KEY_COLS),
            VERSION_KEY_COLS,
            "left_semi",
        )
        .withColumnRenamed("column_name", "new_name")
        .transform(
            _with_last_seen_version,
            ["object_id", "column_id"],
            col("new_name"),
            "old_name",
        )
        .filter(is_renamed)
        .withColumnRenamed("last_seen_no", "previous_version_no")
        .transform(
            join_lookup, tables, [*TABLE_KEY_COLS, "previous_version_no"], "left_semi"
        )
    )
    renames = [
        tables.filter(is_renamed).withColumn("kind", lit("table")),
        columns.select(
            *COLUMN_KEY_COLS, "old_name", "new_name", lit("column").alias("kind")
        ),
    ]
    return union_all(renames).select(
        *VERSION_KEY_COLS,
        "kind",
        "object_id",
        "column_id",
        "old_name",
        "new_name",
        (lower("old_name") == lower("new_name")).alias("case_only"),
    )


def find_altered_tables(export: CatalogExport) -> DataFrame:
    """Return retained tables whose columns differ in any way from the previous version."""
    columns = export.columns
    digests = columns.groupBy(*TABLE_JOIN_KEYS).agg(
        group_digest(columns.select("column_id", *DEFINITION_COLUMNS).schema).alias(
            "digest"
        )
    )
    previous_digests = digests.withColumnsRenamed(
        {"version_no": "previous_version_no", "digest": "old_digest"}
    )
    return (
        find_retained_tables(export)
        .join(digests, TABLE_KEY_COLS, "left")
        .join(
            previous_digests,
            ["database_id", "previous_version_no", "object_id"],
            "left",
        )
        .filter(~col("digest").eqNullSafe(col("old_digest")))
        .select(*TABLE_KEY_COLS)
    )


def get_unmerged_exports(exported: DataFrame, current: DataFrame) -> DataFrame:
    """Return exported columns from versions newer than their database's latest version in ``current``.

    Each row includes ``previous_version_no`` (merged or pending) and the count of pending ``later_versions``.
    """
    high_water_marks = current.groupBy("database_id").agg(
        F.max("version_no").alias("merged_no")
    )
    newest_first_window = Window.partitionBy("database_id").orderBy(desc("version_no"))
    pending_versions = (
        join_lookup(
            exported.select(*VERSION_KEY_COLS).distinct(),
            high_water_marks,
            ["database_id"],
            "left",
        )
        .filter(col("merged_no").isNull() | (col("version_no") > col("merged_no")))
        .select(
            *VERSION_KEY_COLS,
            coalesce(lead("version_no").over(newest_first_window), "merged_no").alias(
                "previous_version_no"
            ),
            (row_number().over(newest_first_window) - 1).alias("later_versions"),
        )
    )
    return join_lookup(exported, stage(pending_versions), VERSION_KEY_COLS)


def merge_exports(
    current: DataFrame, exported: DataFrame, is_target_version: Column
) -> DataFrame:
    """Merge rows from ``get_unmerged_exports`` and return each database's new current columns.

    The input may contain duplicates. The result is equivalent to applying inserts, updates and deletes
    version by version, up to the one matching ``is_target_version``. Stored rows are treated as the first
    entry in each column's history, so any number of pending versions takes one shuffle and one sort.
    """
    databases = stage(exported.select("database_id").distinct())
    history = union_all(
        [join_lookup(current, databases, ["database_id"], "left_semi"), exported]
    )
    history_window = Window.partitionBy(
        "database_id", "object_id", "column_id"
    ).orderBy("version_no")
    version = col("version_no")
    definition = struct(*DEFINITION_COLUMNS)
    is_retained = (col("last_seen_no") == col("previous_version_no")).eqNullSafe(True)
    is_update = is_retained & (definition != col("old_definition"))
    update_increment = coalesce("update_count", is_update.cast("bigint"))
    events = (
        history.repartition(
            task_count(history.sparkSession), "database_id", "object_id"
        )
        .withColumn("is_repeat", lag(version).over(history_window).eqNullSafe(version))
        .filter(~col("is_repeat"))
        .transform(
            _with_last_seen_version,
            ["object_id", "column_id"],
            definition,
            "old_definition",
        )
        .withColumns(
            {
                "inserted_version_no": F.max(
                    coalesce("inserted_version_no", when(~is_retained, version))
                ).over(history_window),
                "changed_version_no": F.max(
                    coalesce(
                        "changed_version_no", when(~is_retained | is_update, version)
                    )
                ).over(history_window),
                "all_updates": F.sum(update_increment).over(history_window),
            }
        )
    )
    updates_before_insert = when(
        ~is_retained, col("all_updates") - coalesce("update_count", lit(0))
    )
    return (
        events.withColumn(
            "update_count",
            col("all_updates") - F.max(updates_before_insert).over(history_window),
        )
        .filter(is_target_version)
        .select(*current.columns)
    )


def group_identical_schemas(column_metadata: DataFrame) -> DataFrame:
    """Hash each version's distinct column metadata, ignoring case, and group versions by digest."""
    lowercase_cols = [lower(name).alias(name) for name in SCHEMA_IDENTITY_COLUMNS]
    entries = column_metadata.select(*VERSION_KEY_COLS, *lowercase_cols).distinct()
    digests = entries.groupBy(*VERSION_KEY_COLS).agg(
        group_digest(entries.select(*SCHEMA_IDENTITY_COLUMNS).schema).alias(
            "schema_digest"
        )
    )
    first_version = F.min(struct(*VERSION_KEY_COLS))
    groups = digests.groupBy("schema_digest").agg(
        first_version["database_id"].alias("first_database_id"),
        first_version["version_no"].alias("first_version_no"),
        count("*").alias("version_count"),
        count_distinct("database_id").alias("database_count"),
    )
    return join_lookup(digests, groups, ["schema_digest"]).select(
        *VERSION_KEY_COLS, *groups.columns
    )


def _with_last_seen_version(
    rows: DataFrame, ids: list[str], value: Column, name: str
) -> DataFrame:
    """Add the latest prior version with the same ``ids`` as ``last_seen_no``, and its ``value`` as ``name``."""
    history_window = Window.partitionBy("database_id", *ids).orderBy("version_no")
    return rows.withColumns(
        {
            "last_seen_no": lag("version_no").over(history_window),
            name: lag(value).over(history_window),
        }
    )
