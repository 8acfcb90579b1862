"""Aggregate comparison log records into table-level and log-level summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    size,
    sort_array,
    split,
    struct,
    when,
)

from driftmap.functions.changes import (
    ACTIONS,
    CHANGED,
    DELETED,
    UNCHANGED,
    count_actions,
    classify_group_from_counts,
    classify_group_change,
)
from driftmap.functions.names import format_bracketed_list, format_bracketed_name
from driftmap.operators.comparison import RANK_ATTRIBUTE
from driftmap.operators.relational import join_lookup, union_all, with_dense_rank
from driftmap.schemas import NO_CHANGED_COLUMNS, NOT_APPLICABLE, VERSION_KEY_COLS
from driftmap.scratch import stage

TABLE_METADATA_COLS = [
    "TableHierarchy",
    "TableCreatedOn",
    "TableUpdatedOn",
    "MetadataExtractedOn",
]
DETAIL_COLS = [
    *VERSION_KEY_COLS,
    "FullTableName",
    "SchemaName",
    "TableName",
    "ChangeType",
    *TABLE_METADATA_COLS,
    "ChangedColumns",
]
SUMMARY_COLS = [*VERSION_KEY_COLS, "Action", "TableName", "ColumnName", "Statistics"]

# Nulls sort first: a log's totals precede its tables, and a table's counts precede its columns.
SUMMARY_SORT_COLS = [
    *VERSION_KEY_COLS,
    "table_position",
    "log_position",
    "action_position",
]
DETAIL_SORT_COLS = [*VERSION_KEY_COLS, "table_position"]

_LOG_TABLE_KEY_COLS = [*VERSION_KEY_COLS, "schema_key", "table_key"]


def is_rank_shift() -> Column:
    """Check whether the table's load rank is the only change in a log row."""
    only_rank_changed = col("ChangedColumns").eqNullSafe(f"[{RANK_ATTRIBUTE}]")
    return (col("Action") == CHANGED) & only_rank_changed


def summarize_tables(records_df: DataFrame) -> DataFrame:
    """Return one row per log and table, with ``DETAIL_COLS`` and a count for each action.

    The table's name casing, rank and timestamps come from its first record.
    """
    first_record = min_by(
        struct("schema_name", "table_name", *TABLE_METADATA_COLS), "log_position"
    )
    changed_column = when(
        col("Action") == CHANGED, struct("log_position", "column_name")
    )
    return (
        _with_table_key(records_df)
        .groupBy(*_LOG_TABLE_KEY_COLS)
        .agg(
            first_record.alias("first"),
            F.min("log_position").alias("table_position"),
            sort_array(collect_list(changed_column))["column_name"].alias("changes"),
            *count_actions(col("Action")),
        )
        .withColumns(
            {
                "FullTableName": format_bracketed_name(
                    "first.schema_name", "first.table_name"
                ),
                "SchemaName": col("first.schema_name"),
                "TableName": col("first.table_name"),
                "ChangeType": classify_group_from_counts(),
                "ChangedColumns": coalesce(
                    format_bracketed_list("changes"), lit(NO_CHANGED_COLUMNS)
                ),
                **{name: col("first")[name] for name in TABLE_METADATA_COLS},
            }
        )
        .drop("first", "changes")
    )


def count_tables(tables_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Count the summarized tables by change type for each log in ``logs_df``."""
    combined_df = union_all(
        [
            tables_df.select(*VERSION_KEY_COLS, "ChangeType"),
            logs_df.select(*VERSION_KEY_COLS),
        ]
    )
    return combined_df.groupBy(*VERSION_KEY_COLS).agg(*count_actions(col("ChangeType")))


def table_change_counts(tables_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return four summary rows per log: added, deleted, changed and unchanged table counts, even if zero."""
    return _unpivot_action_counts(
        count_tables(tables_df, logs_df),
        "Table",
        lit(NOT_APPLICABLE).alias("TableName"),
    )


def column_change_counts(tables_df: DataFrame) -> DataFrame:
    """Return summary rows with column counts by action for each table present in both versions.

    Added, deleted and changed counts are always included; the unchanged count is omitted when zero.
    """
    matched_tables_df = tables_df.filter(col("ChangeType").isin(CHANGED, UNCHANGED))
    table_name = col("FullTableName").alias("TableName")
    return _unpivot_action_counts(
        matched_tables_df, "Columns", table_name, col("table_position")
    ).filter((col("Statistics") > 0) | ~col("Action").endswith(UNCHANGED))


def attribute_change_counts(records_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return one summary row per changed column, counting its changed attributes, including the hash."""
    changed_df = _with_table_key(records_df.filter(col("Action") == CHANGED))
    table_lookup_df = tables_df.select(
        *_LOG_TABLE_KEY_COLS, "FullTableName", "table_position"
    )
    attribute_count = size(split(coalesce("ChangedColumns", lit("")), ","))
    return join_lookup(changed_df, table_lookup_df, _LOG_TABLE_KEY_COLS).select(
        *VERSION_KEY_COLS,
        lit(f"Columns {CHANGED}").alias("Action"),
        col("FullTableName").alias("TableName"),
        format_bracketed_name("column_name").alias("ColumnName"),
        attribute_count.cast("bigint").alias("Statistics"),
        "table_position",
        "log_position",
    )


def consolidated_summary(
    records_df: DataFrame, tables_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Union the table, column and attribute summary rows, including ``SUMMARY_SORT_COLS``."""
    return union_all(
        [
            table_change_counts(tables_df, logs_df),
            column_change_counts(tables_df),
            attribute_change_counts(records_df, tables_df),
        ]
    )


def classify_tables(change_log_df: DataFrame) -> DataFrame:
    """Classify each document in the output of ``build_change_log``, with and without load rank shifts."""
    counts_df = change_log_df.groupBy(
        *VERSION_KEY_COLS, lower("FileName").alias("file_name")
    ).agg(
        *count_actions(when(~is_rank_shift(), col("Action"))),
        count_if(is_rank_shift()).alias("rank_only"),
    )
    count_cols = ["added", "deleted", "changed", "rank_only", "unchanged"]
    added, deleted, changed, rank_only, unchanged = map(col, count_cols)
    return counts_df.select(
        *VERSION_KEY_COLS,
        "file_name",
        classify_group_change(added, deleted, changed + rank_only, unchanged).alias(
            "change_type"
        ),
        classify_group_change(added, deleted, changed, unchanged + rank_only).alias(
            "structural_change_type"
        ),
        *count_cols,
    )


def build_rollout_steps(tables_df: DataFrame) -> DataFrame:
    """Build each log's rollout steps: additions and changes (parents first), then drops (children first)."""
    is_drop = col("ChangeType") == DELETED
    rank = col("TableHierarchy")
    sort_keys = (
        is_drop,
        is_drop & rank.isNull(),
        when(is_drop, -rank.cast("bigint")).otherwise(rank),
    )
    table_cols = [*VERSION_KEY_COLS, "FullTableName", "ChangeType", "TableHierarchy"]
    affected_tables_df = stage(
        tables_df.filter(col("ChangeType") != UNCHANGED).select(*table_cols)
    )
    steps_df = with_dense_rank(
        affected_tables_df, "rollout_step", VERSION_KEY_COLS, *sort_keys
    )
    step_keys = [*VERSION_KEY_COLS, "rollout_step"]
    step_sizes_df = steps_df.groupBy(*step_keys).agg(count("*").alias("tables_in_step"))
    return join_lookup(steps_df, step_sizes_df, step_keys).select(
        *table_cols, "rollout_step", "tables_in_step"
    )


def _with_table_key(records_df: DataFrame) -> DataFrame:
    return records_df.withColumns(
        {"schema_key": lower("schema_name"), "table_key": lower("table_name")}
    )


def _unpivot_action_counts(
    counts_df: DataFrame, action_prefix: str, *passthrough_cols: Column
) -> DataFrame:
    """Unpivot each row's four action counts into four summary rows."""
    action_structs = [
        struct(
            lit(position).alias("action_position"),
            lit(f"{action_prefix} {action}").alias("Action"),
            col(action.lower()).alias("Statistics"),
        )
        for position, action in enumerate(ACTIONS)
    ]
    column_placeholder = lit(NOT_APPLICABLE).alias("ColumnName")
    return counts_df.select(
        *VERSION_KEY_COLS,
        *passthrough_cols,
        column_placeholder,
        inline(array(*action_structs)),
    )
