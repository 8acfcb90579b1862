"""Reconcile a table's rows between two data lakes and count differences at table and column level."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    struct,
)

from driftmap.functions.changes import (
    ACTION_COUNTS,
    UNCHANGED,
    classify_group_from_counts,
)
from driftmap.operators.row_diff import TableComparison
from driftmap.schemas import NOT_APPLICABLE


class Reconciliation(NamedTuple):
    """A table's differing rows, row counts per action, and the columns to summarize individually."""

    table_name: str
    differences: DataFrame
    counts: Sequence[int]
    columns: Sequence[str]

    def summary(self, differences: DataFrame) -> DataFrame:
        """Summarize the saved differences as one row for the table and one per column, counted independently."""
        added, deleted, changed, unchanged = (
            lit(count).cast("bigint") for count in self.counts
        )
        column_change_counts = {
            name: count_if(array_contains("changed", name)) for name in self.columns
        }
        summary_structs = [
            struct(lit(name).alias("column_name"), change_count.alias("tally"))
            for name, change_count in (
                {NOT_APPLICABLE: changed} | column_change_counts
            ).items()
        ]
        counts = added, deleted, col("tally"), changed + unchanged - col("tally")
        change_type = (
            classify_group_from_counts() if any(self.counts) else lit(UNCHANGED)
        )
        return (
            differences.agg(array(*summary_structs).alias("rows"))
            .select(lit(self.table_name).alias("table_name"), inline("rows"))
            .withColumns(dict(zip(ACTION_COUNTS, counts)))
            .select(
                "table_name",
                "column_name",
                change_type.alias("change_type"),
                *ACTION_COUNTS,
            )
        )


def reconcile(
    table_name: str,
    new_df: DataFrame | None,
    old_df: DataFrame | None,
    keys: Sequence[str],
    ignore_cols: Collection[str],
) -> Reconciliation:
    """Compare two versions of a table by ``keys``, or by matching identical rows one-to-one if there are no keys.

    A missing side is treated as empty. Unqualified names in ``ignore_cols`` apply to every table;
    ``table.column`` names apply only to that table.
    """
    is_in_both = new_df is not None and old_df is not None
    new_df, old_df = old_df.limit(0) if new_df is None else new_df, (
        new_df.limit(0) if old_df is None else old_df
    )
    ignored_names = {
        name.lower().removeprefix(f"{table_name.lower()}.") for name in ignore_cols
    }
    table_ignore_cols = [
        name
        for name in (*new_df.columns, *old_df.columns)
        if name.lower() in ignored_names
    ]
    comparison = TableComparison(
        new_df, old_df, keys, table_ignore_cols, name=table_name
    )
    differences, *counts = (
        comparison.differences() if keys else comparison.surplus_rows()
    )
    return Reconciliation(
        table_name,
        differences,
        counts,
        comparison.compared if keys and is_in_both else [],
    )
