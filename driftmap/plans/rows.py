"""Row-level diff and reconciliation jobs for arbitrary Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftmap.operators import row_diff
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.sources.tables import read_table


def compare_tables(
    spark: SparkSession,
    new_path: str,
    old_path: str,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    ignore_case: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compare two tables by key and report changed columns per row, or counts per ``group_by`` group."""
    new_df = spark.read.parquet(new_path)
    old_df = spark.read.parquet(old_path)
    if group_by:
        comparison = row_diff.TableComparison(
            new_df, old_df, keys, ignore, case_sensitive=not ignore_case
        )
        return row_diff.classify_groups(comparison, group_by)
    return row_diff.build_diff_report(
        row_diff.diff_rows(new_df, old_df, keys, ignore, case_sensitive=not ignore_case)
    )


def reconcile_tables(
    spark: SparkSession, new_path: str, old_path: str, partition: str
) -> DataFrame:
    """Reconcile two tables without a key, using one checksum per value of the ``partition`` SQL expression."""
    new_df = spark.read.parquet(new_path)
    old_df = spark.read.parquet(old_path)
    return row_diff.reconcile_partitions(new_df, old_df, partition=expr(partition))


def diff_key_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    keys: Sequence[str] = ("l_orderkey", "l_linenumber"),
) -> DataFrame:
    """Find duplicate keys and their conflicting columns before running a key-based diff."""
    return row_diff.find_duplicate_keys(read_table(spark, data_dir, table), keys)


def row_fingerprint(
    spark: SparkSession,
    data_dir: str,
    table: str = "sys_extended_properties",
    keys: Sequence[str] = (*VERSION_KEY_COLS, "major_id", "minor_id", "property_name"),
    columns: Sequence[str] = ("property_name", "property_value"),
) -> DataFrame:
    """Hash the selected columns of each distinct row and count the rows with the same content."""
    distinct_df = read_table(spark, data_dir, table).distinct()
    return row_diff.fingerprint_rows(distinct_df, columns).select(
        *keys, "fingerprint", "same_content_rows"
    )
