"""Key filters and range predicates for data skipping, for any number of lookup keys."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    desc,
    expr,
    grouping_id,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DateType, IntegralType, StringType, StructField

from driftmap.functions.names import column_named, quote_identifier
from driftmap.operators.relational import join_lookup

# Maximum number of ranges in a predicate. Spark pushes each one down to the Parquet reader.
MAX_RANGES = 128

# Types that have Parquet min/max statistics and round-trip losslessly through strings.
_RANGED_TYPES = (IntegralType, StringType, DateType)


def build_range_predicate(keys_df: DataFrame) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges that covers every key in ``keys_df``.

    Scans of a table sorted by the keys skip all files, row groups and pages outside the ranges. Ranges use
    the finest granularity within the limit: one per key, or else one per key prefix, such as one name range
    per database. Adjacent values share a range only if the first column alone has too many distinct values.
    """
    key_fields = [
        field for field in keys_df.schema if isinstance(field.dataType, _RANGED_TYPES)
    ]
    if not key_fields:
        return lit(True)
    columns = [column_named(field.name) for field in key_fields]
    rollup_df = keys_df.rollup(*columns).agg(
        grouping_id().alias("_coarseness"), _column_bounds(columns)
    )
    coarsest_rows = rollup_df.orderBy(desc("_coarseness")).take(
        len(key_fields) * MAX_RANGES + 2
    )
    rows_by_level = [
        list(rows)
        for _, rows in itertools.groupby(coarsest_rows, lambda row: row["_coarseness"])
    ]
    levels = list(
        itertools.takewhile(lambda rows: len(rows) <= MAX_RANGES, rows_by_level[1:])
    )
    if not levels and rows_by_level[1:]:
        partitioned_df = (
            keys_df.select(columns[0])
            .distinct()
            .repartitionByRange(MAX_RANGES, columns[0])
        )
        levels = [
            partitioned_df.groupBy(spark_partition_id())
            .agg(_column_bounds(columns[:1]))
            .take(MAX_RANGES)
        ]
    return expr(
        _balanced_or_sql([_range_sql(key_fields, row["_spans"]) for row in levels[-1]])
        if levels
        else "false"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``."""
    join_key = null_safe_key(keys_df.columns)
    matched_df = join_lookup(
        df.select("*", join_key),
        keys_df.select(join_key).distinct(),
        ["_key"],
        "left_semi",
    )
    return matched_df.drop("_key")


def null_safe_key(key_cols: Sequence[str]) -> Column:
    """Pack the key columns into a ``_key`` struct so that nulls compare as equal."""
    return struct(*map(column_named, key_cols)).alias("_key")


def _column_bounds(columns: Sequence[Column]) -> Column:
    def compute_bounds(column: Column) -> Column:
        low, high = (
            F.hex(agg_func(column).cast("string")) for agg_func in (F.min, F.max)
        )
        return struct(
            low.alias("low"),
            high.alias("high"),
            bool_or(column.isNull()).alias("has_null"),
        )

    return array(*map(compute_bounds, columns)).alias("_spans")


def _range_sql(key_fields: Sequence[StructField], key_bounds: Sequence[Row]) -> str:
    def build_condition(field: StructField, bounds: Row) -> str:
        name = quote_identifier(field.name)
        low, high = (
            f"CAST(STRING(X'{bound}') AS {field.dataType.simpleString()})"
            for bound in bounds[:2]
        )
        in_range = (
            f"{name} = {low}"
            if low == high
            else f"{name} >= {low} AND {name} <= {high}"
        )
        return _balanced_or_sql(
            [in_range] * (bounds.low is not None)
            + [f"{name} IS NULL"] * bounds.has_null
        )

    return " AND ".join(map(build_condition, key_fields, key_bounds))


def _balanced_or_sql(conditions: Sequence[str]) -> str:
    """Build a balanced ``OR`` tree to limit recursion depth in the planner and the Parquet reader."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or_sql(conditions[:mid])} OR {_balanced_or_sql(conditions[mid:])})"
        if mid
        else conditions[0]
    )
