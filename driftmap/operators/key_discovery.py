"""Discover unique columns and likely foreign keys in a data lake by profiling its values.

To avoid pairwise column joins, the values of all columns are counted in one aggregation, each value is
mapped to the set of unique columns containing it, and those sets are counted per column (Kruse, Papenbrock
and Naumann, "Scaling out the discovery of inclusion dependencies", 2015).
"""

from __future__ import annotations

import graphlib
import logging
from collections.abc import Mapping
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from driftmap.functions.names import column_named
from driftmap.operators.lake import ForeignKey, LakeModel
from driftmap.operators.relational import join_lookup, union_all
from driftmap.scratch import save_with_metrics, stage

_COLUMN_KEY = ["table_name", "column_name"]
_REFERENCED_KEY = ["referenced_table_name", "referenced_column_name"]
_COUNT_COLUMNS = ["row_count", "null_count", "distinct_count"]
_VALUE_COLUMNS = ["number", "text"]

# Length of a hex SHA-256 digest. Strings of at least this many bytes are hashed before the shuffle.
_DIGEST_BYTES = 64


def discover_keys(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    min_inclusion: Fraction,
    min_coverage: Fraction,
) -> DataFrame:
    """Profile every top-level integer or string column and list the unique columns it may reference.

    ``is_key`` marks non-empty columns with no nulls or duplicates. A column's *candidates* are the other key
    columns that contain a nonzero fraction, at least ``min_inclusion``, of its distinct values. They are ranked
    by most ``shared_values``, fewest rows, then name. ``is_proposed`` marks the top candidate if the shared values
    make up at least ``min_coverage`` of that candidate's values. Integers are compared by value regardless of
    width and never match strings. The result has one row per column and candidate, or a single row with null
    candidate fields for a column that has none.
    """
    columns, unpivoted_dfs = [], [
        spark.createDataFrame([], "column INT, number BIGINT, text STRING")
    ]
    for table, df in tables.items():
        fields = [
            field
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
        if fields:
            structs = [
                _to_value_struct(column_id, field)
                for column_id, field in enumerate(fields, start=len(columns))
            ]
            unpivoted_dfs.append(df.select(inline(array(*structs))))
            columns += [(table, field.name) for field in fields]
    value_counts = stage(
        union_all(unpivoted_dfs)
        .groupBy(*_VALUE_COLUMNS, "column")
        .agg(F.count("*").alias("rows"))
    )

    is_null = col("number").isNull() & col("text").isNull()
    frequency = col("rows")
    count_exprs = F.sum(frequency), F.sum(when(is_null, frequency)), count_if(~is_null)
    indexed_columns = [(column_id, *column) for column_id, column in enumerate(columns)]
    profiles, key_ids = save_with_metrics(
        spark.createDataFrame(
            indexed_columns, "column INT, table_name STRING, column_name STRING"
        )
        .join(
            value_counts.groupBy("column")
            .agg(*count_exprs)
            .toDF("column", *_COUNT_COLUMNS),
            "column",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
        .withColumn(
            "is_key",
            (col("distinct_count") == col("row_count")) & (col("row_count") > 0),
        ),
        collect_list(when(col("is_key"), col("column"))),
    )
    targets = profiles.select("column", *_COLUMN_KEY, "row_count").toDF(
        "key", *_REFERENCED_KEY, "key_rows"
    )
    shared_count = col("shared_values")
    rank = col("candidate_rank")
    rank_window = Window.partitionBy("column").orderBy(
        shared_count.desc(), "key_rows", *_REFERENCED_KEY
    )
    candidates = (
        join_lookup(
            _count_overlaps(value_counts.filter(~is_null), key_ids).join(
                profiles, "column"
            ),
            targets,
            ["key"],
        )
        .filter(_meets_min_ratio(shared_count, min_inclusion, "distinct_count"))
        .withColumn(
            "orphan_rows", col("row_count") - col("null_count") - col("shared_rows")
        )
        .withColumn("candidate_rank", row_number().over(rank_window))
        .withColumn(
            "is_proposed",
            (rank == 1) & _meets_min_ratio(shared_count, min_coverage, "key_rows"),
        )
        .select(
            "column", *_REFERENCED_KEY, shared_count, "orphan_rows", rank, "is_proposed"
        )
    )
    return (
        profiles.join(candidates, "column", "left")
        .fillna({"is_proposed": False})
        .drop("column")
    )


def build_proposed_model(profiles: DataFrame, tables: list[str]) -> LakeModel:
    """Build a ``LakeModel`` with a valid load order from the proposed keys.

    A table's primary key is its most referenced unique column. Two unique columns with the same values are
    each proposed as a foreign key to the other, so keys that would create a cycle are skipped. Foreign keys
    on non-unique columns take priority, followed by those with more shared values.
    """
    key_profiles = profiles.filter(
        "(is_key OR is_proposed) AND coalesce(candidate_rank, 1) = 1"
    )
    ranked_profiles = key_profiles.orderBy(
        "is_key", desc("shared_values"), *_COLUMN_KEY
    )
    # Safe to collect on the driver: at most one row per column, regardless of data volume.
    columns: list[Row] = list(ranked_profiles.toLocalIterator())
    model = LakeModel(tables)
    for proposal in (row for row in columns if row.is_proposed):
        key = ForeignKey(*[proposal[name] for name in _COLUMN_KEY + _REFERENCED_KEY])
        candidate_model = replace(model, foreign_keys=[*model.foreign_keys, key])
        try:
            candidate_model.load_waves()
            model = candidate_model
        except graphlib.CycleError:
            logging.getLogger("driftmap").warning(
                "%s is left out, since it would close a cycle.", key.name
            )

    references = [(key.parent, key.parent_column) for key in model.foreign_keys]
    unique_cols = sorted(
        ((row.table_name, row.column_name) for row in columns if row.is_key),
        reverse=True,
    )
    return replace(
        model,
        primary_keys={
            table: [name] for table, name in sorted(unique_cols, key=references.count)
        },
    )


def _to_value_struct(column_id: int, field: StructField) -> Column:
    value = column_named(field.name)
    null = lit(None)
    if isinstance(field.dataType, StringType):
        is_short = octet_length(value) < _DIGEST_BYTES
        number = null
        text = when(is_short, value).otherwise(sha2(value, 256))
    else:
        number, text = value, null
    value_cols = number.cast("bigint").alias("number"), text.cast("string").alias(
        "text"
    )
    return struct(lit(column_id).alias("column"), *value_cols)


def _count_overlaps(value_counts: DataFrame, key_ids: list[int]) -> DataFrame:
    """Count ``shared_values`` and ``shared_rows`` for each overlapping ``column`` and unique ``key``."""
    is_key = expr(f"column IN ({', '.join(map(str, [-1, *key_ids]))})")
    containing_columns = collect_list(struct("column", "rows")).alias("holders")
    containing_keys = sort_array(collect_list(when(is_key, col("column")))).alias(
        "keys"
    )
    return (
        value_counts.groupBy(*_VALUE_COLUMNS)
        .agg(containing_columns, containing_keys)
        .filter((size("keys") > 0) & (size("holders") > 1))
        .select("keys", inline("holders"))
        .groupBy("column", "keys")
        .agg(F.count("*").alias("values"), F.sum("rows").alias("rows"))
        .withColumn("key", explode(array_remove("keys", col("column"))))
        .groupBy("column", "key")
        .agg(F.sum("values").alias("shared_values"), F.sum("rows").alias("shared_rows"))
    )


def _meets_min_ratio(
    shared_count: Column, min_ratio: Fraction, total_col: str
) -> Column:
    min_ratio = Fraction(str(min_ratio))
    shared_decimal, total_decimal = (
        count.cast("decimal(19,0)") for count in (shared_count, col(total_col))
    )
    return shared_decimal * min_ratio.denominator >= total_decimal * min_ratio.numerator
