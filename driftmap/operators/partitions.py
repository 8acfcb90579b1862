"""Catalog the columns of partitioned tables and detect schema drift between consecutive partitions.

A *files* DataFrame has each file's ``table_name`` and its ``folder`` relative to the table root. A *footers*
DataFrame adds the file's ``path``, ``modified`` time, ``row_count`` and stored ``columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from driftmap.functions.changes import differs
from driftmap.functions.column_types import format_yes_no
from driftmap.functions.paths import (
    infer_partition_type,
    parse_partition_values,
    cast_partition_value,
)
from driftmap.operators.pairs import latest_per_side, newest, with_differences
from driftmap.operators.relational import join_lookup, latest_per_key, with_dense_rank
from driftmap.scratch import stage

DRIFT_ORDER = ["table_name", "partition_no", "column_order", "column_name"]
DRIFT_COLUMNS = [
    "table_name",
    "partition_name",
    "column_name",
    "is_partition_column",
    "data_type",
    "previous_data_type",
    "action",
    "row_count",
]

_PARTITION_KEY = ["table_name", "partition_values", "partition_name"]
_FILE_RECENCY_ORDER = ["modified", "path"]


def describe_folders(files: DataFrame) -> DataFrame:
    """Return ``folder_columns``, ``partition_values`` and ``partition_name`` for each partition folder.

    As in Spark, a partition column's type is inferred from its values across the whole table. Folders with
    equivalent values, such as ``month=02`` and ``month=2``, belong to the same partition.
    """
    column_keys = ["table_name", "column_key"]
    raw_values = (
        files.select("table_name", "folder")
        .distinct()
        .select(
            "*",
            posexplode(parse_partition_values(col("folder"))).alias("level", "part"),
        )
        .select(
            "table_name",
            "folder",
            "level",
            "part.*",
            lower("part.column_name").alias("column_key"),
        )
    )
    inferred_types = raw_values.groupBy(*column_keys).agg(
        infer_partition_type(col("value")).alias("data_type")
    )
    typed_value = cast_partition_value(col("value"), col("data_type")).alias("typed")
    levels = sort_array(
        collect_list(struct("level", "column_name", "data_type", typed_value))
    )

    def format_path_segment(level: Column) -> Column:
        return concat(
            level["column_name"],
            lit("="),
            coalesce(level["typed"]["text"], lit("null")),
        )

    return (
        join_lookup(raw_values, inferred_types, column_keys)
        .groupBy("table_name", "folder")
        .agg(
            levels.alias("folder_columns"),
            levels["typed"].alias("partition_values"),
            array_join(transform(levels, format_path_segment), "/").alias(
                "partition_name"
            ),
        )
    )


def with_folder_columns(footers: DataFrame, folders: DataFrame) -> DataFrame:
    """Add each file's partition and append the partition columns to its stored ``columns``.

    As in Spark, a column present in both the file and the partition path keeps its position in the file
    schema but uses the partition column's type.
    """
    file_cols = col("columns")
    partition_cols = col("folder_columns")

    def matches_name(column: Column):
        return lambda other: lower(other["column_name"]) == lower(column["column_name"])

    def to_partition_column(level: Column) -> Column:
        flags = [
            lit(True).alias(name) for name in ("is_nullable", "is_partition_column")
        ]
        return struct(
            *[level[name].alias(name) for name in ("column_name", "data_type")], *flags
        )

    def resolve_file_column(column: Column) -> Column:
        level = get(F.filter(partition_cols, matches_name(column)), 0)
        data_column = column.withField("is_partition_column", lit(False))
        return when(level.isNull(), data_column).otherwise(to_partition_column(level))

    path_only_cols = transform(
        F.filter(partition_cols, lambda level: ~exists(file_cols, matches_name(level))),
        to_partition_column,
    )
    columns = concat(
        transform(file_cols, resolve_file_column), coalesce(path_only_cols, array())
    )
    return (
        join_lookup(footers, folders, ["table_name", "folder"], "left")
        .withColumns(
            {
                "columns": columns,
                "partition_values": coalesce("partition_values", array()),
            }
        )
        .drop("folder_columns")
        .fillna({"partition_name": ""})
    )


def build_column_catalog(footers: DataFrame) -> DataFrame:
    """Return the columns of each table's latest file. Expects the output of ``with_folder_columns``."""
    latest_files = latest_per_key(footers, ["table_name"], _FILE_RECENCY_ORDER)
    return _explode_columns(latest_files, "table_name").withColumn(
        "is_nullable", format_yes_no(col("is_nullable"))
    )


def detect_partition_drift(footers: DataFrame) -> DataFrame:
    """Compare each non-empty partition's schema with the previous one's, returning a row per column in either.

    Partitions are ordered by their typed values, outermost level first and nulls first. Each partition's
    schema comes from its latest file, and columns are matched case-insensitively. ``action`` is null for a
    table's first partition.
    """
    files = footers.select(
        *_PARTITION_KEY,
        *_FILE_RECENCY_ORDER,
        "columns",
        col("row_count").alias("file_rows"),
    )
    partitions = latest_per_key(
        files,
        _PARTITION_KEY,
        _FILE_RECENCY_ORDER,
        F.sum("file_rows").alias("row_count"),
    )
    partitions = stage(partitions.filter(col("row_count") > 0))
    order_cols = col("partition_values"), col("partition_name")
    partitions = stage(
        with_dense_rank(partitions, "partition_no", ["table_name"], *order_cols)
    )

    join_keys = ["table_name", "partition_no"]
    column_struct = struct(
        "column_name", "column_order", "data_type", "is_partition_column"
    )
    pairs = (
        _explode_columns(partitions, *join_keys)
        .withColumn("is_new", explode(lit([True, False])))
        .withColumn("partition_no", col("partition_no") + (~col("is_new")).cast("int"))
        .groupBy(*join_keys, lower("column_name"))
        .agg(*latest_per_side(column_struct, col("column_order")))
        .transform(
            with_differences,
            {"data_type": differs(col("new.data_type"), col("old.data_type"))},
        )
    )
    return pairs.join(partitions, join_keys).select(
        *join_keys,
        "partition_name",
        *[
            newest(name).alias(name)
            for name in ("column_name", "column_order", "is_partition_column")
        ],
        "new.data_type",
        col("old.data_type").alias("previous_data_type"),
        when(col("partition_no") > 1, col("action")).alias("action"),
        "row_count",
    )


def find_mixed_schema_partitions(footers: DataFrame) -> DataFrame:
    """Return the column and data type combinations that appear in only some of a partition's files."""
    file_aggs = F.sum("files").alias("files"), F.min("example_path").alias(
        "example_path"
    )
    file_schemas = footers.groupBy(*_PARTITION_KEY, "columns").agg(
        count("*").alias("files"), F.min("path").alias("example_path")
    )
    file_counts = file_schemas.groupBy(*_PARTITION_KEY).agg(
        F.sum("files").alias("files_in_partition")
    )
    variants = (
        file_schemas.select("*", inline("columns"))
        .groupBy(*_PARTITION_KEY, lower("column_name"), "data_type")
        .agg(F.min("column_name").alias("column_name"), *file_aggs)
    )
    output_cols = [
        "column_name",
        "data_type",
        "files",
        "files_in_partition",
        "example_path",
    ]
    mismatches = join_lookup(variants, file_counts, _PARTITION_KEY).filter(
        col("files") < col("files_in_partition")
    )
    return mismatches.select("table_name", "partition_name", *output_cols)


def _explode_columns(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    return files.select(
        *passthrough_cols, posexplode("columns").alias("index", "column")
    ).select(
        *passthrough_cols,
        "column.column_name",
        (col("index") + 1).alias("column_order"),
        *[
            f"column.{name}"
            for name in ("data_type", "is_nullable", "is_partition_column")
        ],
    )
