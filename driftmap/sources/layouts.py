"""Read tables whose schema or partition layout has evolved over time.

A single Spark scan fails if a column changed type or a partition level was added. It also silently skips
files written before the table was partitioned and files in non-partition subfolders. This module scans
each *layout* separately, which avoids a shuffle and preserves partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json
from pyspark.sql.types import DataType, StructField, StructType

from driftmap.files import literally
from driftmap.functions.alignment import align_field, common_type, get_field_type
from driftmap.functions.names import column_named
from driftmap.functions.paths import parse_partition_values, partition_base
from driftmap.operators.relational import union_all
from driftmap.scratch import stage
from driftmap.session import run_concurrently


def read_with_merged_schema(table_path: str, footers: DataFrame) -> DataFrame:
    """Read all rows of a table, given its file footers as returned by ``with_folder_columns``.

    Columns from the latest file come first, and missing columns are filled with nulls. Types are widened
    losslessly across files, falling back to string. As with any scan, the driver lists the paths.
    """
    spark = footers.sparkSession
    folder = col("folder")
    layout_key = struct(
        "columns", "base", parse_partition_values(folder)["column_name"].alias("levels")
    )
    files = stage(
        footers.withColumn("base", partition_base(folder)).select(
            "path",
            "modified",
            "columns",
            "base",
            sha2(to_json(layout_key), 256).alias("digest"),
        )
    )
    grouped_paths = (
        files.select("digest", "path")
        .toArrow()
        .group_by("digest")
        .aggregate([("path", "list")])
    )
    paths_by_digest = dict(
        zip(grouped_paths["digest"].to_pylist(), grouped_paths["path_list"].to_pylist())
    )
    layouts = (
        files.groupBy("digest", "columns", "base")
        .agg(F.max(struct("modified", "path")).alias("newest"))
        .withColumn("fixed", parse_partition_values(col("base")))
    )
    sorted_layouts = sorted(
        layouts.toLocalIterator(), key=lambda layout: layout.newest, reverse=True
    )
    scans = [
        partial(_scan, spark, table_path, layout, paths_by_digest[layout.digest])
        for layout in sorted_layouts
    ]
    return _union_by_name(run_concurrently(spark, *scans))


def _scan(
    spark: SparkSession, table_path: str, layout: Row, paths: Sequence[str]
) -> DataFrame:
    """Read the files of one layout, using the table-wide type of each partition column."""
    patterns = sorted(map(literally, paths))
    file_schema = spark.read.parquet(patterns[0]).schema
    column_types = {
        name: (
            DataType.fromDDL(type_name)
            if is_partition_col
            else file_schema[name].dataType
        )
        for name, type_name, _, is_partition_col in layout.columns
    }
    # Spark does not discover partitions above basePath, so add their values as literals.
    partition_literals = {
        name: lit(value).cast(column_types[name]) for name, value in layout.fixed
    }
    schema = StructType(
        [
            StructField(name, dtype)
            for name, dtype in column_types.items()
            if name not in partition_literals
        ]
    )
    df = (
        spark.read.schema(schema)
        .option("basePath", table_path + layout.base)
        .parquet(*patterns)
    )
    return df.select(
        *[
            partition_literals.get(name, column_named(name)).alias(name)
            for name in column_types
        ]
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by case-insensitive column name, casting each value once to its ``common_type``."""
    canonical_names: dict[str, str] = {}
    for name in (name for df in dfs for name in df.columns):
        canonical_names.setdefault(name.lower(), name)
    merged_schema = StructType()
    for name in canonical_names.values():
        merged_schema.add(
            name, reduce(common_type, [get_field_type(df.schema, name) for df in dfs])
        )

    def align_schema(df: DataFrame) -> DataFrame:
        aligned_cols = [
            align_field(col("row"), name, df.schema, merged_schema).alias(name)
            for name in merged_schema.names
        ]
        return df.select(struct("*").alias("row")).select(*aligned_cols)

    return union_all([align_schema(df) for df in dfs])
