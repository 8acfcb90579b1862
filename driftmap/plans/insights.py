"""Jobs for near-duplicate detection, sketch-based estimation and prediction."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lower, size, struct

from driftmap.operators import predictions, sketches
from driftmap.operators.catalog import columns_in_scope
from driftmap.operators.export import DEFAULT_SCOPE, Scope
from driftmap.operators.relational import join_lookup
from driftmap.operators.similarity import minhash_similarity_join, exact_similarity_join
from driftmap.operators.versions import get_latest_versions, successive_comparisons
from driftmap.schemas import TABLE_JOIN_KEYS, TABLE_KEY_COLS, VERSION_KEY_COLS
from driftmap.sources.output import OutputFolder
from driftmap.sources.tables import read_export, read_input


def similar_tables(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(4, 5),
    min_columns: int = 5,
) -> DataFrame:
    """Find tables within a version that have near-identical column names, such as backups and staging copies."""
    export = read_export(spark, data_dir)
    column_sets_df = (
        export.relation("sys_columns")
        .groupBy(*TABLE_JOIN_KEYS)
        .agg(collect_set(lower("column_name")).alias("tokens"))
        .filter(size("tokens") >= min_columns)
        .join(export.tables, TABLE_KEY_COLS, "left_semi")
        .withColumnRenamed("object_id", "item")
    )
    rename_map = {
        "item": "object_id",
        "other_item": "other_object_id",
        "shared": "shared_columns",
    }
    return exact_similarity_join(
        column_sets_df, VERSION_KEY_COLS, threshold
    ).withColumnsRenamed(rename_map)


def similar_databases(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(7, 10),
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Find databases whose latest schemas are near-duplicates, as candidates for comparison."""
    export = read_export(spark, data_dir)
    latest_tables_df = join_lookup(
        export.tables,
        get_latest_versions(export.relation("sys_tables")),
        VERSION_KEY_COLS,
    )
    name_cols = [
        lower(name).alias(name) for name in ("schema_name", "table_name", "column_name")
    ]
    columns_df = export.distinct("sys_columns", *TABLE_KEY_COLS, "column_name")
    tokens_df = columns_in_scope(columns_df, latest_tables_df, scope).select(
        col("database_id").alias("item"), struct(*name_cols).alias("token")
    )
    rename_map = {
        "item": "database_id",
        "other_item": "other_database_id",
        "shared": "shared_columns",
    }
    return minhash_similarity_join(tokens_df, threshold).withColumnsRenamed(rename_map)


def approx_distinct_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct column definitions."""
    return sketches.estimate_distinct_definitions_by_month(
        read_input(spark, data_dir, "snapshot_docs")
    )


def approx_version_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the similarity of consecutive snapshots from compact signatures in ``version_signatures``.

    Signatures stored by earlier runs are included, so their snapshots do not need to be read again.
    """
    store = OutputFolder(spark, output_dir).store(
        "version_signatures", VERSION_KEY_COLS
    )
    store.replace(
        sketches.build_version_signatures(read_input(spark, data_dir, "snapshot_docs"))
    )
    signatures_df = store.read()
    return sketches.estimate_similarity(
        signatures_df, successive_comparisons(signatures_df)
    )


def foreign_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each column is to be a foreign key, to find undeclared dependencies."""
    return predictions.score_foreign_keys(read_export(spark, data_dir))


def table_change_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each table is to be altered or dropped in the next version."""
    return predictions.predict_table_change_risk(read_export(spark, data_dir))
