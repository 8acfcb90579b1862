"""Parquet lake jobs: cataloging, key discovery, schema drift detection, data reconciliation and copying."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftmap.errors import InvalidInputError
from driftmap.files import create_file
from driftmap.operators import partitions
from driftmap.operators.comparison import to_log_rows
from driftmap.operators.key_discovery import discover_keys, build_proposed_model
from driftmap.operators.lake import (
    LakeModel,
    compare_catalogs,
    declare_keys,
    detect_lake_drift,
)
from driftmap.operators.reconciliation import reconcile
from driftmap.operators.relational import union_all
from driftmap.operators.versions import placeholder_version
from driftmap.schemas import RETAIL_TABLES
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.sources.lake import Lake, scan_lake
from driftmap.sources.loading import load_in_dependency_order
from driftmap.sources.output import OutputFolder
from driftmap.sources.report_sets import report_set
from driftmap.sources.reports import (
    ComparisonLog,
    Report,
    write_all_reports,
    write_reports,
)
from driftmap.sources.tables import table_path


def scan_lake_schemas(
    spark: SparkSession, lake_dir: str, model: LakeModel = LakeModel()
) -> DataFrame:
    """Build a column catalog from a lake's files and declared keys, covering all tables by default."""
    return declare_keys(scan_lake(spark, lake_dir, model.tables), model)


def compare_lakes(
    spark: SparkSession,
    new_dir: str,
    old_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    new_tables: Sequence[str] = (),
    old_tables: Sequence[str] = (),
) -> DataFrame:
    """Report which columns and tables differ between two lakes, and write all three reports."""
    scan_tasks = partial(scan_lake, spark, new_dir, new_tables), partial(
        scan_lake, spark, old_dir, old_tables
    )
    pairs_df = stage(compare_catalogs(*run_concurrently(spark, *scan_tasks)))
    log = ComparisonLog.of(
        to_log_rows(pairs_df), spark.range(1).select(*placeholder_version(is_new=True))
    )
    write_all_reports(OutputFolder(spark, output_dir), log, run_time)
    return detect_lake_drift(pairs_df)


def partition_schema_drift(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Find the lake partitions in which a column was added, was dropped or changed type.

    Writes the result to ``PartitionDrift``, the column catalog to ``LakeCatalog``, and columns that differ
    between files in the same partition to ``MixedPartitions``. Reads only Parquet footers, never row data.
    """
    lake = Lake(spark, lake_dir, tables)
    footers_df = lake.footers()
    catalog_df = stage(lake.catalog())
    drift_df, mixed_schema_df = run_concurrently(
        spark,
        lambda: stage(partitions.detect_partition_drift(footers_df)),
        lambda: stage(partitions.find_mixed_schema_partitions(footers_df)),
    )
    reports = {
        "PartitionDrift": Report(
            drift_df, partitions.DRIFT_COLUMNS, partitions.DRIFT_ORDER
        ),
        "LakeCatalog": Report(
            catalog_df, catalog_df.columns, ["table_name", "column_order"]
        ),
        "MixedPartitions": Report(
            mixed_schema_df, mixed_schema_df.columns, mixed_schema_df.columns
        ),
    }
    write_reports(OutputFolder(spark, output_dir), reports, run_time)
    return drift_df.select(*partitions.DRIFT_COLUMNS)


def lake_data_reconciliation(
    spark: SparkSession,
    new_dir: str,
    old_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    model: LakeModel = LakeModel(),
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the rows of each table across two lakes and count the differences per table and column.

    Rows are matched on the table's primary key in ``model``, which must be unique, or one-to-one on full-row
    equality if no key is declared. ``ignore`` lists columns to exclude, as ``table.column`` or as unqualified
    names that apply to every table. Writes the counts to ``Reconciliation`` and each table's mismatched rows,
    with old and new values side by side, to the ``Differences`` lake.
    """
    lakes = run_concurrently(
        spark, *[partial(Lake, spark, lake_dir) for lake_dir in (new_dir, old_dir)]
    )
    table_names = sorted({name for lake in lakes for name in lake.paths})
    if unknown_tables := {*model.tables, *model.primary_keys} - set(table_names):
        raise InvalidInputError(f"Neither lake has {', '.join(sorted(unknown_tables))}")
    if not table_names:
        raise InvalidInputError(f"Found no table in {new_dir} or {old_dir}")

    with report_set(
        OutputFolder(spark, output_dir), ["Reconciliation", "Differences"], run_time
    ) as writer:

        def reconcile_table(name: str) -> DataFrame:
            table_dfs = [
                lake.read(name) if name in lake.paths else None for lake in lakes
            ]
            result = reconcile(
                name, *table_dfs, model.primary_keys.get(name, ()), ignore
            )
            return result.summary(
                writer.write_table(table_path("Differences", name), result.differences)
            )

        summary_df = stage(
            union_all(
                run_concurrently(
                    spark,
                    *[
                        partial(reconcile_table, name)
                        for name in model.tables or table_names
                    ],
                )
            )
        )
        writer.write("Reconciliation", summary_df.orderBy("table_name", "column_name"))
    return summary_df


def discover_lake_keys(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    tables: Sequence[str] = (),
    min_inclusion: Fraction = Fraction(95, 100),
    min_coverage: Fraction = Fraction(80, 100),
) -> DataFrame:
    """Infer unique columns and foreign key candidates from a lake's data, covering all tables by default.

    A column is a foreign key candidate if a unique column contains at least ``min_inclusion`` of its values.
    The top-ranked candidate is proposed if it references at least ``min_coverage`` of the unique column's
    values. Writes the result to the Parquet table ``KeyCandidates`` and the proposals to
    ``ProposedKeys/model.json``, which other jobs can use as their ``model``.
    """
    lake = Lake(spark, lake_dir, tables)
    dfs_by_table = dict(
        zip(
            lake.paths,
            run_concurrently(spark, *[partial(lake.read, name) for name in lake.paths]),
        )
    )
    candidates_df = stage(
        discover_keys(spark, dfs_by_table, min_inclusion, min_coverage)
    )
    model = build_proposed_model(candidates_df, list(dfs_by_table))
    with report_set(
        OutputFolder(spark, output_dir), ["KeyCandidates", "ProposedKeys"], run_time
    ) as writer:
        writer.write_table("KeyCandidates", candidates_df)
        create_file(
            spark, f"{writer.pending('ProposedKeys')}/model.json", model.to_json()
        )
    return candidates_df


def discover_retail_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``discover_lake_keys`` on only the star schema and events tables in a data directory."""
    return discover_lake_keys(spark, data_dir, output_dir, tables=RETAIL_TABLES)


def copy_lake(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    model: LakeModel = LakeModel(),
) -> DataFrame:
    """Copy the model's tables (all tables if it lists none) in dependency order, excluding orphan rows."""
    model_tables = [name for wave in model.load_waves() for name in wave]
    lake = Lake(spark, lake_dir, model_tables if model.tables else ())
    if missing_tables := set(model_tables) - set(lake.paths):
        raise InvalidInputError(
            f"The lake {lake_dir} has no Parquet file for {', '.join(sorted(missing_tables))}"
        )
    dfs_by_table = {name: lake.read(name) for name in lake.paths}
    return load_in_dependency_order(
        dfs_by_table,
        replace(model, tables=list(dfs_by_table)),
        OutputFolder(spark, output_dir),
    )
