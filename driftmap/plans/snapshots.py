"""Jobs that read and compare stored snapshots and track schema evolution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
)

from driftmap.operators import (
    comparison,
    evolution,
    merging,
    snapshots,
    summaries,
    versions,
)
from driftmap.operators.pairs import is_matched, newest
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.sources.ingestion import save_corrupt_documents
from driftmap.sources.json_documents import read_document_lines
from driftmap.sources.output import OutputFolder
from driftmap.sources.reports import ComparisonLog, write_log
from driftmap.sources.tables import read_input


def inspect_snapshot_files(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    skip: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Summarize each document in a JSON Lines directory, writing corrupt ones to ``damaged_documents``."""
    documents, corrupt_documents, _ = read_document_lines(spark, snapshot_dir, skip)
    save_corrupt_documents(
        OutputFolder(spark, output_dir), corrupt_documents, strict=strict
    )
    return documents.select(
        "write_id",
        *VERSION_KEY_COLS,
        "file_name",
        "hierarchy",
        snapshots.column_count(),
        size(snapshots.all_properties()).cast("bigint").alias("property_count"),
        array_max("column_list.last_accessed_timestamp").alias("extracted_at"),
    )


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest document per table and snapshot, and include the write count."""
    metadata_cols = ["file_name", "write_id", "hierarchy", "written_at"]
    writes = (
        _read_documents(spark, data_dir)
        .select(*VERSION_KEY_COLS, *metadata_cols, snapshots.column_count())
        .distinct()
    )
    latest_writes = snapshots.get_latest_documents(
        writes, count("*").alias("write_count")
    )
    return latest_writes.select(*writes.columns, "write_count")


def flatten_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten table documents into one record per column, with the table's rank and file name."""
    attribute_cols = [
        "column_name",
        "column_order",
        "data_type_with_size",
        "is_nullable",
        "is_unique",
        "referenced_table_name",
        "foreign_key_name",
    ]
    fields = [*attribute_cols, "extended_properties", "sha256_hash"]
    records = snapshots.flatten_columns(
        snapshots.prune_record_fields(_read_documents(spark, data_dir), fields)
    )
    return records.select(
        *VERSION_KEY_COLS,
        "file_name",
        "full_field_name",
        "list_position",
        *attribute_cols,
        coalesce(array_size("extended_properties"), lit(0)).alias("property_count"),
        "sha256_hash",
        "hierarchy",
    )


def audit_stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot's stored load order against its declared foreign keys."""
    return snapshots.audit_stored_order(_read_documents(spark, data_dir))


def match_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match columns between successive snapshots, labeling each ``both``, ``new_only`` or ``old_only``."""
    presence = (
        when(is_matched(), "both")
        .when(col("old").isNull(), "new_only")
        .otherwise("old_only")
    )
    return _match_successive_snapshots(
        snapshots.prune_record_fields(_read_documents(spark, data_dir), [])
    ).select(
        *VERSION_KEY_COLS,
        "previous_version_no",
        newest("file_name").alias("file_name"),
        newest("full_field_name").alias("full_field_name"),
        presence.alias("presence"),
        col("new.write_id").alias("new_write_id"),
        col("old.write_id").alias("old_write_id"),
    )


def changed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each attribute that changed between successive snapshots."""
    return comparison.get_changed_attributes(
        _match_successive_snapshots(_read_documents(spark, data_dir))
    )


def change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compare successive snapshots and write the column-level comparison log."""
    return _write_successive_log(
        _read_documents(spark, data_dir),
        OutputFolder(spark, output_dir),
        run_time,
        ignore,
    )


def extra_attribute_drift(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    ignore: Sequence[str] = (),
    skip: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Compare JSON Lines snapshots on all fields in their records and write the comparison log.

    Extra fields, such as collation, need not be declared. They are compared as case-insensitive strings.
    """
    output = OutputFolder(spark, output_dir)
    documents, corrupt_documents, _ = read_document_lines(
        spark, snapshot_dir, skip, all_members=True
    )
    save_corrupt_documents(output, corrupt_documents, strict=strict)
    log = _write_successive_log(documents, output, run_time, ignore)
    return log.select(
        *VERSION_KEY_COLS,
        "FullFieldName",
        "FileName",
        "Action",
        "AdditionalRemark",
        "ChangedColumns",
    )


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes per table, distinguishing structural changes from changes in load rank only."""
    log = comparison.build_change_log(
        _match_successive_snapshots(_read_documents(spark, data_dir))
    )
    return summaries.classify_tables(log)


def drift_between_dates(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Report each database's net schema drift between two timestamps, ignoring intermediate versions."""
    documents = _read_documents(spark, data_dir)
    db_versions = read_input(spark, data_dir, "db_versions")
    comparisons = versions.comparisons_between(documents, db_versions, start, end)
    return comparison.detect_structural_drift(
        comparison.match_any_versions(documents, comparisons)
    ).select(
        "database_id",
        col("previous_version_no").alias("old_version_no"),
        col("version_no").alias("new_version_no"),
        *comparison.DRIFT_COLUMNS,
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each database copy and its baseline."""
    documents = _read_documents(spark, data_dir)
    db_versions = read_input(spark, data_dir, "db_versions")
    pairs = comparison.match_any_versions(
        documents, versions.baseline_comparisons(documents, db_versions)
    )
    baseline_id = col("previous_database_id").alias("baseline_id")
    return comparison.detect_structural_drift(pairs).select(
        "database_id", baseline_id, *comparison.DRIFT_COLUMNS
    )


def three_way_schema_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge later baseline changes into each database copy, preserving local changes and reporting conflicts.

    Writes each copy's ``merged_columns`` and ``merge_conflicts``, with all three records per conflict.
    Returns the merge outcome for each column. Input snapshots are not modified.
    """
    db_versions = read_input(spark, data_dir, "db_versions")
    output = OutputFolder(spark, output_dir)
    merge_result = stage(
        merging.merge_with_baselines(_read_documents(spark, data_dir), db_versions)
    )
    run_concurrently(
        spark,
        lambda: output.store("merged_columns", ["database_id"]).overwrite(
            merging.get_merged_records(merge_result)
        ),
        lambda: output.store("merge_conflicts", ["database_id"]).overwrite(
            merging.merge_conflicts(merge_result)
        ),
    )
    return merging.summarize_merge(merge_result)


def column_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row to ``column_history`` for each version range in which a column was unchanged."""
    history = evolution.build_column_history(_read_documents(spark, data_dir))
    return OutputFolder(spark, output_dir).save(
        "column_history", ["database_id"], history
    )


def breaking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops, type changes, size reductions, columns made non-nullable and primary key changes."""
    return evolution.detect_breaking_changes(_read_documents(spark, data_dir))


def type_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column type changes by old and new type across all databases."""
    return evolution.count_type_transitions(_read_documents(spark, data_dir))


def column_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely column renames by matching deleted columns to added columns."""
    return evolution.find_column_rename_candidates(_read_documents(spark, data_dir))


def table_rename_candidates(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find likely table renames or moves by matching deleted and added tables on column similarity."""
    return evolution.find_table_rename_candidates(
        _read_documents(spark, data_dir), threshold
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "snapshot_docs")


def _match_successive_snapshots(documents: DataFrame) -> DataFrame:
    return comparison.match_snapshots(
        documents, versions.successive_comparisons(documents)
    )


def _write_successive_log(
    documents: DataFrame,
    output: OutputFolder,
    run_time: datetime | None,
    ignore: Sequence[str],
) -> DataFrame:
    comparisons = stage(versions.successive_comparisons(documents))
    changes = comparison.build_change_log(
        comparison.match_snapshots(documents, comparisons), ignore
    )
    log = ComparisonLog.of(changes, comparisons)
    write_log(output, log, run_time)
    return log.rows
