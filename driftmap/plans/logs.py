"""Jobs that process archived comparison logs without requiring the original snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from driftmap.operators import logs, summaries, trends
from driftmap.operators.relational import union_all
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import save_with_metrics, stage
from driftmap.sources.ingestion import validate_log_records, read_log_file_records
from driftmap.sources.output import OutputFolder
from driftmap.sources.reports import (
    DETAILED_SUMMARY,
    SUMMARY,
    detail_report,
    summary_reports,
    write_reports,
    write_summaries,
)
from driftmap.sources.tables import read_input


def read_change_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse archived logs and extract schema, table and column names; write invalid lines to ``log_rejects``."""
    output = OutputFolder(spark, output_dir)
    return validate_log_records(output, _lines(spark, data_dir), strict=strict).drop(
        "log_position"
    )


def detailed_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one row per log and table with its change type and changed columns."""
    output = OutputFolder(spark, output_dir)
    records_df = validate_log_records(output, _lines(spark, data_dir), strict=strict)
    detail_df, row_count = save_with_metrics(
        summaries.summarize_tables(records_df), count("*")
    )
    write_reports(output, detail_report(detail_df, row_count), run_time)
    return detail_df.select(*summaries.DETAIL_COLS)


def consolidated_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each log's change counts overall, per table and per changed column as one report."""
    output = OutputFolder(spark, output_dir)
    lines_df = _lines(spark, data_dir)
    records_df = validate_log_records(output, lines_df, strict=strict)
    summary_report = summary_reports(records_df, lines_df)[SUMMARY]
    write_reports(output, {SUMMARY: summary_report}, run_time)
    return summary_report.rows.select(*summaries.SUMMARY_COLS)


def summarize_log_files(
    spark: SparkSession,
    log_path: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write both comparison log summaries and return their union, labeled by a ``report`` column.

    ``log_path`` can be a CSV file, a directory of CSV files (optionally partitioned as
    ``database_id=<id>/version_no=<number>``), a ``ComparisonLog_*`` written by a job, or an output
    directory, in which case its latest comparison log is used.
    """
    output = OutputFolder(spark, output_dir)
    summary_df, detail_df = write_summaries(
        output, *read_log_file_records(output, log_path, strict=strict), run_time
    )
    reports = {
        SUMMARY: summary_df.select(*summaries.SUMMARY_COLS),
        DETAILED_SUMMARY: detail_df.select(*summaries.DETAIL_COLS),
    }
    return union_all(
        [
            df.select(
                *VERSION_KEY_COLS,
                lit(name).alias("report"),
                *df.drop(*VERSION_KEY_COLS).columns,
            )
            for name, df in reports.items()
        ]
    )


def table_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's added, deleted, changed and unchanged tables."""
    lines_df = _lines(spark, data_dir)
    return summaries.table_change_counts(_tables(lines_df), lines_df).select(
        *summaries.SUMMARY_COLS
    )


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, deleted, changed and unchanged columns of each table present in both versions."""
    return summaries.column_change_counts(_tables(_lines(spark, data_dir))).select(
        *summaries.SUMMARY_COLS
    )


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed attributes of each changed column."""
    records_df = stage(_parse_log_records(_lines(spark, data_dir)))
    counts_df = summaries.attribute_change_counts(
        records_df, summaries.summarize_tables(records_df)
    )
    return counts_df.select(*summaries.SUMMARY_COLS)


def change_rollout_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rollout steps for each log: additions and changes in dependency order, followed by drops."""
    return summaries.build_rollout_steps(_tables(_lines(spark, data_dir)))


def changed_attribute_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each column attribute changes and how many tables and databases are affected."""
    return trends.attribute_frequency(_parse_log_records(_lines(spark, data_dir)))


def server_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables added, deleted and changed per server and month."""
    lines_df = _lines(spark, data_dir)
    counts_df = summaries.count_tables(_tables(lines_df), lines_df)
    return trends.drift_by_server_and_month(
        counts_df, read_input(spark, data_dir, "db_versions")
    )


def table_churn_ranking(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the most frequently changed tables in each database."""
    return trends.rank_tables_by_churn(_parse_log_records(_lines(spark, data_dir)), top)


def unusual_releases(
    spark: SparkSession, data_dir: str, cutoff: float = trends.ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Flag releases whose size or mix of changes is an outlier across the fleet."""
    lines_df = _lines(spark, data_dir)
    return trends.score_release_anomalies(
        _parse_log_records(lines_df), lines_df, cutoff
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "log_lines")


def _parse_log_records(lines_df: DataFrame) -> DataFrame:
    return logs.get_valid_records(
        logs.parse_log_lines(logs.deduplicate_lines(lines_df))
    )


def _tables(lines_df: DataFrame) -> DataFrame:
    return summaries.summarize_tables(_parse_log_records(lines_df))
