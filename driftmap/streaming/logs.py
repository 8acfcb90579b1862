"""Streaming jobs that process incoming comparison logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from driftmap.operators.logs import (
    LOG_LINE_KEY,
    get_valid_records,
    deduplicate_lines,
    parse_log_lines,
    get_rejected_lines,
)
from driftmap.schemas import LOG_LINES_SCHEMA, VERSION_FIELDS
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.streaming.job import StreamJob

_DAILY_KEY_COLS = ["extraction_day", "action"]
_DAILY_KEY_FIELDS = "extraction_day DATE, action STRING"


class DailyChangeCounts(StreamJob):
    """Count added, deleted, changed and unchanged columns per extraction day.

    Lines are deduplicated using streaming state. Per-database counts are stored by batch ID, which
    keeps the distinct database count exact and prevents double counting on replay.
    Only the days affected by a batch are recomputed.
    """

    name = "stream_daily_change_counts"
    input_schema = LOG_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.tallies = self.output.store(
            "batch_tallies",
            ["extraction_day", "batch_id"],
            f"batch_id BIGINT, {_DAILY_KEY_FIELDS}, database_id BIGINT, records BIGINT",
        )
        self.counts = self.output.store(
            "daily_change_counts",
            _DAILY_KEY_COLS,
            f"{_DAILY_KEY_FIELDS}, record_count BIGINT, database_count BIGINT",
        )
        self.bad_lines = self.output.store(
            "bad_log_lines",
            LOG_LINE_KEY,
            f"{VERSION_FIELDS}, line_no BIGINT, reason STRING, line_text STRING",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_log_lines(deduplicate_lines(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stage(batch_df, self.spark)
        batch_counts_df = (
            get_valid_records(parsed_df)
            .groupBy(
                col("MetadataExtractedOn").cast("date").alias("extraction_day"),
                col("Action").alias("action"),
                "database_id",
            )
            .agg(count("*").alias("records"))
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        run_concurrently(
            self.spark,
            lambda: self.tallies.replace(batch_counts_df),
            lambda: self.bad_lines.replace(get_rejected_lines(parsed_df)),
        )
        self.counts.replace(
            self.tallies.read_matching(
                self.tallies.last_written().select("extraction_day")
            )
            .groupBy(*_DAILY_KEY_COLS)
            .agg(
                F.sum("records").alias("record_count"),
                count_distinct("database_id").alias("database_count"),
            )
        )

    def result(self) -> DataFrame:
        return self.counts.read()
