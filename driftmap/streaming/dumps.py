"""Streaming jobs that process incoming dump lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, when

from driftmap.operators.dumps import (
    HIERARCHY_DUMP,
    LINE_KEY,
    SCHEMA_DUMP,
    explode_lines,
    get_latest_documents,
    extract_documents,
    mark_lines,
    parse_lines,
)
from driftmap.operators.relational import drop_superseded_rows
from driftmap.operators.snapshots import column_count
from driftmap.schemas import (
    DOCUMENT_FIELDS,
    DUMP_KEY_COLS,
    DUMP_LINES_SCHEMA,
    VERSION_KEY_COLS,
    VERSION_FIELDS,
)
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.streaming.job import StreamJob

# A version's two dumps count as paired if they finish arriving within this interval of each other.
PAIRING_WINDOW = timedelta(hours=24)

_LINE_FIELDS = f"{VERSION_FIELDS}, dump_kind STRING, line_no BIGINT"


class DumpIngest(StreamJob):
    """Upsert the latest document per dump and table without waiting for the dump to complete.

    Lines are validated independently: those without a start marker are skipped, and malformed ones
    are quarantined in ``bad_dump_lines`` without rejecting their dump.
    """

    name = "stream_dump_ingest"
    input_schema = DUMP_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.documents = self.output.store(
            "ingested_documents",
            [*DUMP_KEY_COLS, "file_key"],
            f"{_LINE_FIELDS}, position INT, file_key STRING, {DOCUMENT_FIELDS}",
        )
        self.bad_lines = self.output.store(
            "bad_dump_lines", LINE_KEY, f"{_LINE_FIELDS}, line_text STRING"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            mark_lines(batch_df)
            .filter("is_start")
            .select(*LINE_KEY, "line_text")
            .dropDuplicates(LINE_KEY)
        )
        parsed_df = stage(explode_lines(parse_lines(lines_df)), self.spark)
        updates_df = drop_superseded_rows(
            get_latest_documents(extract_documents(parsed_df)),
            self.documents.read_matching(parsed_df.select(*DUMP_KEY_COLS)),
            self.documents.keys,
            ["line_no", "position"],
        )
        run_concurrently(
            self.spark,
            lambda: self.documents.replace(updates_df),
            lambda: self.bad_lines.replace(
                parsed_df.filter("is_bad").select(*LINE_KEY, "line_text")
            ),
        )

    def result(self) -> DataFrame:
        documents_df = self.documents.read()
        return documents_df.select(
            *DUMP_KEY_COLS,
            "file_name",
            "line_no",
            "position",
            column_count(),
            "hierarchy",
        )


class DumpPairing(StreamJob):
    """Track whether each version's schema and hierarchy dumps are paired, late or missing."""

    name = "stream_dump_pairing"
    input_schema = DUMP_LINES_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.statuses = self.output.store(
            "dump_pairing",
            VERSION_KEY_COLS,
            f"""{VERSION_FIELDS}, status STRING, schema_received_at TIMESTAMP_NTZ,
            hierarchy_received_at TIMESTAMP_NTZ, schema_lines BIGINT, hierarchy_lines BIGINT""",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        kind_filters = {
            kind: col("dump_kind") == kind for kind in (SCHEMA_DUMP, HIERARCHY_DUMP)
        }
        received_at_aggs = [
            F.max(when(predicate, col("received_at"))).alias(f"{kind}_received_at")
            for kind, predicate in kind_filters.items()
        ]
        count_aggs = [
            count_if(predicate).alias(f"{kind}_lines")
            for kind, predicate in kind_filters.items()
        ]
        arrival_gap = F.abs(col("schema_received_at") - col("hierarchy_received_at"))
        status = (
            when(col("hierarchy_lines") == 0, "schema_only")
            .when(col("schema_lines") == 0, "hierarchy_only")
            .when(
                arrival_gap
                <= make_dt_interval(secs=lit(PAIRING_WINDOW.total_seconds())),
                "paired",
            )
            .otherwise("late")
        )
        totals_df = (
            stream_df.filter(col("dump_kind").isin(*kind_filters))
            .select(*LINE_KEY, "received_at")
            .dropDuplicates(LINE_KEY)
            .groupBy(*VERSION_KEY_COLS)
            .agg(*received_at_aggs, *count_aggs)
        )
        return totals_df.withColumn("status", status)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.replace(batch_df)

    def result(self) -> DataFrame:
        return self.statuses.read()
