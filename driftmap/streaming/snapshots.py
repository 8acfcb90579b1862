"""Streaming jobs that process incoming snapshot documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
)

from driftmap.functions.changes import UNCHANGED
from driftmap.operators.comparison import build_change_log, match_snapshots
from driftmap.operators.relational import (
    join_lookup,
    latest_per_key,
    union_all,
    drop_superseded_rows,
)
from driftmap.operators.snapshots import FILE_KEY_COLS, column_count
from driftmap.operators.versions import (
    COMPARISON_KEY_COLS,
    assign_sides,
    get_compared_versions,
    filter_comparisons_by_versions,
    get_latest_versions,
    successive_comparisons,
)
from driftmap.schemas import (
    LOG_ROWS_SCHEMA,
    SNAPSHOT_DOCS_SCHEMA,
    VERSION_KEY_COLS,
    VERSION_FIELDS,
)
from driftmap.scratch import stage
from driftmap.session import run_concurrently
from driftmap.streaming.job import StreamJob

_KEYED_DOCUMENT_SCHEMA = f"{SNAPSHOT_DOCS_SCHEMA}, file_key STRING"


class CurrentTables(StreamJob):
    """Maintain the latest document for each table. A late-arriving older version never replaces it."""

    name = "stream_current_tables"
    input_schema = SNAPSHOT_DOCS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.tables = self.output.store(
            "current_tables",
            ["database_id", "file_key"],
            f"{_KEYED_DOCUMENT_SCHEMA}, first_version_no INT",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {
            "file_key": lower("file_name"),
            "first_version_no": col("version_no"),
        }
        incoming_df = stage(batch_df.withColumns(derived_cols), self.spark)
        # Superseded rows need no separate filter, since keeping the latest row per key drops them again.
        candidates_df = incoming_df.unionByName(
            self.tables.read_candidates(incoming_df.select(*self.tables.keys))
        )
        first_version = F.min("first_version_no").alias("first")
        latest_df = latest_per_key(
            candidates_df, self.tables.keys, ["version_no", "write_id"], first_version
        )
        self.tables.replace(
            latest_df.withColumn("first_version_no", col("first")).drop("first")
        )

    def result(self) -> DataFrame:
        """Return each table's latest document, flagged ``is_dropped`` if absent from its database's latest version."""
        tables_df = self.tables.read()
        latest_versions_df = get_latest_versions(tables_df).withColumnRenamed(
            "version_no", "newest_version_no"
        )
        return join_lookup(tables_df, latest_versions_df, ["database_id"]).select(
            "database_id",
            "file_name",
            "version_no",
            "write_id",
            "hierarchy",
            column_count(),
            "first_version_no",
            (col("version_no") < col("newest_version_no")).alias("is_dropped"),
        )


class ChangeFeed(StreamJob):
    """Maintain a feed of column changes, correcting it for late-arriving versions and rewrites.

    Each batch reads only its own and adjacent versions, and recomputes only the affected tables.
    A comparison is fully recomputed only when it is new or a late version becomes its previous version.
    """

    name = "stream_change_log"
    input_schema = SNAPSHOT_DOCS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.documents = self.output.store(
            "feed_documents", FILE_KEY_COLS, _KEYED_DOCUMENT_SCHEMA
        )
        self.versions = self.output.store(
            "feed_versions", VERSION_KEY_COLS, VERSION_FIELDS
        )
        self.changes = self.output.store(
            "change_feed", FILE_KEY_COLS, f"{LOG_ROWS_SCHEMA}, file_key STRING"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_cols = {
            "file_key": lower("file_name"),
            "row_no": monotonically_increasing_id(),
        }
        incoming_df = stage(batch_df.withColumns(derived_cols), self.spark)
        _, comparisons_df = run_concurrently(
            self.spark,
            partial(self._upsert, incoming_df),
            partial(self._touched_comparisons, incoming_df),
        )

        new_pairs_df = comparisons_df.filter(col("is_known").isNull()).select(
            *COMPARISON_KEY_COLS
        )
        stale_dfs = [
            assign_sides(incoming_df.select(*FILE_KEY_COLS), comparisons_df),
            assign_sides(
                self.documents.read_matching(
                    get_compared_versions(new_pairs_df)
                ).select(*FILE_KEY_COLS),
                new_pairs_df,
            ),
            self.changes.read_matching(new_pairs_df.select(*VERSION_KEY_COLS)),
        ]
        scope = stage(
            union_all([df.select(*FILE_KEY_COLS) for df in stale_dfs]).distinct()
        )

        both_versions = explode(array("version_no", "previous_version_no")).alias(
            "version_no"
        )
        keys_df = join_lookup(scope, comparisons_df, VERSION_KEY_COLS).select(
            "database_id", both_versions, "file_key"
        )
        documents_df = self.documents.read_candidates(stage(keys_df))
        changes_df = build_change_log(
            match_snapshots(documents_df, comparisons_df, scope)
        ).filter(col("Action") != UNCHANGED)
        self.changes.replace(
            changes_df.withColumn("file_key", lower("FileName")), scope
        )
        # Commit versions last, so a batch replayed after a restart still detects its new version pairs.
        self.versions.replace(incoming_df.select(*VERSION_KEY_COLS).distinct())

    def result(self) -> DataFrame:
        return self.changes.read().select(
            *VERSION_KEY_COLS,
            "FullFieldName",
            "FileName",
            "Action",
            "ChangedColumns",
            "TableHierarchy",
        )

    def _upsert(self, incoming_df: DataFrame) -> None:
        """Upsert the latest document per table and version, comparing only key and ordering columns."""
        keys_df = incoming_df.select(*FILE_KEY_COLS, "write_id", "row_no")
        existing_df = self.documents.read_matching(
            incoming_df.select(*VERSION_KEY_COLS)
        )
        deduplicated_df = latest_per_key(keys_df, FILE_KEY_COLS, ["write_id", "row_no"])
        latest_df = drop_superseded_rows(
            deduplicated_df, existing_df, FILE_KEY_COLS, ["write_id"]
        )
        superseded_df = stage(
            keys_df.select("row_no").join(latest_df, "row_no", "left_anti")
        )
        self.documents.replace(
            incoming_df.join(superseded_df, "row_no", "left_anti").drop("row_no")
        )

    def _touched_comparisons(self, incoming_df: DataFrame) -> DataFrame:
        """Return the comparisons involving incoming versions. ``is_known`` flags existing version pairs."""
        known_versions_df = stage(
            self.versions.read_matching(incoming_df.select("database_id"))
        )
        known_pairs_df = successive_comparisons(known_versions_df).withColumn(
            "is_known", lit(True)
        )
        affected_df = filter_comparisons_by_versions(
            incoming_df,
            successive_comparisons(
                known_versions_df.union(incoming_df.select(*VERSION_KEY_COLS))
            ),
        )
        return stage(affected_df.join(known_pairs_df, COMPARISON_KEY_COLS, "left"))
