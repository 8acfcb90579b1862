"""An incremental store of comparison logs that can resume after an interrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from driftmap.functions.changes import ACTION_COUNTS, count_actions
from driftmap.operators.comparison import build_change_log, match_snapshots
from driftmap.operators.relational import with_dense_rank
from driftmap.operators.versions import COMPARISON_KEY_COLS, successive_comparisons
from driftmap.schemas import COMPARISON_FIELDS, LOG_ROWS_SCHEMA, VERSION_KEY_COLS
from driftmap.scratch import stage
from driftmap.sources.output import OutputFolder

# Each run publishes its output in this many batches, so an interruption loses at most one batch.
DEFAULT_BATCH_COUNT = 8


class ComparisonArchive:
    """Stores change logs between successive snapshots in ``comparison_logs`` and tracks their completion.

    A comparison is recorded in ``finished_comparisons`` only after its log is published. If a run
    is interrupted between the two writes, the next run rewrites that log idempotently.
    """

    def __init__(self, output: OutputFolder):
        self.logs = output.store("comparison_logs", VERSION_KEY_COLS, LOG_ROWS_SCHEMA)
        self.finished = output.store(
            "finished_comparisons",
            VERSION_KEY_COLS,
            f"{COMPARISON_FIELDS}, finished_in_run INT",
        )

    def catch_up(
        self, documents: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
    ) -> None:
        """Publish pending comparisons, including those whose previous version changed due to a late arrival."""
        finished = self.finished.read()
        pending = stage(
            successive_comparisons(documents).join(
                finished, COMPARISON_KEY_COLS, "left_anti"
            )
        )
        pending_count = pending.count()
        if not pending_count:
            return
        run_id = (finished.agg(F.max("finished_in_run")).first()[0] or 0) + 1
        batch_id_col = floor(
            (col("place") - 1).cast("bigint") * batch_count / pending_count
        )
        batched = stage(
            with_dense_rank(pending, "place", [], *map(col, VERSION_KEY_COLS)).select(
                *COMPARISON_KEY_COLS, batch_id_col.alias("installment")
            )
        )
        batch_ranges = batched.groupBy("installment").agg(
            F.min("database_id"), F.max("database_id")
        )
        for batch_id, min_database_id, max_database_id in sorted(
            batch_ranges.take(batch_count)
        ):
            comparisons = batched.filter(col("installment") == batch_id).select(
                *COMPARISON_KEY_COLS
            )
            # Each batch covers a range of database ids, so this filter lets the scan skip unrelated files.
            batch_documents = documents.filter(
                col("database_id").between(min_database_id, max_database_id)
            )
            self.logs.replace(
                build_change_log(match_snapshots(batch_documents, comparisons)),
                scope=comparisons,
            )
            self.finished.replace(
                comparisons.withColumn("finished_in_run", lit(run_id))
            )

    def action_counts(self) -> DataFrame:
        """Return log row counts by action for each finished comparison."""
        finished = self.finished.read()
        counts = (
            self.logs.read()
            .groupBy(*VERSION_KEY_COLS)
            .agg(*count_actions(col("Action")))
        )
        return (
            finished.join(counts, VERSION_KEY_COLS, "left")
            .fillna(0, ACTION_COUNTS)
            .select(
                *VERSION_KEY_COLS,
                "previous_version_no",
                *ACTION_COUNTS,
                "finished_in_run",
            )
        )
