"""Base class for streaming jobs, providing a file source, checkpointing and per-batch cleanup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftmap.operators.relational import union_all
from driftmap.scratch import disposable_scratch
from driftmap.session import run_concurrently, settings
from driftmap.sources.output import OutputFolder
from driftmap.sources.retention import vacuum_store
from driftmap.sources.store import KeyedParquetStore

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Maintain stores in an output directory. A new instance on that directory resumes from its checkpoint."""

    name: str
    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output = OutputFolder(spark, output_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare`` output. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's stores."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process ``input_dir`` every ``interval``. Without one, process all available files and stop."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.path}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._apply_and_tidy)
        )
        with settings(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def compact(self) -> DataFrame:
        """Compact and vacuum each store, returning the ``vacuum_store`` results. The job must be stopped."""
        run_concurrently(self.spark, *[store.compact for store in self._stores()])
        return union_all([vacuum_store(store) for store in self._stores()])

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files in ``input_dir``, stop, and return the ``result``."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with disposable_scratch(self.spark):
            self.apply(batch_df, batch_id)
        run_concurrently(self.spark, *[store.fold_recent for store in self._stores()])

    def _stores(self) -> list[KeyedParquetStore]:
        return [
            member
            for member in vars(self).values()
            if isinstance(member, KeyedParquetStore)
        ]
