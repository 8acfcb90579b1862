"""Expire old versions and superseded documents from a snapshot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lower,
    row_number,
    when,
)

from driftmap.operators.relational import join_lookup
from driftmap.operators.snapshots import get_latest_documents
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import save_with_metrics
from driftmap.sources.listing import lists_to_dataframe
from driftmap.sources.store import KeyedParquetStore

KEPT, EXPIRED = "kept", "expired"


def retain_snapshots(store: KeyedParquetStore, max_versions: int = 2) -> DataFrame:
    """Compact a store to the latest documents of each database's ``max_versions`` highest versions.

    The rewrite is atomic, so an interrupted run leaves the store unchanged. It is skipped if the store is
    already a single write containing only those documents. Returns each version's ``status``,
    ``documents_before``, ``documents_after`` and ``columns_after``.
    """
    if max_versions < 1:
        raise ValueError(f"At least one version must be kept, not {max_versions}")
    documents = store.read()
    version_rank = row_number().over(
        Window.partitionBy("database_id").orderBy(desc("version_no"))
    )
    is_retained = col("status") == KEPT
    versions, prunable_version_count = save_with_metrics(
        documents.groupBy(*VERSION_KEY_COLS, lower("file_name"))
        .agg(count_distinct("write_id").alias("writes"), count("*").alias("rows"))
        .groupBy(*VERSION_KEY_COLS)
        .agg(
            F.sum("writes").alias("documents_before"), F.max("rows").alias("most_rows")
        )
        .withColumn(
            "status", when(version_rank <= max_versions, KEPT).otherwise(EXPIRED)
        ),
        count_if(~is_retained | (col("most_rows") > 1)),
    )
    versions = versions.select(*VERSION_KEY_COLS, "status", "documents_before")
    if prunable_version_count or store.write_count() > 1:
        retained_documents = join_lookup(
            documents, versions.filter(is_retained), VERSION_KEY_COLS, "left_semi"
        )
        store.overwrite(
            get_latest_documents(retained_documents).select(*documents.columns)
        )
    vacuum_store(store)

    agg_exprs = {
        "documents_after": count("*"),
        "columns_after": F.sum(array_size("column_list")),
    }
    counts = (
        store.read()
        .groupBy(*VERSION_KEY_COLS)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return versions.join(counts, VERSION_KEY_COLS, "left").fillna(0, list(agg_exprs))


def vacuum_store(store: KeyedParquetStore) -> DataFrame:
    """Delete this run's superseded writes and record the ``path`` of those from other runs in ``removable``."""
    removable_store = KeyedParquetStore(
        store.spark, f"{store.path}/removable", ["path"]
    )
    removable_store.overwrite(
        lists_to_dataframe(store.spark, path=store.free_own_space())
    )
    return removable_store.read()
