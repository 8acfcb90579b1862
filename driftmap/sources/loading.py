"""Load table data into a new lake in dependency order, or incrementally into a store using a row diff."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, size

from driftmap.operators.lake import (
    LakeModel,
    get_referentially_valid_keys,
    with_broken_keys,
)
from driftmap.operators.relational import union_all
from driftmap.operators.row_diff import build_change_set, diff_rows
from driftmap.session import run_concurrently
from driftmap.sources.output import OutputFolder
from driftmap.sources.store import KeyedParquetStore
from driftmap.sources.tables import table_path


def load_in_dependency_order(
    tables: Mapping[str, DataFrame], model: LakeModel, output: OutputFolder
) -> DataFrame:
    """Write tables to a new lake in dependency order and return loaded and rejected row counts per table.

    Foreign keys are validated against the loaded parent rows, so rejections cascade. Rejected rows go to
    ``_rejected`` with the names of the foreign keys they violate. Fails if a target table already exists.
    """
    spark = output.spark
    loaded_tables: dict[str, DataFrame] = {}

    def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
        df.write.parquet(table_path(folder, name))
        return spark.read.schema(df.schema).parquet(table_path(folder, name))

    def load_table(name: str, wave: int) -> DataFrame:
        foreign_keys = [fk for fk in model.foreign_keys if fk.table == name]
        parents = [
            (fk, loaded_tables[fk.parent]) for fk in foreign_keys if fk.parent != name
        ]
        if self_referencing_keys := [fk for fk in foreign_keys if fk.parent == name]:
            valid_keys_df = get_referentially_valid_keys(
                tables[name], self_referencing_keys, parents
            )
            parents += [(fk, valid_keys_df) for fk in self_referencing_keys]
        checked_df = with_broken_keys(tables[name], parents)
        is_valid = size("broken_keys") == 0
        loaded_tables[name], rejected_df = run_concurrently(
            spark,
            partial(
                write_table,
                checked_df.filter(is_valid).drop("broken_keys"),
                output.path,
                name,
            ),
            partial(
                write_table,
                checked_df.filter(~is_valid),
                f"{output.path}/_rejected",
                name,
            ),
        )
        return _count_load_outcomes(name, wave, loaded_tables[name], rejected_df)

    counts = []
    for wave, table_names in enumerate(model.load_waves(), start=1):
        counts += run_concurrently(
            spark, *[partial(load_table, name, wave) for name in table_names]
        )
    return union_all(counts)


def sync_table(
    table: KeyedParquetStore,
    change_store: KeyedParquetStore,
    source_df: DataFrame,
    ignore: Collection[str] = (),
) -> None:
    """Sync a stored table with ``source_df``, persisting the change set in ``change_store``."""
    change_store.overwrite(
        build_change_set(diff_rows(source_df, table.read(), table.keys, ignore))
    )
    apply_change_set(table, change_store.read())


def apply_change_set(table: KeyedParquetStore, changes_df: DataFrame) -> None:
    """Atomically apply the upserts and deletes from ``build_change_set`` without rewriting other rows."""
    upserts_df = changes_df.filter(col("row").isNotNull()).select("row.*")
    table.replace(upserts_df, scope=changes_df.select("key.*"))


def _count_load_outcomes(
    name: str, wave: int, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    outcomes = loaded_df.select(lit(True).alias("is_loaded")).union(
        rejected_df.select(lit(False))
    )
    return outcomes.select(
        lit(name).alias("table_name"),
        lit(wave).alias("wave"),
        count_if("is_loaded").alias("loaded_rows"),
        count_if(~col("is_loaded")).alias("rejected_rows"),
    )
