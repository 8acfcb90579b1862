"""Declared keys, load order and schema drift for a Parquet data lake, which stores no key constraints."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, lower, size, struct

from driftmap.functions.changes import (
    count_actions,
    classify_group_from_counts,
    differs,
    select_flagged_names,
)
from driftmap.functions.column_types import format_yes_no
from driftmap.functions.digests import definition_hash
from driftmap.functions.names import (
    format_bracketed_list,
    format_bracketed_name,
    column_named,
    document_file_name,
)
from driftmap.operators.pairs import latest_per_side, newest, with_differences
from driftmap.operators.relational import join_lookup, union_all
from driftmap.operators.versions import placeholder_version
from driftmap.schemas import PRIMARY_KEY_MARKER, RECORD_TIMESTAMP_COLS
from driftmap.scratch import stage

# Schema name used for lake tables in reports.
LAKE_SCHEMA = "lake"

# Attributes compared for drift. Nullability is excluded because it depends on which engine wrote the file.
LAKE_ATTRIBUTES = ("column_order", "data_type")


class ForeignKey(NamedTuple):
    """A single-column foreign key, which may be self-referencing."""

    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        """The label that identifies this key in rejected rows."""
        return f"{self.table}.{self.column} -> {self.parent}.{self.parent_column}"


@dataclass(frozen=True)
class LakeModel:
    """The lake tables a job processes (all tables if none are listed) and their key constraints."""

    tables: Sequence[str] = ()
    primary_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()

    @classmethod
    def from_json(cls, text: str) -> LakeModel:
        """Parse a model from a JSON object keyed by field name, with each foreign key as a nested object."""
        config = json.loads(text)
        foreign_keys = [ForeignKey(**key) for key in config.pop("foreign_keys", [])]
        return cls(**config, foreign_keys=foreign_keys)

    def to_json(self) -> str:
        """Serialize the model to the JSON format read by ``from_json``."""
        return json.dumps(
            vars(self) | {"foreign_keys": [key._asdict() for key in self.foreign_keys]},
            indent=2,
        )

    def load_waves(self) -> list[list[str]]:
        """Topologically sort the tables in ``tables`` and ``foreign_keys`` into load batches, parents first.

        Self-referencing keys are ignored. Raises ``graphlib.CycleError`` if the other keys form a cycle.
        """
        sorter = TopologicalSorter({table: () for table in self.tables})
        for key in self.foreign_keys:
            sorter.add(key.table, *({key.parent} - {key.table}))
        sorter.prepare()
        batches = []
        while sorter.is_active():
            batches.append(sorted(sorter.get_ready()))
            sorter.done(*batches[-1])
        return batches


def declare_keys(catalog: DataFrame, model: LakeModel) -> DataFrame:
    """Add ``is_unique`` and ``referenced_table_name`` to a lake's catalog."""
    pk_cols = {
        (table, name) for table, names in model.primary_keys.items() for name in names
    }
    parents = {(key.table, key.column): key.parent for key in model.foreign_keys}
    declared_keys = catalog.sparkSession.createDataFrame(
        [
            (*column, column in pk_cols, parents.get(column, PRIMARY_KEY_MARKER))
            for column in sorted({*pk_cols, *parents})
        ],
        "table_name STRING, column_name STRING, is_unique BOOLEAN, referenced_table_name STRING",
    )
    joined_df = catalog.join(declared_keys, ["table_name", "column_name"], "left")
    return joined_df.withColumn("is_unique", format_yes_no(col("is_unique")))


def compare_catalogs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pair the columns of two lake catalogs and assign change actions, labeled as version 2 of database 0."""
    schema = lit(LAKE_SCHEMA)
    record = struct(
        "table_name",
        "column_name",
        *LAKE_ATTRIBUTES,
        format_bracketed_name(schema, "table_name", "column_name").alias(
            "full_field_name"
        ),
        document_file_name(schema, "table_name").alias("file_name"),
        definition_hash("table_name", "column_name", *LAKE_ATTRIBUTES).alias(
            "sha256_hash"
        ),
        lit(None).cast("int").alias("hierarchy"),
        *[
            lit(None).cast("timestamp_ntz").alias(name)
            for name in RECORD_TIMESTAMP_COLS
        ],
    )
    change_flags = {
        name: differs(col("new")[name], col("old")[name]) for name in LAKE_ATTRIBUTES
    }
    return (
        union_all(
            [new.withColumn("is_new", lit(True)), old.withColumn("is_new", lit(False))]
        )
        .groupBy(
            lower("table_name").alias("table_key"),
            lower("column_name").alias("column_key"),
        )
        .agg(*latest_per_side(record, struct("table_name", "column_order")))
        .select("*", *placeholder_version(is_new=True))
        .transform(with_differences, change_flags)
    )


def detect_lake_drift(pairs: DataFrame) -> DataFrame:
    """Return one row per column from ``compare_catalogs``, with its action and its table's change type."""
    action_counts = pairs.groupBy("table_key").agg(*count_actions(col("action")))
    table_changes = action_counts.select(
        "table_key", classify_group_from_counts().alias("table_change_type")
    )
    return join_lookup(pairs, table_changes, ["table_key"]).select(
        newest("table_name").alias("table_name"),
        newest("column_name").alias("column_name"),
        "action",
        format_bracketed_list("changed").alias("changed_columns"),
        "table_change_type",
    )


def with_broken_keys(
    df: DataFrame, parents: Iterable[tuple[ForeignKey, DataFrame]]
) -> DataFrame:
    """Add ``broken_keys``, the names of a row's non-null foreign keys that match no parent row.

    Orphaned values are computed first, using only the key columns. There are usually few of them, so
    Spark can broadcast the staged result and flag the wide rows without shuffling them.
    """
    flagged_df, violation_flags = df, {}
    for index, (key, parent_df) in enumerate(parents):
        value_col = f"_value_{index}"
        flag_col = f"_dangles_{index}"
        child_values = (
            df.select(column_named(key.column).alias(value_col))
            .filter(isnotnull(value_col))
            .distinct()
        )
        parent_values = parent_df.select(
            column_named(key.parent_column).alias(value_col)
        ).distinct()
        orphans = stage(
            child_values.join(parent_values, value_col, "left_anti")
        ).withColumn(flag_col, lit(True))
        flagged_df = flagged_df.withColumn(value_col, column_named(key.column))
        flagged_df = join_lookup(flagged_df, orphans, [value_col], "left")
        violation_flags[key.name] = col(flag_col)
    return flagged_df.select(
        *map(column_named, df.columns),
        select_flagged_names(violation_flags).alias("broken_keys"),
    )


def get_referentially_valid_keys(
    df: DataFrame,
    self_references: Sequence[ForeignKey],
    parents: Sequence[tuple[ForeignKey, DataFrame]],
) -> DataFrame:
    """Return the key columns of the rows that satisfy referential integrity in a self-referencing table.

    Orphaned rows are removed iteratively until none remain, so rows with circular references are kept.
    """
    key_cols = {
        name for key in self_references for name in (key.column, key.parent_column)
    }
    key_cols |= {key.column for key, _ in parents}
    valid_df = df.select(*map(column_named, sorted(key_cols)))
    while True:
        flagged_df = stage(
            with_broken_keys(
                valid_df, [*parents, *((key, valid_df) for key in self_references)]
            )
        )
        valid_df, parents = (
            flagged_df.filter(size("broken_keys") == 0).drop("broken_keys"),
            [],
        )
        if flagged_df.filter(size("broken_keys") > 0).isEmpty():
            return valid_df
