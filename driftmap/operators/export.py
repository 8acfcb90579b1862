"""Access to the exported system catalogs of a database fleet, and filters that define a job's scope."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, lower, nullifzero

from driftmap.operators.relational import join_lookup
from driftmap.schemas import (
    COLUMN_JOIN_KEYS,
    TABLE_JOIN_KEYS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
    VERSIONED_RELATION_SCHEMAS,
)

# Schemas that hold default and change data capture (CDC) objects rather than application tables.
EXCLUDED_SCHEMAS = ("dbo", "cdc")

# Tie-breaker for table load order. Unlisted schemas load first.
SCHEMA_ORDER = ("reference", "master", "regulatory", "transactional")


@dataclass(frozen=True)
class Scope:
    """Table and column filters, plus the schema load order.

    A table or column is included if it matches an exact name or a SQL ``LIKE`` pattern, or if neither
    is given. Matching is case-insensitive. Filters apply only to the table that owns a column, so a
    foreign key may still reference an out-of-scope table.
    """

    excluded_schemas: Sequence[str] = EXCLUDED_SCHEMAS
    table_patterns: Sequence[str] = ()
    column_patterns: Sequence[str] = ()
    schema_order: Sequence[str] = SCHEMA_ORDER
    table_names: Sequence[str] = ()
    column_names: Sequence[str] = ()

    def has_table(self) -> Column:
        """Return a predicate for rows whose ``schema_name`` and ``table_name`` are in scope."""
        is_excluded = lower("schema_name").isin(
            [name.lower() for name in self.excluded_schemas]
        )
        return ~is_excluded & _matches_name_filter(
            "table_name", self.table_names, self.table_patterns
        )

    def has_column(self) -> Column:
        """Return a predicate for rows whose ``column_name`` is in scope."""
        return _matches_name_filter(
            "column_name", self.column_names, self.column_patterns
        )

    def schema_priority(self) -> Column:
        """Return the 1-based position of ``schema_name`` in ``schema_order``, or null if it is not listed."""
        order = lit([name.lower() for name in self.schema_order]).cast("array<string>")
        return nullifzero(array_position(order, lower("schema_name"))).cast("int")


DEFAULT_SCOPE = Scope()
EVERYTHING = Scope(excluded_schemas=())


class CatalogExport:
    """The system catalog relations of any number of versions.

    ``relation`` returns a raw relation by name. Raw exports contain duplicate rows, so the properties
    deduplicate each keyed relation to one row per key.
    """

    def __init__(self, load_relation: Callable[[str], DataFrame]):
        self.relation = cache(load_relation)

    def of_versions(self, versions: DataFrame) -> CatalogExport:
        """Filter the export to the given distinct versions."""

        def load_filtered(name: str) -> DataFrame:
            df = self.relation(name)
            return (
                join_lookup(df, versions, VERSION_KEY_COLS, "left_semi")
                if name in VERSIONED_RELATION_SCHEMAS
                else df
            )

        return CatalogExport(load_filtered)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Return the distinct values of ``columns`` in a relation, using all columns if none are given."""
        return self.relation(name).select(list(columns) or "*").distinct()

    @property
    def tables(self) -> DataFrame:
        """One row per table, with its schema and dates."""
        return self.relation("sys_tables").dropDuplicates(TABLE_JOIN_KEYS)

    @property
    def columns(self) -> DataFrame:
        """One row per column, including columns of non-table objects."""
        return self.relation("sys_columns").dropDuplicates(COLUMN_JOIN_KEYS)

    @property
    def foreign_keys(self) -> DataFrame:
        """One row per foreign key constraint, with its name."""
        return self.relation("sys_foreign_keys").distinct()

    @property
    def foreign_key_columns(self) -> DataFrame:
        """One row per foreign key constraint and referencing column (``object_id``, ``column_id``)."""
        renames = {"parent_object_id": "object_id", "parent_column_id": "column_id"}
        fk_columns = self.relation("sys_foreign_key_columns").withColumnsRenamed(
            renames
        )
        return fk_columns.distinct()

    @property
    def properties(self) -> DataFrame:
        """Extended properties of columns, or of the table if ``column_id`` is 0. Not deduplicated."""
        renames = {"major_id": "object_id", "minor_id": "column_id"}
        return self.relation("sys_extended_properties").withColumnsRenamed(renames)

    @property
    def primary_keys(self) -> DataFrame:
        """One row per primary key index."""
        indexes = self.relation("sys_indexes").filter("is_primary_key")
        return indexes.select(*TABLE_KEY_COLS, "index_id").distinct()


def _matches_name_filter(
    column: str, names: Sequence[str], patterns: Sequence[str]
) -> Column:
    conditions = [col(column).ilike(pattern) for pattern in patterns]
    if names:
        conditions.append(lower(column).isin([name.lower() for name in names]))
    return reduce(operator.or_, conditions) if conditions else lit(True)
