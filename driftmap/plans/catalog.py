"""Jobs that validate catalog exports, describe their columns and track their history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from driftmap.functions.json_text import properties_json
from driftmap.operators import catalog, catalog_checks, catalog_history
from driftmap.operators.dumps import SCHEMA_DUMP
from driftmap.operators.export import (
    DEFAULT_SCOPE,
    EXCLUDED_SCHEMAS,
    CatalogExport,
    Scope,
)
from driftmap.operators.relational import join_lookup
from driftmap.schemas import COLUMN_KEY_COLS, COLUMN_RECORD_TYPES, TABLE_KEY_COLS
from driftmap.scratch import shuffle_cleanup, stage
from driftmap.sources.dump_files import DumpStore
from driftmap.sources.output import OutputFolder
from driftmap.sources.tables import read_export, read_input

_NAME_COLS = ["schema_name", "table_name", "column_name"]
_FINGERPRINT_COLS = ["full_field_name", "sha256_hash"]


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the exported relations and return their row counts for each version."""
    export = read_export(spark, data_dir)
    # sys_types is not versioned, so it is validated but not counted.
    export.relation("sys_types")
    return catalog_checks.delivery_inventory(export)


def catalog_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's orphaned rows, which would otherwise show up as false drift."""
    return catalog_checks.dangling_rows(read_export(spark, data_dir))


def filter_scope(
    spark: SparkSession,
    data_dir: str,
    excluded_schemas: Sequence[str] = EXCLUDED_SCHEMAS,
    table_patterns: Sequence[str] = ("case%",),
    column_patterns: Sequence[str] = ("%id",),
) -> DataFrame:
    """Filter columns across all databases by name pattern; defaults to the id columns of case tables."""
    export = read_export(spark, data_dir)
    scope = Scope(excluded_schemas, table_patterns, column_patterns)
    # Deduplicate after filtering so that the patterns are applied before any shuffle.
    columns = (
        export.relation("sys_columns")
        .filter(scope.has_column())
        .dropDuplicates(COLUMN_KEY_COLS)
    )
    tables = (
        export.relation("sys_tables")
        .filter(scope.has_table())
        .dropDuplicates(TABLE_KEY_COLS)
    )
    return join_lookup(columns, tables, TABLE_KEY_COLS).select(
        *COLUMN_KEY_COLS, *_NAME_COLS
    )


def describe_columns(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Format each column's data type and size, nullability and table type as strings."""
    export = read_export(spark, data_dir)
    columns = catalog.describe_columns(
        export.relation("sys_columns"), export.relation("sys_types")
    )
    tables = catalog.describe_tables(export.relation("sys_tables"))
    return catalog.columns_in_scope(columns, tables, scope).select(
        *COLUMN_KEY_COLS,
        *_NAME_COLS,
        "data_type",
        "data_type_with_size",
        "is_nullable",
        "table_type",
    )


def flag_primary_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag whether each column is part of its table's primary key."""
    return _columns_with_primary_keys(read_export(spark, data_dir), scope)


def resolve_column_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag primary key columns and resolve each foreign key to its referenced schema, table and column."""
    return _read_columns_with_keys(spark, data_dir, scope).select(
        *COLUMN_KEY_COLS,
        "constraint_object_id",
        "is_unique",
        *catalog.REFERENCE_COLUMNS,
        "foreign_key_name",
    )


def resolve_foreign_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List every foreign key column with the names of its referenced schema, table and column."""
    return (
        _read_columns_with_keys(spark, data_dir, scope)
        .filter(col("constraint_object_id").isNotNull())
        .select(
            *COLUMN_KEY_COLS,
            "constraint_object_id",
            "foreign_key_name",
            *_NAME_COLS,
            *catalog.REFERENCE_COLUMNS,
        )
    )


def collect_column_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each column's extended properties into the JSON string used in its fingerprint."""
    export = read_export(spark, data_dir)
    property_count = size("property_list").cast("bigint").alias("property_count")
    return (
        catalog.column_properties(export)
        .join(export.columns, COLUMN_KEY_COLS, "left_semi")
        .select(
            *COLUMN_KEY_COLS,
            property_count,
            properties_json(col("property_list")).alias("extended_properties"),
        )
    )


def column_catalog(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join the relations into a flat column catalog with types, keys, extended properties and timestamps."""
    record_cols = [
        name for name in COLUMN_RECORD_TYPES if name not in _FINGERPRINT_COLS
    ]
    return _read_column_catalog(spark, data_dir, scope).select(
        *TABLE_KEY_COLS,
        "constraint_object_id",
        "server_name",
        "database_name",
        *_NAME_COLS[:2],
        *record_cols,
    )


def column_fingerprint(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each catalog column's fully qualified name and the SHA-256 hash of its definition."""
    return catalog.build_column_catalog(
        read_export(spark, data_dir), scope=scope
    ).select(
        *TABLE_KEY_COLS, "column_order", "constraint_object_id", *_FINGERPRINT_COLS
    )


def nest_table_documents(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build one JSON document per table, including column fingerprints, without saving it."""
    return catalog.to_schema_dump_lines(_read_column_catalog(spark, data_dir, scope))


def schema_metadata_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    uncompressed: bool = False,
) -> DataFrame:
    """Convert catalog exports to schema dumps and write them under ``schema_dumps``.

    The text files are gzipped unless ``uncompressed`` is set. The comparison jobs read both formats.
    """
    store = DumpStore(
        OutputFolder(spark, output_dir), SCHEMA_DUMP, gzip=not uncompressed
    )
    with shuffle_cleanup(spark):
        documents = stage(nest_table_documents(spark, data_dir, scope))
        lines = documents.withColumnRenamed("table_metadata", "line_text")
        store.replace(lines, read_input(spark, data_dir, "sys_tables"))
    return documents


def renames_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """List renames confirmed by id, which a name-based comparison reports as a deletion and an addition."""
    return catalog_history.detect_renames_by_id(read_export(spark, data_dir))


def identical_schema_groups(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group the versions that have the same schema, within and across databases."""
    return catalog_history.group_identical_schemas(
        describe_columns(spark, data_dir, scope)
    )


def current_catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new exports into ``current_columns``, the stored table of every database's columns.

    The backlog is committed first, followed by each database's latest version, so an interruption
    between the two writes loses only the last step.
    """
    store = OutputFolder(spark, output_dir).store(
        "current_columns", ["database_id"], catalog_history.CURRENT_COLUMNS_SCHEMA
    )
    columns = read_export(spark, data_dir).relation("sys_columns")
    unmerged_exports = stage(
        catalog_history.get_unmerged_exports(columns, store.read())
    )
    later_versions = col("later_versions")
    for in_batch, is_last in [
        (later_versions > 0, later_versions == 1),
        (later_versions == 0, later_versions == 0),
    ]:
        store.replace(
            catalog_history.merge_exports(
                store.read(), unmerged_exports.filter(in_batch), is_last
            )
        )
    return store.read().select(
        "database_id",
        "object_id",
        "column_id",
        "column_name",
        "user_type_id",
        "max_length",
        "is_nullable",
        "inserted_version_no",
        "changed_version_no",
        "update_count",
    )


def _columns_with_primary_keys(export: CatalogExport, scope: Scope) -> DataFrame:
    column_names = export.relation("sys_columns").select(
        *COLUMN_KEY_COLS, "column_name"
    )
    columns = catalog.columns_in_scope(
        column_names, export.relation("sys_tables"), scope
    )
    return catalog.flag_primary_keys(columns, export).select(
        *COLUMN_KEY_COLS, *_NAME_COLS, "is_unique"
    )


def _read_columns_with_keys(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    export = read_export(spark, data_dir)
    return catalog.resolve_foreign_keys(
        _columns_with_primary_keys(export, scope), export
    )


def _read_column_catalog(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    version_registry = read_input(spark, data_dir, "db_versions")
    return catalog.build_column_catalog(
        read_export(spark, data_dir), version_registry, scope
    )
