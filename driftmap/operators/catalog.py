"""Build a flat column catalog from system catalog relations, then nest it into one document per table.

A table has at most hundreds of columns, so collecting them into an array is safe. Columns are shuffled
once, by table. Their keys and extended properties are also aggregated by table, so all downstream joins
and the nesting into documents preserve that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from driftmap.functions.column_types import (
    decode_table_type,
    format_sized_type,
    format_yes_no,
)
from driftmap.functions.digests import definition_hash
from driftmap.functions.json_text import to_document_json, to_dump_json, properties_json
from driftmap.functions.names import format_bracketed_name, document_file_name
from driftmap.functions.text import format_timestamp
from driftmap.operators.export import DEFAULT_SCOPE, CatalogExport, Scope
from driftmap.operators.relational import join_lookup, union_all
from driftmap.schemas import (
    COLUMN_JOIN_KEYS,
    TABLE_JOIN_KEYS,
    COLUMN_KEY_COLS,
    COLUMN_RECORD_TYPES,
    LOAD_POSITION_COLS,
    PRIMARY_KEY_MARKER,
    RECORD_TIMESTAMP_COLS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
    json_member_name,
)
from driftmap.session import task_count

REFERENCE_COLUMNS = [
    "referenced_schema_name",
    "referenced_table_name",
    "referenced_column_name",
]

# The catalog values that make up a column's fingerprint, in hashing order.
FINGERPRINT_COLUMNS = [
    "schema_name",
    "table_name",
    "column_name",
    "column_order",
    "data_type_with_size",
    "is_nullable",
    "is_unique",
    "table_type",
    "referenced_schema_name",
    "referenced_table_name",
    "referenced_column_name",
    "foreign_key_name",
    "extended_properties",
]


def columns_in_scope(
    columns: DataFrame, tables: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct in-scope columns joined with their table's fields, partitioned by table."""
    # Aggregating before the shuffle would sort an entire input split. The data expands considerably
    # afterwards, so fix the partition count to stop Spark from coalescing partitions by size.
    partitioned_df = columns.filter(scope.has_column()).repartition(
        task_count(columns.sparkSession), *TABLE_JOIN_KEYS
    )
    table_columns_df = _collect_per_table(partitioned_df, "columns")
    return (
        tables.filter(scope.has_table())
        .dropDuplicates(TABLE_JOIN_KEYS)
        .join(table_columns_df, TABLE_JOIN_KEYS)
        .select(*tables.columns, inline("columns"))
    )


def describe_columns(columns: DataFrame, types_df: DataFrame) -> DataFrame:
    """Return column ids and names, with data type and nullability formatted as strings.

    Columns whose system and user type ids match no known type are dropped.
    """
    sized_type = format_sized_type(
        *map(col, ["type_name", "max_length", "num_precision", "num_scale"])
    )
    return join_lookup(columns, types_df, ["system_type_id", "user_type_id"]).select(
        *COLUMN_KEY_COLS,
        "column_name",
        col("type_name").alias("data_type"),
        sized_type.alias("data_type_with_size"),
        format_yes_no(col("is_nullable")).alias("is_nullable"),
    )


def describe_tables(tables: DataFrame) -> DataFrame:
    """Add a ``table_type`` label decoded from ``type_code``."""
    return tables.withColumn("table_type", decode_table_type(col("type_code")))


def flag_primary_keys(columns: DataFrame, export: CatalogExport) -> DataFrame:
    """Add ``is_unique``, which is ``YES`` for every primary key column, including those in composite keys."""
    pk_indexes_df = export.relation("sys_indexes").filter("is_primary_key")
    pk_index_ids_df = pk_indexes_df.groupBy(*TABLE_JOIN_KEYS).agg(
        collect_set("index_id").alias("index_ids")
    )
    members = F.filter(
        "members", lambda member: array_contains("index_ids", member["index_id"])
    )
    pk_df = _collect_per_table(export.relation("sys_index_columns"), "members").join(
        pk_index_ids_df, TABLE_JOIN_KEYS
    )
    return (
        columns.join(
            pk_df.select(*TABLE_JOIN_KEYS, members["column_id"].alias("key_columns")),
            TABLE_JOIN_KEYS,
            "left",
        )
        .withColumn(
            "is_unique", format_yes_no(array_contains("key_columns", col("column_id")))
        )
        .drop("key_columns")
    )


def resolve_foreign_keys(columns: DataFrame, export: CatalogExport) -> DataFrame:
    """Explode ``flag_primary_keys`` output to one row per column and foreign key, with the key's target.

    A column with no foreign key keeps a single row. Primary key columns default to ``<Primary Key>``
    when they have no target or the target is missing from the export.
    """
    target_join_keys = ["referenced_object_id", *VERSION_KEY_COLS]
    fk_columns_df = export.foreign_key_columns
    referenced_df = (
        fk_columns_df.groupBy(*target_join_keys)
        .agg(collect_set("referenced_column_id"))
        .toDF(*TABLE_JOIN_KEYS, "ids")
    )
    column_names_df = export.relation("sys_columns").select(
        *COLUMN_KEY_COLS, "column_name"
    )
    name_dfs = [
        column_names_df.join(referenced_df, TABLE_JOIN_KEYS).filter(
            array_contains("ids", col("column_id"))
        ),
        export.relation("sys_tables").select(
            *TABLE_KEY_COLS, "schema_name", "table_name"
        ),
    ]
    column_entry = when(
        col("column_id").isNotNull(), struct("column_id", "column_name")
    )
    targets_df = (
        union_all(name_dfs)
        .groupBy(*TABLE_JOIN_KEYS)
        .agg(
            F.max("schema_name"),
            F.max("table_name"),
            map_from_entries(collect_set(column_entry)),
        )
        .toDF(
            *target_join_keys,
            "referenced_schema_name",
            "referenced_table_name",
            "column_names",
        )
    )
    foreign_key = struct("constraint_object_id", "foreign_key_name", *REFERENCE_COLUMNS)
    foreign_keys_df = (
        join_lookup(fk_columns_df, targets_df, target_join_keys, "left")
        .withColumn(
            "referenced_column_name",
            try_element_at("column_names", col("referenced_column_id")),
        )
        .transform(
            join_lookup,
            export.foreign_keys,
            [*VERSION_KEY_COLS, "constraint_object_id"],
            "left",
        )
        .repartition(*TABLE_JOIN_KEYS)
        .groupBy(*COLUMN_JOIN_KEYS)
        .agg(collect_list(foreign_key).alias("keys"))
    )
    default_target = when(col("is_unique") == "YES", PRIMARY_KEY_MARKER)
    return (
        _join_column_value(columns, foreign_keys_df, "keys")
        .select(*columns.columns, inline_outer("keys"))
        .withColumns(
            {name: coalesce(name, default_target) for name in REFERENCE_COLUMNS}
        )
    )


def column_properties(export: CatalogExport) -> DataFrame:
    """Collect each column's distinct extended properties into a sorted ``property_list``, partitioned by table."""
    properties_df = _collect_per_table(export.properties, "notes").select(
        *TABLE_JOIN_KEYS, inline("notes")
    )
    property_list = sort_array(collect_list(struct("property_name", "property_value")))
    return properties_df.groupBy(*COLUMN_JOIN_KEYS).agg(
        property_list.alias("property_list")
    )


def build_column_catalog(
    export: CatalogExport,
    versions_df: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the column catalog: one fingerprinted row of metadata per column and foreign key it belongs to.

    If the version registry ``versions_df`` is given, rows also include server, database and extraction time.
    """
    tables_df = describe_tables(export.relation("sys_tables"))
    if versions_df is not None:
        version_metadata_df = versions_df.select(
            *VERSION_KEY_COLS, "server_name", "database_name", "extracted_at"
        )
        tables_df = join_lookup(
            tables_df, version_metadata_df, VERSION_KEY_COLS, "left"
        )
    return (
        describe_columns(export.relation("sys_columns"), export.relation("sys_types"))
        .transform(columns_in_scope, tables_df, scope)
        .transform(flag_primary_keys, export)
        .transform(_join_column_value, column_properties(export), "property_list")
        .transform(resolve_foreign_keys, export)
        .withColumn("extended_properties", properties_json(col("property_list")))
        .withColumnsRenamed(
            {
                "column_id": "column_order",
                "create_date": "table_created_timestamp",
                "modify_date": "table_last_updated_timestamp",
                "extracted_at": "last_accessed_timestamp",
            }
        )
        .transform(fingerprint_columns)
    )


def fingerprint_columns(catalog: DataFrame) -> DataFrame:
    """Add ``full_field_name`` and a ``sha256_hash`` that is independent of ids and timestamps."""
    return catalog.withColumns(
        {
            "full_field_name": format_bracketed_name(
                "schema_name", "table_name", "column_name"
            ),
            "sha256_hash": definition_hash(*FINGERPRINT_COLUMNS),
        }
    )


def verify_fingerprints(documents_df: DataFrame) -> DataFrame:
    """Return each record's stored hash, recomputed hash and ``status``. Expects documents parsed verbatim."""
    stored_hash = col("sha256_hash")
    computed_hash = col("computed_hash")
    status = (
        when(stored_hash == computed_hash, "match")
        .when(stored_hash != "", "mismatch")
        .otherwise("missing")
    )
    table_cols = [*VERSION_KEY_COLS, "file_name", "schema_name", "table_name"]
    return (
        documents_df.select(
            *table_cols, posexplode("column_list").alias("index", "record")
        )
        .filter(col("record").isNotNull())
        .select(*table_cols, "index", "record.*")
        .withColumn(
            "extended_properties",
            to_dump_json(col("extended_properties"), keep_nulls=True),
        )
        .withColumn("computed_hash", definition_hash(*FINGERPRINT_COLUMNS))
        .select(
            *VERSION_KEY_COLS,
            "file_name",
            (col("index") + 1).alias("list_position"),
            "full_field_name",
            stored_hash.alias("stored_hash"),
            computed_hash,
            status.alias("status"),
        )
    )


def nest_table_documents(catalog: DataFrame) -> DataFrame:
    """Build one snapshot document per table from ``build_column_catalog`` output with version metadata.

    The object id is used as ``write_id``, so it breaks ties between tables whose names collide.
    """
    fields = [values.alias(name) for name, values in _record_fields(col).items()]
    return _collect_table_entries(catalog).select(
        col("object_id").alias("write_id"),
        *TABLE_KEY_COLS,
        document_file_name("schema_name", "table_name").alias("file_name"),
        "schema_name",
        "table_name",
        arrays_zip(*fields).alias("column_list"),
    )


def to_schema_dump_lines(catalog: DataFrame) -> DataFrame:
    """Build one schema dump JSON string per table from ``build_column_catalog`` output with version metadata."""
    fields = _record_fields(lambda name: format_timestamp(col(name)))
    column_list = arrays_zip(
        *[values.alias(json_member_name(name)) for name, values in fields.items()]
    )
    document = struct(
        "schema_name", "table_name", column_list.alias(json_member_name("column_list"))
    )
    return (
        _collect_table_entries(catalog)
        .withColumn("document", document)
        .select(
            *TABLE_KEY_COLS,
            "schema_name",
            "table_name",
            size("entries").cast("bigint").alias("column_count"),
            to_document_json(col("document")).alias("table_metadata"),
        )
    )


def attach_load_order(
    documents_df: DataFrame, load_order_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each table's load position onto its document.

    Tables without keys have no position. They are kept with nulls so that their changes are still
    reported; ``how="inner"`` drops them, matching the behaviour of merging two dumps.
    """
    positions_df = load_order_df.withColumn(
        "full_table_name", format_bracketed_name("schema_name", "table_name")
    )
    # Without this, Spark may keep the load order's partitioning and shuffle and sort the documents instead.
    copartitioned_df = (
        positions_df.select(*TABLE_KEY_COLS, *LOAD_POSITION_COLS)
        .repartition(*TABLE_JOIN_KEYS)
        .hint("shuffle_hash")
    )
    return documents_df.join(copartitioned_df, TABLE_JOIN_KEYS, how)


def _collect_per_table(df: DataFrame, name: str) -> DataFrame:
    """Collect each table's distinct rows into an array column."""
    row = struct(*[column for column in df.columns if column not in TABLE_KEY_COLS])
    return df.groupBy(*TABLE_JOIN_KEYS).agg(collect_set(row).alias(name))


def _join_column_value(columns: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Left join one value per column, using the table join keys to avoid shuffling either side by column."""
    value_map = map_from_entries(collect_list(struct("column_id", name))).alias(name)
    joined_df = columns.join(
        values.groupBy(*TABLE_JOIN_KEYS).agg(value_map), TABLE_JOIN_KEYS, "left"
    )
    return joined_df.withColumn(name, try_element_at(name, col("column_id")))


def _collect_table_entries(catalog: DataFrame) -> DataFrame:
    """Collect each table's catalog rows into ``entries``, in document order. Timestamps remain at table level."""
    sort_cols = ["column_order", "foreign_key_name", "constraint_object_id"]
    entry = struct(
        *sort_cols,
        *[
            name
            for name in COLUMN_RECORD_TYPES
            if name not in sort_cols + RECORD_TIMESTAMP_COLS
        ],
    )
    return (
        catalog.withColumn("extended_properties", col("property_list"))
        .groupBy(*TABLE_JOIN_KEYS, "schema_name", "table_name", *RECORD_TIMESTAMP_COLS)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )


def _record_fields(timestamp_fn: Callable[[str], Column]) -> dict[str, Column]:
    """Map each record field to an array expression with one value per element of ``entries``."""
    fields = {name: col("entries")[name] for name in COLUMN_RECORD_TYPES}
    return fields | {
        name: array_repeat(timestamp_fn(name), size("entries"))
        for name in RECORD_TIMESTAMP_COLS
    }
