"""Operators for snapshot documents. Each holds the column records and load position of one table write.

All name comparisons are case-insensitive. ``file_key`` and ``field_key`` are the lowercased file
name and full field name, which identify a table and a column within a version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    struct,
    when,
    zip_with,
)

from driftmap.functions.changes import select_flagged_names
from driftmap.functions.names import document_file_name
from driftmap.operators.load_order import LEAF, ROOT, ROOT_LEAF, SECTIONS
from driftmap.operators.relational import join_lookup, latest_per_key, union_all
from driftmap.schemas import MISSING_HASH, PRIMARY_KEY_MARKER, VERSION_KEY_COLS
from driftmap.scratch import stage

FILE_KEY_COLS = [*VERSION_KEY_COLS, "file_key"]


def column_count() -> Column:
    """Return the length of a document's column list, or null if the list is null."""
    return array_size("column_list").alias("column_count")


def all_properties() -> Column:
    """Flatten the extended properties of all columns in a document into one array."""
    property_arrays = array_compact(col("column_list.extended_properties"))
    return coalesce(flatten(property_arrays), array())


def format_hash(stored_hash: Column) -> Column:
    """Format a stored hash for reports: lowercased, or ``Missing`` if null or empty."""
    return when(stored_hash != "", lower(stored_hash)).otherwise(MISSING_HASH)


def prune_record_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Prune each record to its name and the given fields so that no other fields are read."""
    selected_cols = [
        col(f"column_list.{name}").alias(name) for name in ("full_field_name", *fields)
    ]
    pruned_records = arrays_zip(*selected_cols).alias("column_list")
    return documents.select(
        "write_id", *VERSION_KEY_COLS, "file_name", "hierarchy", pruned_records
    )


def get_latest_documents(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently written document for each table in each version."""
    keyed_df = documents.withColumn("file_key", lower("file_name"))
    return latest_per_key(keyed_df, FILE_KEY_COLS, ["write_id"], *aggregates)


def explode_records(documents: DataFrame) -> DataFrame:
    """Explode to one row per named record, with its document's fields, ``list_position`` and ``field_key``."""
    document_cols = [name for name in documents.columns if name != "column_list"]
    return (
        documents.select(
            *document_cols, posexplode("column_list").alias("index", "record")
        )
        .select(*document_cols, (col("index") + 1).alias("list_position"), "record.*")
        .filter(col("full_field_name").isNotNull())
        .withColumn("field_key", lower("full_field_name"))
    )


def flatten_columns(documents: DataFrame) -> DataFrame:
    """Return one record per column in the latest documents, keeping the last of any duplicates.

    Both deduplication steps group by table first, so they share a single shuffle of the documents.
    """
    records_df = explode_records(get_latest_documents(documents))
    return latest_per_key(records_df, [*FILE_KEY_COLS, "field_key"], ["list_position"])


def audit_stored_order(documents: DataFrame) -> DataFrame:
    """Find stored load positions that are inconsistent with the foreign keys in the same snapshot."""

    def get_referenced_file_key(schema: Column, table: Column) -> Column:
        is_foreign_key = (schema != PRIMARY_KEY_MARKER) & (table != PRIMARY_KEY_MARKER)
        return when(is_foreign_key, lower(document_file_name(schema, table)))

    referenced_keys = zip_with(
        "column_list.referenced_schema_name",
        "column_list.referenced_table_name",
        get_referenced_file_key,
    )
    parent_keys = array_remove(
        array_distinct(array_compact(referenced_keys)), lower("file_name")
    )
    projected_df = documents.select(
        "write_id",
        *VERSION_KEY_COLS,
        "file_name",
        "section_level",
        "hierarchy",
        parent_keys.alias("targets"),
    )
    tables_df = stage(get_latest_documents(projected_df))
    references_df = tables_df.withColumn("other_file_name", explode("targets")).drop(
        "targets"
    )
    is_root = col("section_level") == SECTIONS[ROOT]

    parent_join_keys = [*VERSION_KEY_COLS, "other_file_name"]
    parents_df = tables_df.select(
        *FILE_KEY_COLS, struct("section_level", "hierarchy")
    ).toDF(*parent_join_keys, "parent")
    reference_rules = {
        "root_with_parent": is_root,
        "parent_missing": col("parent").isNull(),
        "leaf_with_child": col("parent.section_level").isin(
            SECTIONS[ROOT_LEAF], SECTIONS[LEAF]
        ),
        "out_of_order": col("parent.hierarchy") >= col("hierarchy"),
    }
    reference_violations_df = join_lookup(
        references_df, parents_df, parent_join_keys, "left"
    ).select(
        *FILE_KEY_COLS,
        "other_file_name",
        explode(select_flagged_names(reference_rules)).alias("rule"),
    )

    referenced_tables_df = (
        references_df.select(*parent_join_keys, lit(True))
        .distinct()
        .toDF(*FILE_KEY_COLS, "has_child")
    )
    table_rules = {
        "unranked": col("hierarchy").isNull(),
        "root_without_child": is_root & col("has_child").isNull(),
    }
    table_violations_df = tables_df.join(
        referenced_tables_df, FILE_KEY_COLS, "left"
    ).select(*FILE_KEY_COLS, explode(select_flagged_names(table_rules)).alias("rule"))
    return union_all([reference_violations_df, table_violations_df]).select(
        *VERSION_KEY_COLS, "rule", col("file_key").alias("file_name"), "other_file_name"
    )
