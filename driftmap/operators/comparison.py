"""Compare snapshots by pairing records per comparison and column, and build the change log from the pairs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get_json_object,
    inline,
    lit,
    lower,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from driftmap.functions.changes import (
    ADDED,
    CHANGED,
    DELETED,
    UNCHANGED,
    differs,
    select_flagged_names,
)
from driftmap.functions.json_text import properties_json
from driftmap.functions.names import format_bracketed_list
from driftmap.operators.pairs import (
    is_matched,
    latest_per_side,
    newest,
    pair_adjacent_versions,
    with_change_status,
    with_differences,
)
from driftmap.operators.relational import join_lookup, join_tiled, union_all
from driftmap.operators.snapshots import FILE_KEY_COLS, explode_records, format_hash
from driftmap.operators.versions import (
    COMPARISON_KEY_COLS,
    SOURCE_VERSION_COLS,
    rename_version_to_source,
    assign_sides,
    explode_comparison_sides,
)
from driftmap.schemas import EXTRA_MEMBERS_COL, VERSION_KEY_COLS, json_member_name
from driftmap.scratch import stage
from driftmap.session import sort_task_count

HASH_ATTRIBUTE = json_member_name("sha256_hash")
RANK_ATTRIBUTE = json_member_name("hierarchy")

# Change log remark for each action. The CHANGED remark is followed by the changed attribute names.
REMARKS = {
    ADDED: "Added in version (n)",
    DELETED: "Deleted from version (n-1)",
    CHANGED: "Differences detected in columns: ",
    UNCHANGED: "No changes detected",
}

FILE_COMPARISON_KEY = [*COMPARISON_KEY_COLS, "file_key"]
DRIFT_COLUMNS = ["file_name", "full_field_name", "action", "changed_columns"]
_DOCUMENT_COLUMNS = ["write_id", "file_name", "hierarchy", "column_list"]


def _as_text(value: Column) -> Column:
    return value.cast("string")


def _hash_or_empty(stored: Column) -> Column:
    return lower(coalesce(stored, lit("")))


def _property_set(properties: Column) -> Column:
    # Serialize entries so they are deduplicated by hashing; structs would be compared pairwise.
    def to_lowercase_json(entry: Column) -> Column:
        return to_json(
            array(lower(entry["property_name"]), lower(entry["property_value"]))
        )

    distinct_entries = sort_array(
        array_distinct(transform(properties, to_lowercase_json))
    )
    return when(size(properties) > 0, distinct_entries)


class Attribute(NamedTuple):
    """A record field to compare, with its normalization and display functions."""

    field: str
    normalize: Callable[[Column], Column] | None = lower
    render: Callable[[Column], Column] = _as_text

    @property
    def name(self) -> str:
        """The attribute name used in reports."""
        return json_member_name(self.field)

    def differs(self, left: str = "new", right: str = "old") -> Column:
        """Return whether this attribute differs between two records, by default ``new`` and ``old``."""
        return differs(col(left)[self.field], col(right)[self.field], self.normalize)


# Attributes to compare, in reporting order. Timestamps are never compared.
ATTRIBUTES = (
    Attribute("sha256_hash", _hash_or_empty),
    Attribute("column_name"),
    Attribute("column_order", normalize=None),
    Attribute("data_type"),
    Attribute("data_type_with_size"),
    Attribute("is_nullable"),
    Attribute("is_unique"),
    Attribute("table_type"),
    Attribute("referenced_schema_name"),
    Attribute("referenced_table_name"),
    Attribute("referenced_column_name"),
    Attribute("foreign_key_name"),
    Attribute("extended_properties", _property_set, properties_json),
    Attribute("hierarchy", normalize=None),
)


def match_snapshots(
    documents: DataFrame, comparisons: DataFrame, tables: DataFrame | None = None
) -> DataFrame:
    """Return the record pairs for each comparison. Documents may be duplicated or rewritten.

    Each comparison must be against an earlier version of the same database, and a database's comparisons
    must not overlap in time; otherwise use ``match_any_versions``. ``tables`` optionally restricts each newer
    version to the given ``file_key`` values. Records are matched by name, keeping the last record per name.
    """
    histories = _build_table_histories(
        documents, comparisons, tables, _count_records(documents)
    )
    return _pair_records(histories.filter("is_current"))


def match_all_documents(
    documents: DataFrame, comparisons: DataFrame, records: int = 0
) -> DataFrame:
    """Pair records like ``match_snapshots``, but include documents sharing a file name as different tables.

    Pass an approximate record count as ``records`` to avoid counting them.
    """
    histories = _build_table_histories(
        documents, comparisons, records=records or _count_records(documents)
    )
    return _pair_records(histories)


def match_documents(documents: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Pair whole tables like ``match_snapshots``, with each side's last written document as ``new`` or ``old``."""
    histories = _build_table_histories(documents, comparisons).drop("is_current")
    return pair_adjacent_versions(histories, ["file_key"], ["write_id"])


def match_any_versions(documents: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Pair records like ``match_snapshots`` for arbitrary comparisons, e.g. many databases against one baseline."""
    sides = join_documents_by_version(documents, explode_comparison_sides(comparisons))
    records = explode_records(sides.repartition(*FILE_COMPARISON_KEY))
    keys = [*FILE_COMPARISON_KEY, "field_key"]
    record = struct(
        *[name for name in records.columns if name not in (*keys, "is_new")]
    )
    return records.groupBy(*keys).agg(*latest_per_side(record, col("list_position")))


def join_documents_by_version(
    documents: DataFrame, version_refs: DataFrame
) -> DataFrame:
    """Join each row of ``version_refs`` to all current documents of its ``SOURCE_VERSION_COLS`` version.

    Only document keys are joined by version. The full documents are then joined by table, with hot keys
    spread across several tasks to mitigate skew.
    """
    keyed_documents = rename_version_to_source(_with_file_key(documents))
    table_keys = [*SOURCE_VERSION_COLS, "file_key"]
    latest_writes = keyed_documents.groupBy(*table_keys).agg(
        F.max("write_id").alias("write_id")
    )
    referenced_writes = stage(
        join_tiled(latest_writes, stage(version_refs), SOURCE_VERSION_COLS)
    )
    return join_tiled(
        keyed_documents, referenced_writes, [*table_keys, "write_id"]
    ).drop(*SOURCE_VERSION_COLS)


def _with_file_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        *VERSION_KEY_COLS, *_DOCUMENT_COLUMNS, lower("file_name").alias("file_key")
    )


def _count_records(documents: DataFrame) -> int:
    return (
        documents.agg(F.sum(array_size("column_list.full_field_name"))).first()[0] or 0
    )


def _build_table_histories(
    documents: DataFrame,
    comparisons: DataFrame,
    tables: DataFrame | None = None,
    records: int = 0,
) -> DataFrame:
    """Return the compared documents, shuffled once by table, with the versions each is compared against.

    Joining full documents to the comparisons would add a shuffle by version, so only their keys are joined
    and the result is unioned with the documents. A document ``is_current`` unless a later write supersedes it.
    The partition count scales with ``records``, the number of records to be sorted.
    """
    sides = assign_sides(_with_file_key(documents).select(*FILE_KEY_COLS), comparisons)
    if tables is not None:
        sides = join_lookup(sides, tables, FILE_KEY_COLS, "left_semi")
    is_new = col("is_new")
    new_version = col("version_no")
    old_version = col("previous_version_no")
    is_valid_comparison = (col("previous_database_id") == col("database_id")) & (
        old_version < new_version
    )
    error_message = lit(
        "Only a database and its own past can be paired along a history"
    )
    adjacent_versions = {
        "previous_version_no": when(is_new, old_version),
        "next_version_no": when(~is_new, new_version),
    }
    document_version = (
        when(~is_valid_comparison, raise_error(error_message))
        .when(is_new, new_version)
        .otherwise(old_version)
    )
    version_links = sides.withColumns(
        {"version_no": document_version, **adjacent_versions}
    ).select(*FILE_KEY_COLS, *adjacent_versions)

    document_window = Window.partitionBy("file_key", *VERSION_KEY_COLS)
    # A table's versions compress well, so partitions that Spark coalesced by size would spill when sorted.
    return (
        union_all([_with_file_key(documents), version_links])
        .repartition(
            sort_task_count(documents.sparkSession, records), "file_key", "database_id"
        )
        .withColumns(
            {name: F.max(name).over(document_window) for name in adjacent_versions}
        )
        .withColumn(
            "is_current", col("write_id") == F.max("write_id").over(document_window)
        )
        .filter(col("write_id").isNotNull() & coalesce(*adjacent_versions).isNotNull())
    )


def _pair_records(histories: DataFrame) -> DataFrame:
    records = explode_records(histories.drop("is_current"))
    return pair_adjacent_versions(
        records, ["file_key", "field_key"], ["write_id", "list_position"]
    )


def with_actions(pairs: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Apply ``with_differences`` to all column attributes except those in ``ignore``.

    If the records have extra JSON members, those of the new record are also compared and listed before the rank.
    """
    change_flags = {
        attr.name: attr.differs() for attr in ATTRIBUTES if attr.name not in ignore
    }
    if EXTRA_MEMBERS_COL in pairs.schema["new"].dataType.names:
        rank_flag = {RANK_ATTRIBUTE: change_flags.pop(RANK_ATTRIBUTE, lit(False))}
        changed_extras = F.filter(
            _changed_members(), lambda name: ~name.isin(list(ignore))
        )
        return with_change_status(
            pairs,
            concat(
                select_flagged_names(change_flags),
                changed_extras,
                select_flagged_names(rank_flag),
            ),
        )
    if unknown := set(ignore) - {attribute.name for attribute in ATTRIBUTES}:
        raise ValueError(
            f"Cannot ignore attributes that are not compared: {sorted(unknown)}"
        )
    return with_differences(pairs, change_flags)


def _changed_members() -> Column:
    """Return the names of the new record's changed extra members, treating missing old members as null."""
    new, old = (col(side)[EXTRA_MEMBERS_COL] for side in ("new", "old"))

    def serialize_member(name: Column, value: Column) -> Column:
        return to_json(array(name, lower(value)))

    def serialize_members(members: Column) -> Column:
        return zip_with(members["key"], members["value"], serialize_member)

    missing_as_null = transform(
        array_except(new["key"], old["key"]),
        lambda name: serialize_member(name, lit(None)),
    )
    changed_entries = array_except(
        serialize_members(new), concat(serialize_members(old), missing_as_null)
    )
    names = transform(changed_entries, lambda entry: get_json_object(entry, "$[0]"))
    return when(new != old, names).otherwise(array())


def get_changed_attributes(pairs: DataFrame) -> DataFrame:
    """Return one row per matched pair and changed attribute, with the old and new values as strings."""

    def build_difference(position: int, attribute: Attribute) -> Column:
        values = [
            attribute.render(col(side)[attribute.field]).alias(f"{side}_value")
            for side in ("old", "new")
        ]
        label_cols = lit(attribute.name).alias("attribute"), lit(position).alias(
            "position"
        )
        return when(attribute.differs(), struct(*label_cols, *values))

    differences = array(
        *[
            build_difference(*indexed_attr)
            for indexed_attr in enumerate(ATTRIBUTES, start=1)
        ]
    )
    return pairs.filter(is_matched()).select(
        *VERSION_KEY_COLS,
        "new.file_name",
        "new.full_field_name",
        inline(array_compact(differences)),
    )


def format_remark(action: Column, changed_attributes: Column) -> Column:
    """Format the change log remark for an action."""
    prefix = coalesce(*[when(action == name, text) for name, text in REMARKS.items()])
    return concat(prefix, concat_ws(", ", changed_attributes))


def build_change_log(pairs: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Build the change log, with one row per pair giving the column's change status."""
    return to_log_rows(with_actions(pairs, ignore))


def to_log_rows(pairs: DataFrame) -> DataFrame:
    """Project the output of ``with_differences`` onto the change log schema."""
    return pairs.select(
        *VERSION_KEY_COLS,
        newest("full_field_name").alias("FullFieldName"),
        newest("file_name").alias("FileName"),
        col("action").alias("Action"),
        format_hash(col("new.sha256_hash")).alias("SHA256Hash_from_n"),
        format_hash(col("old.sha256_hash")).alias("SHA256Hash_from_n_minus_1"),
        format_remark(col("action"), col("changed")).alias("AdditionalRemark"),
        format_bracketed_list("changed").alias("ChangedColumns"),
        newest("hierarchy").alias("TableHierarchy"),
        newest("table_created_timestamp").alias("TableCreatedOn"),
        newest("table_last_updated_timestamp").alias("TableUpdatedOn"),
        newest("last_accessed_timestamp").alias("MetadataExtractedOn"),
    )


def detect_structural_drift(pairs: DataFrame) -> DataFrame:
    """Return added, deleted and changed columns, ignoring changes in load rank."""
    return (
        with_actions(pairs, ignore=[RANK_ATTRIBUTE])
        .filter(col("action") != UNCHANGED)
        .select(
            *COMPARISON_KEY_COLS,
            newest("file_name").alias("file_name"),
            newest("full_field_name").alias("full_field_name"),
            "action",
            format_bracketed_list("changed").alias("changed_columns"),
        )
    )
