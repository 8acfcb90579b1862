"""Change detection and classification for values, rows and groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count_if,
    lower,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

ADDED = "Added"
DELETED = "Deleted"
CHANGED = "Changed"
UNCHANGED = "Unchanged"
ACTIONS = (ADDED, DELETED, CHANGED, UNCHANGED)
ACTION_COUNTS = [action.lower() for action in ACTIONS]


def canonicalize(
    value: Column, data_type: DataType, *, ignore_case: bool = False
) -> Column:
    """Return a comparable, hashable canonical form that two values share if and only if they are equal.

    Recursively converts maps to sorted entry arrays and normalizes -0.0 to 0.0.
    """

    def canonicalize_child(child: Column, child_type: DataType) -> Column:
        return canonicalize(child, child_type, ignore_case=ignore_case)

    if isinstance(data_type, StringType) and ignore_case:
        return lower(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: canonicalize_child(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(canonicalize_child(map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        fields = [
            canonicalize_child(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def differs(
    new: Column, old: Column, normalize: Callable[[Column], Column] | None = None
) -> Column:
    """Check whether two values differ after optional normalization, using null-safe equality.

    Identical values skip normalization, since most values do not change between versions.
    """
    unequal = ~new.eqNullSafe(old)
    return (
        unequal & ~normalize(new).eqNullSafe(normalize(old)) if normalize else unequal
    )


def select_flagged_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    # Unlike array_compact, array_remove supports whole-stage code generation.
    names = array(
        *[when(condition, name).otherwise("") for name, condition in conditions.items()]
    )
    return array_remove(names.cast("array<string>"), "")


def classify_row_change(new: Column, old: Column, changed_fields: Column) -> Column:
    """Return a row's change action from its new and old versions and the array of changed fields."""
    return (
        when(old.isNull(), ADDED)
        .when(new.isNull(), DELETED)
        .when(size(changed_fields) > 0, CHANGED)
        .otherwise(UNCHANGED)
    )


def count_actions(action: Column) -> list[Column]:
    """Return the ``added``, ``deleted``, ``changed`` and ``unchanged`` count aggregates."""
    return [count_if(action == name).alias(name.lower()) for name in ACTIONS]


def classify_group_change(
    added: Column, deleted: Column, changed: Column, unchanged: Column
) -> Column:
    """Return the action shared by all rows in a group, or ``Changed`` if the actions are mixed."""
    total = added + deleted + changed + unchanged
    return (
        when(added == total, ADDED)
        .when(deleted == total, DELETED)
        .when(unchanged == total, UNCHANGED)
        .otherwise(CHANGED)
    )


def classify_group_from_counts() -> Column:
    """Apply ``classify_group_change`` to the count columns produced by ``count_actions``."""
    return classify_group_change(*map(col, ACTION_COUNTS))
