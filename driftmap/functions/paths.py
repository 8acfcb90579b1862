"""Expressions for parsing file names, directories, versions and Hive-style partition values from paths."""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    collect_set,
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from driftmap.schemas import VERSION_KEY_COLS

# Represents a null value in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Captures the integer part, the fractional part and the exponent.
_NUMBER_PATTERN = r"[+-]?(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MAX_DECIMAL_PRECISION = 38

# The precision Spark uses when widening each integer type to a decimal.
_INTEGER_DIGITS = {"int": 10, "bigint": 20}


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def parent_directory(path: Column) -> Column:
    """Return the part of a path before the last slash."""
    return left(path, length(path) - length(file_name(path)) - 1)


def relativize_path(base_dir: str, path: Column) -> Column:
    """Return ``path`` relative to ``base_dir``, which must contain it."""
    return substr(path, lit(len(base_dir) + 2))


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded name, returning it unchanged if it contains an invalid escape."""
    # Escape plus signs first, since URL decoding would turn them into spaces.
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def uri_to_qualified_path(uri: Column) -> Column:
    """Convert a file URI reported by a Spark scan to the format returned by ``files.qualify_path``."""
    return regexp_replace(percent_decode(uri), r"\A([^/]+):///", "$1:/")


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name matches a glob pattern, ignoring case. Names starting with a dot never match."""
    return name.rlike(rf"(?iu)\A(?!\.){fnmatch.translate(pattern)}")


def parse_path_version(path: Column) -> list[Column]:
    """Extract ``database_id`` and ``version_no`` from the innermost matching directories, or null if absent."""
    return [
        regexp_extract(path, rf"(?s).*/{name}=(-?\d+)/", 1)
        .try_cast(data_type)
        .alias(name)
        for name, data_type in zip(VERSION_KEY_COLS, ("bigint", "int"))
    ]


def lacks_version(path: Column) -> Column:
    """Check whether ``parse_path_version`` returns null for either version key column."""
    database_id, version_no = parse_path_version(path)
    return database_id.isNull() | version_no.isNull()


def parse_partition_values(directory: Column) -> Column:
    """Parse each ``name=value`` path segment into a ``column_name`` and ``value`` struct, outermost first."""

    def parse_segment(segment: Column) -> Column:
        name = substring_index(segment, "=", 1)
        value = nullif(substr(segment, length(name) + 2), lit(NULL_PARTITION_VALUE))
        return struct(
            percent_decode(name).alias("column_name"),
            percent_decode(value).alias("value"),
        )

    return transform(
        F.filter(split(directory, "/"), lambda segment: segment.rlike("(?s)^[^=]+=.")),
        parse_segment,
    )


def partition_layout_pattern(directory: Column) -> Column:
    """Replace partition values and non-partition segments with wildcards, e.g. ``*/year=*/month=*``."""
    return regexp_replace(directory, "([^/=]+=)?[^/]+", "$1*")


def partition_base(directory: Column) -> Column:
    """Return the slash-prefixed base path above the last run of ``name=value`` segments, or an empty string."""
    partition_pattern = "[^/=]+=[^/]"
    return regexp_extract(
        concat(lit("/"), directory),
        rf"(?s)\A(.*/(?!{partition_pattern})[^/]+)/{partition_pattern}",
        1,
    )


def infer_partition_type(value: Column) -> Column:
    """Aggregate a partition column's values into the type that Spark would infer for it."""
    value_types = collect_set(_infer_narrowest_type(value))

    def all_types_in(*allowed_types: str) -> Column:
        return size(array_except(value_types, lit(list(allowed_types)))) == 0

    int_precisions = [
        when(array_contains(value_types, int_type), precision)
        for int_type, precision in _INTEGER_DIGITS.items()
    ]
    precision = greatest(F.max(_count_integer_digits(value)), *int_precisions)
    return (
        when(size(value_types) == 0, "void")
        .when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(
            all_types_in("int", "bigint", "decimal"),
            format_string("decimal(%d,0)", precision),
        )
        .when(all_types_in("int", "double"), "double")
        .when(all_types_in("date"), "date")
        .when(all_types_in("date", "timestamp"), "timestamp")
        .otherwise("string")
    )


def cast_partition_value(value: Column, data_type: Column) -> Column:
    """Return a struct that sorts by the type from ``infer_partition_type``, nulls first, with the value in ``text``."""
    is_integral = data_type.isin(*_INTEGER_DIGITS) | data_type.startswith("decimal")
    as_decimal = when(
        is_integral, value.try_cast(f"decimal({_MAX_DECIMAL_PRECISION},0)")
    )
    as_double = when(data_type == "double", value.try_cast("double"))
    as_timestamp = when(data_type == "timestamp", value.try_cast("timestamp_ntz"))
    text = coalesce(
        *[
            typed_value.cast("string")
            for typed_value in (as_decimal, as_double, as_timestamp)
        ],
        value,
    )
    return struct(
        as_decimal.alias("whole"), as_double.alias("real"), text.alias("text")
    )


def _infer_narrowest_type(value: Column) -> Column:
    def parses_as(data_type: str, pattern: str) -> Column:
        return (
            value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(data_type).isNotNull()
        )

    return (
        when(parses_as("int", r"[+-]?\d+"), "int")
        .when(parses_as("bigint", r"[+-]?\d+"), "bigint")
        .when(_count_integer_digits(value).isNotNull(), "decimal")
        .when(
            parses_as("double", rf"{_NUMBER_PATTERN}[dDfF]?|[+-]?(?:NaN|Infinity)"),
            "double",
        )
        .when(parses_as("date", _DATE_PATTERN), "date")
        .when(
            parses_as("timestamp_ntz", rf"{_DATE_PATTERN} \d\d:\d\d:\d\d(?:\.\d)?"),
            "timestamp",
        )
        .when(value.isNotNull(), "string")
    )


def _count_integer_digits(value: Column) -> Column:
    """Count the digits of a numeric string that has no fractional digits and fits a decimal; otherwise return null."""
    integer_part, fraction, exponent = (
        regexp_extract(value, rf"\A{_NUMBER_PATTERN}\z", group) for group in (1, 2, 3)
    )
    trailing_zeros = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast(
        "bigint"
    ) - length(fraction)
    digits = (
        length(regexp_replace(concat(integer_part, fraction), r"\A0+(?=\d)", ""))
        + trailing_zeros
    )
    return when(
        (trailing_zeros >= 0) & digits.between(1, _MAX_DECIMAL_PRECISION), digits
    )
