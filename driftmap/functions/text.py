"""Expressions for handling lines, timestamps and CSV records in dumps and logs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_csv,
    lit,
    lower,
    octet_length,
    replace,
    rpad,
    split_part,
    substring,
    substring_index,
    when,
)

EXACT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?Z?\z"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Matches regexes that consist only of a literal anchored to the end of the string.
_LITERAL_SUFFIX_PATTERN = re.compile(r"((?:\w|\\\W)+)\\z", re.ASCII)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return from a line. Null is treated as an empty string."""
    text = coalesce(line, lit(""))
    # Slice by bytes to avoid counting the characters in long lines.
    stripped = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return when(text.endswith("\r"), stripped).otherwise(text)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces and tabs."""
    return ~text.rlike(r"[^ \t]")


def contains_ignoring_case(text: Column, part: str) -> Column:
    """Check for a substring case-insensitively, trying an exact match first to avoid lowercasing long lines."""
    return text.contains(part) | lower(text).contains(part.lower())


def contains_match(text: Column, regex: str) -> Column:
    """Check for a regex match, using ``endswith`` for literal suffixes to avoid scanning long lines."""
    if suffix_match := _LITERAL_SUFFIX_PATTERN.fullmatch(regex):
        return text.endswith(re.sub(r"(?s)\\(.)", r"\1", suffix_match[1]))
    return text.rlike(regex)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and ``Z`` suffix. Returns null for other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-01-31T09:05:00.120``, truncating to milliseconds and omitting a zero fraction.

    Built from a plain string cast because ``date_format`` applies the session time zone and would
    shift times that fall in a daylight saving gap.
    """
    text = timestamp.cast("string")
    date_time = replace(substring_index(text, ".", 1), lit(" "), lit("T"))
    millis = rpad(split_part(text, lit("."), lit(2)), 3, "0")
    return concat(
        date_time, when(millis == "000", "").otherwise(concat(lit("."), millis))
    )


def is_csv_record(text: Column, width: int) -> Column:
    """Check whether a line has exactly ``width`` well-formed CSV fields with all quotes closed.

    Unlike Spark's CSV parser, this rejects a line that is truncated inside its last quoted value.
    """
    return text.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{width - 1}}}\z"
    )


def parse_csv_record(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a well-formed CSV line into a struct of strings. Empty fields become null; values are not trimmed."""
    schema = ", ".join(f"{name} STRING" for name in field_names)
    return from_csv(text, schema, {"escape": '"'})
