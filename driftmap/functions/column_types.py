"""Expressions for formatting and comparing column types and decoding table types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    rtrim,
    upper,
    when,
)

# Types declared with a length, and types declared with precision and scale.
SIZED_TYPES = ("char", "varchar", "nchar", "nvarchar")
SCALED_TYPES = ("decimal", "numeric")

# Maps system catalog object type codes to the names used in documents.
TABLE_TYPES = {"1": "SYSTEM_TABLE", "U": "USER_TABLE", "V": "VIEW"}

UNLIMITED_LENGTH = -1


def format_yes_no(flag: Column) -> Column:
    """Return ``YES`` for true and ``NO`` for false or null."""
    return when(flag, "YES").otherwise("NO")


def format_sized_type(
    type_name: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """``varchar(50)``, ``nvarchar(max)``, ``decimal(18,2)`` or the bare name. Lengths are bytes."""
    length_text = when(length == UNLIMITED_LENGTH, "max").otherwise(
        length.cast("string")
    )
    precision_scale = concat(precision.cast("string"), lit(","), scale.cast("string"))
    return (
        when(
            lower(type_name).isin(*SIZED_TYPES),
            concat(type_name, lit("("), length_text, lit(")")),
        )
        .when(
            lower(type_name).isin(*SCALED_TYPES),
            concat(type_name, lit("("), precision_scale, lit(")")),
        )
        .otherwise(type_name)
    )


def decode_table_type(type_code: Column) -> Column:
    """Map a space-padded object type code to its name. Unrecognized codes get the suffix ``- is UNKNOWN``."""
    code = rtrim(type_code)
    cases = [
        when(upper(code) == key, type_name) for key, type_name in TABLE_TYPES.items()
    ]
    return coalesce(*cases, concat(code, lit("- is UNKNOWN")))


def is_narrower(new_type: Column, old_type: Column) -> Column:
    """Check whether a sized type was narrowed. Returns false or null if the sizes are not comparable.

    Narrowing means a shorter length, with ``(max)`` as the longest, or fewer digits on either side of
    the decimal point.
    """
    narrowed = [
        new < old
        for new, old in zip(_parse_type_size(new_type), _parse_type_size(old_type))
    ]
    return narrowed[0] | narrowed[1] | narrowed[2]


def _parse_type_size(sized_type: Column) -> tuple[Column, Column, Column]:
    """Parse a type string into length, integer digits and scale, each null where not applicable."""

    def extract_number(pattern: str) -> Column:
        return regexp_extract(sized_type, pattern, 1).try_cast("double")

    is_unlimited = lower(sized_type).endswith("(max)")
    length = when(is_unlimited, float("inf")).otherwise(extract_number(r"\((\d+)\)\z"))
    precision = extract_number(r"\((\d+),\d+\)\z")
    scale = extract_number(r"\(\d+,(\d+)\)\z")
    return length, precision - scale, scale
