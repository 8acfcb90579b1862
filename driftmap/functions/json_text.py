"""Expressions for serializing JSON in the exact dump format and parsing objects from dump lines."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    concat,
    from_json,
    json_object_keys,
    lit,
    ltrim,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from driftmap.functions.binding import let
from driftmap.schemas import EXTRA_MEMBERS_COL

CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Control characters that have no short escape and whose hex code contains a letter.
_HEX_LETTER_CONTROL_CODES = [
    code for code in range(0x20) if code % 16 > 9 and chr(code) not in "\n\f\r"
]

# Matches up to and including the next brace outside a string literal, or else the remaining text.
_BRACE_TOKEN_PATTERN = r'(?s)(?>[^{}"]*)(?:"[^"\\]*(?:\\.[^"\\]*)*+"[^{}"]*)*+[{}]|.+'
_OBJECT_SEPARATOR_CHARS = " \t\n\x0b\f\r,[]"

# A random key that input cannot predict. If the parser returns it, all preceding text was consumed.
_END_SENTINEL = uuid.uuid4().hex


def split_objects(line: Column) -> Column:
    """Split a line into top-level JSON object strings, whether separated by commas, whitespace or nothing.

    Square brackets between objects and braces inside string literals are ignored. Non-object text becomes
    an empty string and a truncated object is returned as is; both fail to parse. Runs in time linear in
    the line length, regardless of nesting depth. A line with a single object skips tokenization.
    """

    def assemble_objects(tokens: Column) -> Column:
        def join_tokens(start: Column, end: Column) -> Column:
            text = array_join(F.slice(tokens, start + 1, end - start), "")
            return ltrim(text, lit(_OBJECT_SEPARATOR_CHARS))

        def split_at(boundaries: Column) -> Column:
            return zip_with(
                array_prepend(boundaries, 0),
                array_append(boundaries, size(tokens)),
                join_tokens,
            )

        # Nesting depth returns to zero when exactly half of the braces seen so far are closing braces.
        closing_positions = array_compact(
            transform(tokens, lambda token, i: when(token.endswith("}"), i + 1))
        )
        return let(
            F.filter(closing_positions, lambda position, i: position == 2 * (i + 1)),
            split_at,
        )

    segments = array_remove(
        let(regexp_extract_all(line, lit(_BRACE_TOKEN_PATTERN), 0), assemble_objects),
        "",
    )
    objects = transform(
        segments, lambda text: when(text.startswith("{"), text).otherwise("")
    )
    return when(is_one_object(line), array(line)).otherwise(objects)


def is_one_object(text: Column) -> Column:
    """Check that a string is one JSON object followed only by whitespace, which ``from_json`` does not verify."""
    keys = json_object_keys(concat(lit('{"":'), text, lit(f',"{_END_SENTINEL}":0}}')))
    return text.startswith("{") & keys.eqNullSafe(lit(["", _END_SENTINEL]))


def parse_object(text: Column, schema: str) -> Column:
    """Parse one JSON object with a declared schema. Validate the result with ``is_intact``."""
    return from_json(
        text, f"{schema}, {CORRUPT_RECORD_COLUMN} STRING", STRICT_JSON_OPTIONS
    )


def parse_with_further_members(text: Column, schema: str) -> Column:
    """Apply ``parse_object`` with a schema that has one array of records, preserving their undeclared members.

    Each record gets an ``EXTRA_MEMBERS_COL`` array of ``key`` and ``value`` strings, in document order.
    """
    (array_field,) = (
        field
        for field in StructType.fromDDL(schema)
        if isinstance(field.dataType, ArrayType)
    )
    declared_names = array_field.dataType.elementType.names
    member_maps = from_json(text, f"{array_field.name} ARRAY<MAP<STRING, STRING>>")[
        array_field.name
    ]

    def add_extra_members(record: Column, member_map: Column) -> Column:
        extra_members = F.filter(
            map_entries(member_map), lambda member: ~member["key"].isin(declared_names)
        )
        return record.withField(EXTRA_MEMBERS_COL, extra_members)

    def enrich_records(parsed: Column) -> Column:
        return parsed.withField(
            array_field.name,
            zip_with(parsed[array_field.name], member_maps, add_extra_members),
        )

    return let(parse_object(text, schema), enrich_records)


def is_intact(parsed: Column) -> Column:
    """Check whether a ``parse_object`` result came from valid JSON that matches the schema."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def to_dump_json(value: Column, *, keep_nulls: bool) -> Column:
    """Serialize a value to compact JSON with ``/`` escaped and lowercase hex escapes.

    Column fingerprints are computed from this string, so it must match the database servers' output
    byte for byte.
    """
    text = to_json(value, {"ignoreNullFields": str(not keep_nulls).lower()})
    normalized = when(text.contains("\\u00"), _lower_hex_escapes(text)).otherwise(text)
    return regexp_replace(normalized, "/", r"\\/")


def properties_json(properties: Column) -> Column:
    """Serialize a column's sorted extended properties, omitting null values. Returns null if there are none."""
    return when(
        size(properties) > 0, to_dump_json(sort_array(properties), keep_nulls=False)
    )


def to_document_json(document: Column) -> Column:
    """Serialize a table document, keeping null members except for null property values."""
    # Quotes inside strings are always escaped, so this pattern can only match the member itself.
    return regexp_replace(
        to_dump_json(document, keep_nulls=True), ',"property_value":null', ""
    )


def _lower_hex_escapes(text: Column) -> Column:
    # JSON never contains a raw NUL, so it is a safe placeholder for escaped backslashes. Every
    # remaining backslash then starts a real escape sequence.
    escapes = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_CONTROL_CODES
    ]
    for old, new in [("\\\\", "\0"), *escapes, ("\0", "\\\\")]:
        text = replace(text, lit(old), lit(new))
    return text
