"""Hashes and fingerprints for column definitions, rows and groups of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat_ws,
    count,
    encode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StructField

from driftmap.functions.changes import canonicalize
from driftmap.functions.names import column_named
from driftmap.functions.text import EXACT_TIMESTAMP_FORMAT

_DIGEST_LANES = 2

# Preserve nulls and microseconds, and make the output independent of the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": EXACT_TIMESTAMP_FORMAT,
    "timestampNTZFormat": EXACT_TIMESTAMP_FORMAT,
}


def definition_hash(*values: Column | str) -> Column:
    """Return the Base64 SHA-256 of the concatenated values encoded as UTF-16LE, treating null as empty.

    This matches the hash that database servers write to dumps, so extracted and dumped versions are
    comparable. Unlike ``row_fingerprint``, it does not preserve value boundaries.
    """
    return base64(unhex(sha2(encode(concat_ws("", *values), "UTF-16LE"), 256)))


def row_fingerprint(fields: Iterable[StructField]) -> Column:
    """Return the hex SHA-256 of the field values, preserving boundaries and distinguishing null from any string."""
    values = [
        canonicalize(column_named(field.name), field.dataType) for field in fields
    ]
    return sha2(_to_positional_json(values), 256)


def row_hashes(
    values: Iterable[tuple[Column, DataType]], *, ignore_case: bool = False
) -> list[Column]:
    """Return independent 64-bit hashes of typed values that together identify a row's contents.

    These are much cheaper than ``row_fingerprint``. They detect accidental differences but are not
    cryptographically secure.
    """
    hash_inputs = []
    for value, data_type in values:
        value = canonicalize(value, data_type, ignore_case=ignore_case)
        # xxhash64 skips nulls and flattens nested values, so add a null flag or serialize to JSON.
        hash_inputs += (
            [value.isNull(), value]
            if isinstance(data_type, AtomicType)
            else [_to_positional_json([value])]
        )
    return [xxhash64(lit(seed), *hash_inputs) for seed in range(_DIGEST_LANES)]


def group_digest(fields: Iterable[StructField]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent hex digest.

    Summing ``row_hashes`` allows partial aggregation, so a large group costs no more to shuffle than
    a small one.
    """
    hashes = row_hashes((column_named(field.name), field.dataType) for field in fields)
    sums = [F.sum(row_hash.cast("decimal(28,0)")) for row_hash in hashes]
    return sha2(concat_ws(":", count("*"), *sums), 256)


def _to_positional_json(values: list[Column]) -> Column:
    positional_fields = [
        value.alias(str(position)) for position, value in enumerate(values)
    ]
    return to_json(struct(*positional_fields), _LOSSLESS_JSON_OPTIONS)
