"""Type alignment for comparing values across a type change, avoiding lossy or failing implicit casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from driftmap.functions.changes import canonicalize

_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_EXACT_AS_DOUBLE = {"tinyint", "smallint", "int", "float", "double"}
_MAX_DECIMAL_PRECISION = 38


def common_type(own: DataType, other: DataType) -> DataType:
    """Return a type that losslessly represents both types, falling back to string.

    Structs get the union of their fields, matched case-insensitively. Argument order does not matter.
    """
    type_names = {own.simpleString(), other.simpleString()}
    if len(type_names) == 1 or isinstance(other, NullType):
        return own
    if isinstance(own, NullType):
        return other
    if isinstance(own, StructType) and isinstance(other, StructType):
        field_names = sorted({name.lower() for name in own.names + other.names})
        return StructType(
            [
                StructField(
                    n, common_type(get_field_type(own, n), get_field_type(other, n))
                )
                for n in field_names
            ]
        )
    if isinstance(own, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(common_type(own.elementType, other.elementType))
    if isinstance(own, MapType) and isinstance(other, MapType):
        return MapType(
            common_type(own.keyType, other.keyType),
            common_type(own.valueType, other.valueType),
        )
    if type_names <= set(_INTEGER_DIGITS):
        return LongType()
    if type_names <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if type_names == {"date", "timestamp_ntz"}:
        return TimestampNTZType()
    if all(digit_counts := [_get_decimal_digits(own), _get_decimal_digits(other)]):
        integer_digits, scale = map(max, zip(*digit_counts))
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(integer_digits + scale, scale)
    return StringType()


def cast_to_common_type(value: Column, own: DataType, other: DataType) -> Column:
    """Cast a value of type ``own`` to the ``common_type`` of ``own`` and ``other``."""
    target_type = common_type(own, other)
    if target_type is own:
        return value
    if isinstance(own, NullType):
        return lit(None).cast(target_type)
    if isinstance(target_type, StructType):
        fields = [
            align_field(value, name, own, other).alias(name)
            for name in target_type.names
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: cast_to_common_type(item, own.elementType, other.elementType),
        )
    if isinstance(target_type, MapType):
        with_cast_keys = transform_keys(
            value, lambda key, _: cast_to_common_type(key, own.keyType, other.keyType)
        )
        return transform_values(
            with_cast_keys,
            lambda _, item: cast_to_common_type(item, own.valueType, other.valueType),
        )
    return (
        _cast_to_string(value, own, other)
        if isinstance(target_type, StringType)
        else value.cast(target_type)
    )


def align_field(row: Column, name: str, own: StructType, other: StructType) -> Column:
    """Cast a struct field to its common type across ``own`` and ``other``, or return null if ``own`` lacks it."""
    field_type = get_field_type(own, name)
    return cast_to_common_type(
        lit(None) if isinstance(field_type, NullType) else row[name],
        field_type,
        get_field_type(other, name),
    )


def get_field_type(schema: StructType, name: str) -> DataType:
    """Look up a field's type case-insensitively, returning ``NullType`` if the field is missing."""
    return next(
        (field.dataType for field in schema if field.name.lower() == name.lower()),
        NullType(),
    )


def _get_decimal_digits(data_type: DataType) -> tuple[int, int] | None:
    """Return the maximum integer digits and the scale of an exact numeric type, or None for other types."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    digits = _INTEGER_DIGITS.get(data_type.simpleString())
    return digits and (digits, 0)


def _cast_to_string(value: Column, own: DataType, other: DataType) -> Column:
    if isinstance(own, (ArrayType, MapType, StructType)):
        return to_json(canonicalize(value, own))
    text = value.cast("string")
    if isinstance(own, FractionalType) and isinstance(other, NumericType):
        # To match across numeric types, format 7.0 as 7 and avoid scientific notation for large integers.
        integer_text = when(
            (value % 1 == 0) & (F.abs(value) < 2.0**63),
            value.try_cast("bigint").cast("string"),
        )
        return coalesce(
            integer_text, regexp_replace(text, r"\.0*\z|(\.\d*[1-9])0+\z", "$1")
        )
    return text
