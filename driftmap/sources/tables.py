"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from driftmap.errors import InvalidInputError
from driftmap.operators.export import CatalogExport
from driftmap.schemas import INPUT_TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table in a data directory using its stored schema."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        raise InvalidInputError(
            f"Table {name} cannot be read from {data_dir}: {error}"
        ) from error


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema.

    Spark would fill a missing column with nulls, which the reports would show as drift. The stored
    schema is therefore validated first, and the error lists every missing column and type mismatch.
    """
    expected_schema = StructType.fromDDL(INPUT_TABLE_SCHEMAS[name])
    df = read_table(spark, data_dir, name)
    if df.schema == expected_schema:
        return df
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif _normalize_type_name(actual_types[field.name]) != _normalize_type_name(
            field.dataType
        ):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise InvalidInputError(f"Table {name} in {data_dir}: {'; '.join(errors)}")
    return spark.read.schema(expected_schema).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> CatalogExport:
    """Return the catalog relations in a data directory. Each is loaded and validated on first use."""
    return CatalogExport(partial(read_input, spark, data_dir))


def _normalize_type_name(data_type: DataType) -> str:
    """Return the type name with ``timestamp_ntz`` as ``timestamp``, since inference depends on the session."""
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")
