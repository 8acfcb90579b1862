"""Builders for input table rows with sensible defaults, and helpers that write them to data folders."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmap.schemas import (
    COLUMN_RECORD_TYPES,
    INPUT_TABLE_SCHEMAS,
    LOG_RECORD_TYPES,
    json_member_name,
)

DEFAULT_TIMESTAMP = datetime(2024, 1, 1, 12)

TYPES = [
    {"user_type_id": 9001, "system_type_id": 9001, "type_name": "int"},
    {"user_type_id": 9002, "system_type_id": 9002, "type_name": "NVarChar"},
    {"user_type_id": 9003, "system_type_id": 9003, "type_name": "decimal"},
    {"user_type_id": 9004, "system_type_id": 9002, "type_name": "Label"},
]


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def rows_to_dicts(rows: list, schema: str) -> list[dict]:
    """Convert tuple rows to dicts keyed by column name, leaving dict rows unchanged."""
    column_names = StructType.fromDDL(schema).names
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]


def make_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(
        make_arrow_table(rows_to_dicts(rows, schema), schema),
        StructType.fromDDL(schema),
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet and return the folder path. Omitted tables are empty, except sys_types."""
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("sys_types", TYPES)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def save_parquet(path: Path, table: pa.Table | dict, **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(table), path, **options)


def version(version_no: int, database: int = 1) -> dict:
    return {"database_id": database, "version_no": version_no}


def table(
    at: dict, object_id: int, name: str, schema: str = "master", **fields
) -> dict:
    defaults = {
        "type_code": "U ",
        "create_date": DEFAULT_TIMESTAMP,
        "modify_date": DEFAULT_TIMESTAMP,
    }
    return (
        at
        | {"object_id": object_id, "table_name": name, "schema_name": schema}
        | defaults
        | fields
    )


def column(at: dict, object_id: int, column_id: int, name: str, **fields) -> dict:
    ids = {
        "object_id": object_id,
        "column_id": column_id,
        "system_type_id": 9001,
        "user_type_id": 9001,
    }
    sizes = {"max_length": 4, "num_precision": 10, "num_scale": 0}
    return at | ids | sizes | {"column_name": name, "is_nullable": False} | fields


def foreign_key(
    at: dict, constraint_id: int, child: int, parent: int, **fields
) -> dict:
    object_ids = {"parent_object_id": child, "referenced_object_id": parent}
    column_ids = {"parent_column_id": 1, "referenced_column_id": 1}
    return (
        at | {"constraint_object_id": constraint_id} | object_ids | column_ids | fields
    )


def primary_key(at: dict, object_id: int) -> dict:
    return at | {
        "object_id": object_id,
        "index_id": 1,
        "is_primary_key": True,
        "is_unique": True,
    }


def record(table_name: str, name: str, schema: str = "s", **fields) -> dict:
    """Build a column record for a document's column list."""
    defaults = {
        "column_name": name,
        "column_order": 1,
        "data_type": "int",
        "data_type_with_size": "int",
        "is_nullable": "YES",
        "is_unique": "NO",
        "last_accessed_timestamp": DEFAULT_TIMESTAMP,
        "full_field_name": f"[{schema}].[{table_name}].[{name}]",
        "sha256_hash": "Hash",
    }
    return dict.fromkeys(COLUMN_RECORD_TYPES) | defaults | fields


def document(
    at: dict,
    write_id: int,
    name: str,
    records: list | None,
    schema: str = "s",
    **fields,
) -> dict:
    names = {
        "file_name": f"{schema}.{name}.json",
        "schema_name": schema,
        "table_name": name,
    }
    content = {
        "write_id": write_id,
        "column_list": records,
        "hierarchy": 1,
        "written_at": DEFAULT_TIMESTAMP,
    }
    return at | names | content | fields


def schema_object(
    name: str | None, records: list | None, schema: str | None = "s", **members
) -> str:
    """Serialize a table as a JSON object in the schema dump format."""
    columns = records and [
        column_record and {json_member_name(k): v for k, v in column_record.items()}
        for column_record in records
    ]
    return _to_compact_json(
        {"schema_name": schema, "table_name": name, **members, "Columns": columns}
    )


def hierarchy_object(
    name: str | None, rank: int | None, schema: str | None = "s"
) -> str:
    """Serialize a table as a JSON object in the hierarchy dump format."""
    names = {
        "FullTableName": f"[{schema}].[{name}]",
        "schema_name": schema,
        "table_name": name,
    }
    return _to_compact_json(
        names | {"section_level": 1, "table_level": None, "Hierarchy": rank}
    )


def lines(at: dict, texts: list[str | None], **fields) -> list[dict]:
    """Build dump_lines or log_lines rows with non-consecutive line numbers."""
    return [
        at
        | {"line_no": 10 * index, "line_text": text, "received_at": DEFAULT_TIMESTAMP}
        | fields
        for index, text in enumerate(texts, start=1)
    ]


def log_line(field_name: str, action: str, **fields) -> str:
    """Build a CSV record for a comparison log, leaving omitted fields empty."""
    values = (
        dict.fromkeys(LOG_RECORD_TYPES)
        | {"FullFieldName": field_name, "Action": action}
        | fields
    )
    return ",".join(
        "" if v is None else '"' + str(v).replace('"', '""') + '"'
        for v in values.values()
    )


LOG_HEADER = ",".join(f'"{name}"' for name in LOG_RECORD_TYPES)


def _to_compact_json(value: dict) -> str:
    return json.dumps(
        value, separators=(",", ":"), ensure_ascii=False, default=datetime.isoformat
    )
