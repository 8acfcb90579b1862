"""Key columns, sentinel values and schemas for the database fleet's data.

A *version* is one extraction of one database. Object, column and constraint ids are scoped to
a version, so every key starts with the version key.
"""

VERSION_KEY_COLS = ["database_id", "version_no"]
TABLE_KEY_COLS = [*VERSION_KEY_COLS, "object_id"]
COLUMN_KEY_COLS = [*TABLE_KEY_COLS, "column_id"]
DUMP_KEY_COLS = [*VERSION_KEY_COLS, "dump_kind"]

# The same keys, ordered for joins and grouping. Spark sorts fastest on a high-cardinality leading key, which
# database_id is not for a very large database, and it reuses a partitioning only if the key order matches.
TABLE_JOIN_KEYS = ["object_id", *VERSION_KEY_COLS]
COLUMN_JOIN_KEYS = ["object_id", "column_id", *VERSION_KEY_COLS]

# Sentinel values used in documents and reports.
PRIMARY_KEY_MARKER = "<Primary Key>"
UNKNOWN_TABLE = "UnknownTable"
MISSING_HASH = "Missing"
NOT_APPLICABLE = "<Not Applicable>"
NO_CHANGED_COLUMNS = "N/A"

VERSION_FIELDS = "database_id BIGINT, version_no INT"
COMPARISON_FIELDS = (
    f"{VERSION_FIELDS}, previous_database_id BIGINT, previous_version_no INT"
)

DB_VERSIONS_SCHEMA = f"""
    {VERSION_FIELDS}, server_name STRING, database_name STRING, baseline_id BIGINT,
    delivered_as STRING, extracted_at TIMESTAMP_NTZ"""

SYS_TYPES_SCHEMA = "user_type_id BIGINT, system_type_id BIGINT, type_name STRING"

# The catalog relations that are exported once per version.
VERSIONED_RELATION_SCHEMAS = {
    "sys_tables": f"""
        {VERSION_FIELDS}, object_id BIGINT, schema_name STRING, table_name STRING,
        type_code STRING, create_date TIMESTAMP_NTZ, modify_date TIMESTAMP_NTZ""",
    "sys_columns": f"""
        {VERSION_FIELDS}, object_id BIGINT, column_id BIGINT, column_name STRING,
        system_type_id BIGINT, user_type_id BIGINT, max_length INT, num_precision INT,
        num_scale INT, is_nullable BOOLEAN""",
    "sys_indexes": f"""
        {VERSION_FIELDS}, object_id BIGINT, index_id BIGINT, is_primary_key BOOLEAN,
        is_unique BOOLEAN""",
    "sys_index_columns": f"{VERSION_FIELDS}, object_id BIGINT, index_id BIGINT, column_id BIGINT",
    "sys_foreign_keys": f"{VERSION_FIELDS}, constraint_object_id BIGINT, foreign_key_name STRING",
    "sys_foreign_key_columns": f"""
        {VERSION_FIELDS}, constraint_object_id BIGINT, parent_object_id BIGINT,
        parent_column_id BIGINT, referenced_object_id BIGINT, referenced_column_id BIGINT""",
    "sys_extended_properties": f"""
        {VERSION_FIELDS}, major_id BIGINT, minor_id BIGINT, property_name STRING,
        property_value STRING""",
}

# Fields of a column record in a table document, in document order.
COLUMN_RECORD_TYPES = {
    "column_name": "STRING",
    "column_order": "INT",
    "data_type": "STRING",
    "data_type_with_size": "STRING",
    "is_nullable": "STRING",
    "is_unique": "STRING",
    "table_type": "STRING",
    "referenced_schema_name": "STRING",
    "referenced_table_name": "STRING",
    "referenced_column_name": "STRING",
    "foreign_key_name": "STRING",
    "extended_properties": "ARRAY<STRUCT<property_name STRING, property_value STRING>>",
    "table_created_timestamp": "TIMESTAMP_NTZ",
    "table_last_updated_timestamp": "TIMESTAMP_NTZ",
    "last_accessed_timestamp": "TIMESTAMP_NTZ",
    "full_field_name": "STRING",
    "sha256_hash": "STRING",
}
# Holds any JSON members not listed above, when a record is read with all of its members.
EXTRA_MEMBERS_COL = "further_members"
RECORD_TIMESTAMP_COLS = [
    name for name, dtype in COLUMN_RECORD_TYPES.items() if dtype == "TIMESTAMP_NTZ"
]

# Document fields that describe a table's position in the load order.
LOAD_POSITION_COLS = [
    "full_table_name",
    "schema_priority",
    "section_level",
    "table_level",
    "hierarchy",
]

# Fields that are named differently in JSON dumps; all others keep their name.
_JSON_MEMBER_NAMES = {
    "column_list": "Columns",
    "full_field_name": "FullFieldName",
    "sha256_hash": "SHA256Hash",
    "full_table_name": "FullTableName",
    "hierarchy": "Hierarchy",
}


def json_member_name(field: str) -> str:
    """Return the name used for a document field in JSON dumps."""
    return _JSON_MEMBER_NAMES.get(field, field)


_STORED_RECORD_FIELDS = ", ".join(
    f"{name} {dtype}" for name, dtype in COLUMN_RECORD_TYPES.items()
)

# Read timestamps as strings so that one malformed value does not cause the whole dump to be rejected.
_DUMP_RECORD_FIELDS = ", ".join(
    f"{json_member_name(name)} {'STRING' if name in RECORD_TIMESTAMP_COLS else dtype}"
    for name, dtype in COLUMN_RECORD_TYPES.items()
)
_SCHEMA_DUMP_FIELDS = f"schema_name STRING, table_name STRING, Columns ARRAY<STRUCT<{_DUMP_RECORD_FIELDS}>>"
_HIERARCHY_DUMP_FIELDS = """
    FullTableName STRING, schema_priority INT, section_level INT, table_level INT, Hierarchy INT"""

# One JSON object from a schema dump or a hierarchy dump; fields of the other dump kind are null.
DUMP_OBJECT_SCHEMA = f"{_SCHEMA_DUMP_FIELDS}, {_HIERARCHY_DUMP_FIELDS}"

# Variant that reads each extended property as a map, preserving member order and nulls.
RAW_DUMP_OBJECT_SCHEMA = DUMP_OBJECT_SCHEMA.replace(
    COLUMN_RECORD_TYPES["extended_properties"], "ARRAY<MAP<STRING, STRING>>"
)

DOCUMENT_FIELDS = f"""
    file_name STRING, schema_name STRING, table_name STRING,
    column_list ARRAY<STRUCT<{_STORED_RECORD_FIELDS}>>, full_table_name STRING, schema_priority INT,
    section_level INT, table_level INT, hierarchy INT"""

SNAPSHOT_DOCS_SCHEMA = (
    f"write_id BIGINT, {VERSION_FIELDS}, {DOCUMENT_FIELDS}, written_at TIMESTAMP_NTZ"
)

DUMP_LINES_SCHEMA = f"""
    {VERSION_FIELDS}, dump_kind STRING, line_no BIGINT, line_text STRING,
    received_at TIMESTAMP_NTZ"""

LOG_LINES_SCHEMA = (
    f"{VERSION_FIELDS}, line_no BIGINT, line_text STRING, received_at TIMESTAMP_NTZ"
)

# Fields of a comparison log record, in file order.
LOG_RECORD_TYPES = {
    "FullFieldName": "STRING",
    "FileName": "STRING",
    "Action": "STRING",
    "SHA256Hash_from_n": "STRING",
    "SHA256Hash_from_n_minus_1": "STRING",
    "AdditionalRemark": "STRING",
    "ChangedColumns": "STRING",
    "TableHierarchy": "INT",
    "TableCreatedOn": "TIMESTAMP_NTZ",
    "TableUpdatedOn": "TIMESTAMP_NTZ",
    "MetadataExtractedOn": "TIMESTAMP_NTZ",
}
LOG_ROWS_SCHEMA = ", ".join(
    [VERSION_FIELDS, *[f"{name} {dtype}" for name, dtype in LOG_RECORD_TYPES.items()]]
)

INPUT_TABLE_SCHEMAS = {
    "db_versions": DB_VERSIONS_SCHEMA,
    "sys_types": SYS_TYPES_SCHEMA,
    **VERSIONED_RELATION_SCHEMAS,
    "dump_lines": DUMP_LINES_SCHEMA,
    "snapshot_docs": SNAPSHOT_DOCS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
}

# Retail tables that a data folder may contain alongside the fleet tables.
RETAIL_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)
