"""DuckDB reference queries for the catalog jobs, run against views named after the input tables."""

_SHORT_ESCAPES = {8: "b", 9: "t", 10: "n", 12: "f", 13: "r"}


def json_string(expr: str) -> str:
    """Build SQL that encodes ``expr`` as a JSON string with the same escaping as dumps. Nulls are preserved."""
    base_escaped = rf"""regexp_replace({expr}, '(["\\/])', '\\\1', 'g')"""
    fully_escaped = base_escaped
    for code in range(32):
        fully_escaped = f"replace({fully_escaped}, chr({code}), '\\{_SHORT_ESCAPES.get(code, f'u{code:04x}')}')"
    has_control_chars = rf"regexp_matches({expr}, '[\x00-\x1f]')"
    return f"""('"' || CASE WHEN {has_control_chars} THEN {fully_escaped} ELSE {base_escaped} END || '"')"""


def json_object(**fields: str) -> str:
    """Build SQL for a JSON object from already serialized field values, writing nulls explicitly."""
    parts = [
        f"""'"{name}":' || coalesce(({value})::VARCHAR, 'null')"""
        for name, value in fields.items()
    ]
    return "('{' || " + " || ',' || ".join(parts) + " || '}')"


def json_property(name: str, value: str) -> str:
    """Build SQL that serializes an extended property as JSON, omitting null fields."""
    return f"""('{{' || concat_ws(',', '"property_name":' || {json_string(name)},
        '"property_value":' || {json_string(value)}) || '}}')"""


def _json_timestamp(expr: str) -> str:
    return rf"""'"' || regexp_replace(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%g'), '\.000$', '') || '"'"""


RELATIONS_CTES = """
    tabs AS (SELECT DISTINCT *, lower(schema_name) NOT IN ('dbo', 'cdc') AS in_scope FROM sys_tables),
    cols AS (SELECT DISTINCT * FROM sys_columns),
    key_cols AS (SELECT DISTINCT * FROM sys_foreign_key_columns),
    steps AS (
        SELECT *, lag(version_no) OVER (PARTITION BY database_id ORDER BY version_no) AS previous_no
        FROM (SELECT DISTINCT database_id, version_no FROM sys_tables))"""

_DESCRIBED_COLUMNS_CTE = """
    described AS (
        SELECT database_id, version_no, object_id, column_id, schema_name, table_name, column_name,
            type_name AS data_type,
            type_name || CASE
                WHEN lower(type_name) IN ('char', 'varchar', 'nchar', 'nvarchar')
                    THEN '(' || if(max_length = -1, 'max', max_length::VARCHAR) || ')'
                WHEN lower(type_name) IN ('decimal', 'numeric')
                    THEN '(' || num_precision || ',' || num_scale || ')'
                ELSE '' END AS data_type_with_size,
            if(cols.is_nullable, 'YES', 'NO') AS is_nullable,
            CASE upper(rtrim(type_code, ' '))
                WHEN 'U' THEN 'USER_TABLE' WHEN 'V' THEN 'VIEW' WHEN '1' THEN 'SYSTEM_TABLE'
                ELSE rtrim(type_code, ' ') || '- is UNKNOWN' END AS table_type
        FROM cols JOIN tabs USING (database_id, version_no, object_id)
        JOIN sys_types USING (system_type_id, user_type_id)
        WHERE in_scope)"""

_COLUMN_KEYS_CTES = """
    primary_cols AS (
        SELECT DISTINCT database_id, version_no, object_id, column_id, '<Primary Key>' AS marker
        FROM sys_index_columns JOIN sys_indexes USING (database_id, version_no, object_id, index_id)
        WHERE is_primary_key),
    targets AS (
        SELECT k.database_id, k.version_no, parent_object_id AS object_id,
            parent_column_id AS column_id, k.constraint_object_id, foreign_key_name,
            t.schema_name AS target_schema, t.table_name AS target_table, c.column_name AS target_column
        FROM key_cols k
        LEFT JOIN (SELECT DISTINCT * FROM sys_foreign_keys)
            USING (database_id, version_no, constraint_object_id)
        LEFT JOIN tabs t ON t.database_id = k.database_id AND t.version_no = k.version_no
            AND t.object_id = referenced_object_id
        LEFT JOIN cols c ON c.database_id = k.database_id AND c.version_no = k.version_no
            AND c.object_id = referenced_object_id AND c.column_id = referenced_column_id),
    keyed AS (
        SELECT database_id, version_no, object_id, column_id, constraint_object_id,
            if(marker IS NULL, 'NO', 'YES') AS is_unique,
            coalesce(target_schema, marker) AS referenced_schema_name,
            coalesce(target_table, marker) AS referenced_table_name,
            coalesce(target_column, marker) AS referenced_column_name,
            foreign_key_name, schema_name, table_name, column_name
        FROM cols JOIN tabs USING (database_id, version_no, object_id)
        LEFT JOIN primary_cols USING (database_id, version_no, object_id, column_id)
        LEFT JOIN targets USING (database_id, version_no, object_id, column_id)
        WHERE in_scope)"""

_COLUMN_PROPERTIES_CTES = f"""
    notes AS (
        SELECT DISTINCT database_id, version_no, major_id AS object_id, minor_id AS column_id,
            property_name, {json_property("property_name", "property_value")} AS note
        FROM sys_extended_properties),
    noted AS (
        SELECT database_id, version_no, object_id, column_id, count(*) AS property_count,
            '[' || string_agg(note, ',' ORDER BY property_name) || ']' AS extended_properties
        FROM notes SEMI JOIN cols USING (database_id, version_no, object_id, column_id)
        GROUP BY ALL)"""

CATALOG_CTES = rf"""{_DESCRIBED_COLUMNS_CTE}, {_COLUMN_KEYS_CTES}, {_COLUMN_PROPERTIES_CTES},
    catalog AS (
        SELECT database_id, version_no, object_id, constraint_object_id, server_name, database_name,
            d.schema_name, d.table_name, d.column_name, column_id AS column_order, data_type,
            data_type_with_size, is_nullable, is_unique, table_type, referenced_schema_name,
            referenced_table_name, referenced_column_name, foreign_key_name, extended_properties,
            create_date AS table_created_timestamp, modify_date AS table_last_updated_timestamp,
            extracted_at AS last_accessed_timestamp
        FROM described d JOIN keyed USING (database_id, version_no, object_id, column_id)
        JOIN tabs USING (database_id, version_no, object_id)
        LEFT JOIN noted USING (database_id, version_no, object_id, column_id)
        LEFT JOIN db_versions USING (database_id, version_no)),
    definitions AS (
        SELECT *, concat(schema_name, table_name, column_name, column_order, data_type_with_size,
            is_nullable, is_unique, table_type, referenced_schema_name, referenced_table_name,
            referenced_column_name, foreign_key_name, extended_properties) AS definition
        FROM catalog),
    code_units AS (
        SELECT definition, flatten([
            if(point < 65536, [point], [55232 + point // 1024, 56320 + point % 1024])
            FOR point IN [unicode(letter) FOR letter IN regexp_extract_all(definition, '(?s).')]
        ]) AS units
        FROM (SELECT DISTINCT definition FROM definitions)),
    fingerprinted AS (
        SELECT * EXCLUDE (definition, units),
            '[' || schema_name || '].[' || table_name || '].[' || column_name || ']' AS full_field_name,
            to_base64(unhex(sha256(unhex(array_to_string(
                [printf('%02x%02x', unit % 256, unit // 256) FOR unit IN units], ''))))) AS sha256_hash
        FROM definitions JOIN code_units USING (definition))"""

_RELATION_NAMES = [
    "sys_tables",
    "sys_columns",
    "sys_indexes",
    "sys_index_columns",
    "sys_foreign_keys",
    "sys_foreign_key_columns",
    "sys_extended_properties",
]
_RELATION_COUNTS = " UNION ALL ".join(
    f"""SELECT database_id, version_no, '{name}' AS relation_name, count(*) AS delivered,
        count(DISTINCT r) AS different FROM {name} r GROUP BY database_id, version_no"""
    for name in _RELATION_NAMES
)

SCAN_CATALOG = f"""
    WITH counts AS ({_RELATION_COUNTS}),
    expected AS (
        SELECT database_id, version_no, unnest({_RELATION_NAMES}) AS relation_name
        FROM (SELECT DISTINCT database_id, version_no FROM counts))
    SELECT database_id, version_no, relation_name, coalesce(delivered, 0) AS row_count,
        coalesce(different, 0) AS distinct_rows
    FROM expected LEFT JOIN counts USING (database_id, version_no, relation_name)"""

CATALOG_ORPHAN_CHECK = f"""
    WITH {RELATIONS_CTES},
    targets AS (
        SELECT *, referenced_object_id AS object_id, referenced_column_id AS column_id FROM key_cols),
    findings AS (
        SELECT database_id, version_no, 'column_without_table' AS rule
        FROM cols ANTI JOIN tabs USING (database_id, version_no, object_id)
        UNION ALL SELECT database_id, version_no, 'column_without_type'
        FROM cols ANTI JOIN sys_types USING (system_type_id, user_type_id)
        UNION ALL SELECT database_id, version_no, 'table_without_columns'
        FROM tabs ANTI JOIN cols USING (database_id, version_no, object_id)
        UNION ALL SELECT database_id, version_no, 'key_without_name'
        FROM targets ANTI JOIN sys_foreign_keys USING (database_id, version_no, constraint_object_id)
        UNION ALL SELECT database_id, version_no, 'key_without_target_table'
        FROM targets ANTI JOIN tabs USING (database_id, version_no, object_id)
        UNION ALL SELECT database_id, version_no, 'key_without_target_column'
        FROM targets ANTI JOIN cols USING (database_id, version_no, object_id, column_id))
    SELECT *, count(*) AS row_count FROM findings GROUP BY ALL"""

FILTER_SCOPE = f"""
    WITH {RELATIONS_CTES}
    SELECT database_id, version_no, object_id, column_id, schema_name, table_name, column_name
    FROM cols JOIN tabs USING (database_id, version_no, object_id)
    WHERE in_scope AND lower(table_name) LIKE 'case%' AND lower(column_name) LIKE '%id'"""

DESCRIBE_COLUMNS = (
    f"WITH {RELATIONS_CTES}, {_DESCRIBED_COLUMNS_CTE} SELECT * FROM described"
)

FLAG_PRIMARY_KEYS = f"""
    WITH {RELATIONS_CTES}, {_COLUMN_KEYS_CTES}
    SELECT DISTINCT database_id, version_no, object_id, column_id, schema_name, table_name,
        column_name, is_unique
    FROM keyed"""

RESOLVE_COLUMN_KEYS = f"""
    WITH {RELATIONS_CTES}, {_COLUMN_KEYS_CTES} SELECT * EXCLUDE (schema_name, table_name, column_name) FROM keyed"""

RESOLVE_FOREIGN_KEYS = f"""
    WITH {RELATIONS_CTES}, {_COLUMN_KEYS_CTES}
    SELECT database_id, version_no, object_id, column_id, constraint_object_id, foreign_key_name,
        schema_name, table_name, column_name, referenced_schema_name, referenced_table_name,
        referenced_column_name
    FROM keyed WHERE constraint_object_id IS NOT NULL"""

COLLECT_COLUMN_PROPERTIES = (
    f"WITH {RELATIONS_CTES}, {_COLUMN_PROPERTIES_CTES} SELECT * FROM noted"
)

COLUMN_CATALOG = f"WITH {RELATIONS_CTES}, {CATALOG_CTES} SELECT * FROM catalog"

COLUMN_FINGERPRINT = f"""
    WITH {RELATIONS_CTES}, {CATALOG_CTES}
    SELECT database_id, version_no, object_id, column_order, constraint_object_id, full_field_name,
        sha256_hash
    FROM fingerprinted"""

_COLUMN_JSON = json_object(
    column_name=json_string("column_name"),
    column_order="column_order",
    data_type=json_string("data_type"),
    data_type_with_size=json_string("data_type_with_size"),
    is_nullable=json_string("is_nullable"),
    is_unique=json_string("is_unique"),
    table_type=json_string("table_type"),
    referenced_schema_name=json_string("referenced_schema_name"),
    referenced_table_name=json_string("referenced_table_name"),
    referenced_column_name=json_string("referenced_column_name"),
    foreign_key_name=json_string("foreign_key_name"),
    extended_properties="extended_properties",
    table_created_timestamp=_json_timestamp("table_created_timestamp"),
    table_last_updated_timestamp=_json_timestamp("table_last_updated_timestamp"),
    last_accessed_timestamp=_json_timestamp("last_accessed_timestamp"),
    FullFieldName=json_string("full_field_name"),
    SHA256Hash=json_string("sha256_hash"),
)
_TABLE_JSON = json_object(
    schema_name=json_string("schema_name"),
    table_name=json_string("table_name"),
    Columns="listed",
)

SCHEMA_DOCUMENTS = f"""
    WITH {RELATIONS_CTES}, {CATALOG_CTES},
    nested AS (
        SELECT database_id, version_no, object_id, schema_name, table_name, count(*) AS column_count,
            '[' || string_agg({_COLUMN_JSON}, ','
                ORDER BY column_order, foreign_key_name NULLS FIRST, constraint_object_id) || ']' AS listed
        FROM fingerprinted GROUP BY ALL)
    SELECT * EXCLUDE (listed), {_TABLE_JSON} AS table_metadata FROM nested"""

MATCHED_TABLES_CTE = """
    survivors AS (
        SELECT n.database_id, n.version_no, previous_no, n.object_id,
            '[' || o.schema_name || '].[' || o.table_name || ']' AS old_name,
            '[' || n.schema_name || '].[' || n.table_name || ']' AS new_name
        FROM tabs n JOIN steps USING (database_id, version_no)
        JOIN tabs o ON o.database_id = n.database_id AND o.version_no = previous_no
            AND o.object_id = n.object_id)"""

RENAMES_BY_ID = f"""
    WITH {RELATIONS_CTES}, {MATCHED_TABLES_CTE},
    named AS (
        SELECT database_id, version_no, 'table' AS kind, object_id, NULL::BIGINT AS column_id,
            old_name, new_name
        FROM survivors
        UNION ALL
        SELECT n.database_id, n.version_no, 'column', n.object_id, n.column_id, o.column_name,
            n.column_name
        FROM cols n JOIN survivors USING (database_id, version_no, object_id)
        JOIN cols o ON o.database_id = n.database_id AND o.version_no = previous_no
            AND o.object_id = n.object_id AND o.column_id = n.column_id)
    SELECT *, lower(old_name) = lower(new_name) AS case_only FROM named WHERE old_name <> new_name"""

# Omits ``schema_digest``, which only Spark's hash function can produce.
SCHEMA_GROUP_MEMBERSHIP = f"""
    WITH {RELATIONS_CTES}, {_DESCRIBED_COLUMNS_CTE},
    whole AS (
        SELECT database_id, version_no, list_sort(list(DISTINCT [lower(schema_name), lower(table_name),
            lower(column_name), lower(data_type_with_size), is_nullable])) AS content
        FROM described GROUP BY ALL)
    SELECT database_id, version_no,
        min(database_id) OVER alike AS first_database_id,
        arg_min(version_no, (database_id, version_no)) OVER alike AS first_version_no,
        count(*) OVER alike AS version_count, count(DISTINCT database_id) OVER alike AS database_count
    FROM whole WINDOW alike AS (PARTITION BY content)"""

CURRENT_CATALOG_MERGE = """
    WITH RECURSIVE numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY database_id ORDER BY version_no) AS step,
            to_json([column_name, system_type_id::VARCHAR, user_type_id::VARCHAR, max_length::VARCHAR,
                num_precision::VARCHAR, num_scale::VARCHAR, is_nullable::VARCHAR])::VARCHAR AS content
        FROM (SELECT DISTINCT * FROM sys_columns)),
    inserts AS (
        SELECT n.* FROM numbered n ANTI JOIN numbered o ON o.database_id = n.database_id
            AND o.object_id = n.object_id AND o.column_id = n.column_id AND o.step = n.step - 1),
    lives AS (
        SELECT *, version_no AS inserted_version_no, version_no AS changed_version_no,
            0::BIGINT AS update_count
        FROM inserts
        UNION ALL
        SELECT n.*, inserted_version_no, if(n.content = o.content, changed_version_no, n.version_no),
            update_count + (n.content <> o.content)::INT
        FROM lives o JOIN numbered n ON o.database_id = n.database_id AND o.object_id = n.object_id
            AND o.column_id = n.column_id AND n.step = o.step + 1)
    SELECT database_id, object_id, column_id, column_name, user_type_id, max_length, is_nullable,
        inserted_version_no, changed_version_no, update_count
    FROM lives QUALIFY step = max(step) OVER (PARTITION BY database_id)"""
