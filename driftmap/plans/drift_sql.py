"""DuckDB reference queries for the end-to-end jobs, run against views named after the input tables."""

import json

from driftmap.plans.catalog_sql import CATALOG_CTES
from driftmap.plans.dumps_sql import MERGED_DOCUMENTS_CTES
from driftmap.plans.logs_sql import DETAIL_CTES, NAMED_ENTRIES_CTE
from driftmap.plans.ordering_sql import LOAD_ORDER_CTES
from driftmap.plans.snapshots_sql import (
    CHANGE_LOG_CTES,
    RECORDS_CTES,
    SUCCESSIVE_LOG_CTES,
    build_successive_comparisons_cte,
)
from driftmap.schemas import (
    COLUMN_RECORD_TYPES,
    RECORD_TIMESTAMP_COLS,
    json_member_name,
)

_DUMP_COLUMN_TYPES = {
    **{json_member_name(name): "VARCHAR" for name in COLUMN_RECORD_TYPES},
    **{name: "TIMESTAMP" for name in RECORD_TIMESTAMP_COLS},
    "column_order": "INT",
    "extended_properties": [{"property_name": "VARCHAR", "property_value": "VARCHAR"}],
}

LOG_DETAIL_CTES = f"""
    positioned AS (SELECT *, [lower(FullFieldName), lower(FileName)] AS place FROM log),
    {NAMED_ENTRIES_CTE}, {DETAIL_CTES}"""

DUMP_LOG_CTES = f"""{MERGED_DOCUMENTS_CTES},
    winners AS (
        SELECT database_id, version_no, line_no AS write_id, file_name, file_key,
            (partner ->> 'Hierarchy')::INT AS hierarchy,
            [struct_insert(c, full_field_name := c.FullFieldName, sha256_hash := c.SHA256Hash)
                FOR c IN from_json(json_extract(body, 'Columns'), '{json.dumps([_DUMP_COLUMN_TYPES])}')]
                AS column_list
        FROM merged WHERE partner IS NOT NULL),
    {RECORDS_CTES}, {build_successive_comparisons_cte("usable")}, {CHANGE_LOG_CTES}"""

SCHEMA_DRIFT_REPORT = f"WITH {DUMP_LOG_CTES}, {LOG_DETAIL_CTES} SELECT * FROM detail"

SNAPSHOT_DRIFT_REPORT = (
    f"WITH {SUCCESSIVE_LOG_CTES}, {LOG_DETAIL_CTES} SELECT * FROM detail"
)

# Requires a ``ranked_columns`` CTE of fingerprinted catalog rows with their ``file_name`` and ``hierarchy``.
_CATALOG_RECORDS_CTES = """
    property_sets AS (
        SELECT database_id, version_no, major_id AS object_id, minor_id AS column_order,
            list_sort(list(DISTINCT to_json([lower(property_name), lower(property_value)])::VARCHAR))
                AS property_set
        FROM sys_extended_properties GROUP BY ALL),
    records AS MATERIALIZED (
        SELECT *, lower(file_name) AS file_key, lower(full_field_name) AS field_key
        FROM ranked_columns LEFT JOIN property_sets USING (database_id, version_no, object_id, column_order)
        QUALIFY row_number() OVER (PARTITION BY database_id, version_no, file_key, field_key
            ORDER BY object_id DESC, column_order DESC, foreign_key_name DESC NULLS LAST,
                constraint_object_id DESC) = 1)"""

CATALOG_DRIFT_REPORT = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}, {CATALOG_CTES},
    ranked_columns AS (
        SELECT f.*, hierarchy, f.schema_name || '.' || f.table_name || '.json' AS file_name
        FROM fingerprinted f LEFT JOIN ranked USING (database_id, version_no, object_id)),
    {_CATALOG_RECORDS_CTES}, {build_successive_comparisons_cte("sys_tables")}, {CHANGE_LOG_CTES}
    SELECT * FROM log"""

_DUMP_FILE_NAME_EXPR = (
    "schema_name || '.' || if(table_name = '', 'UnknownTable', table_name) || '.json'"
)
_TRUNCATED_TIMESTAMP_EXPRS = ", ".join(
    f"date_trunc('millisecond', {name})::TIMESTAMP AS {name}"
    for name in ("TableCreatedOn", "TableUpdatedOn", "MetadataExtractedOn")
)

CHAINED_DRIFT_REPORT = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}, {CATALOG_CTES},
    last_ranks AS (
        SELECT database_id, version_no, lower({_DUMP_FILE_NAME_EXPR}) AS name_key,
            arg_max(hierarchy, object_id) AS hierarchy
        FROM ranked GROUP BY ALL),
    ranked_columns AS (
        FROM (SELECT *, {_DUMP_FILE_NAME_EXPR} AS file_name, lower(file_name) AS name_key FROM fingerprinted)
        JOIN last_ranks USING (database_id, version_no, name_key)
        QUALIFY object_id = max(object_id) OVER (PARTITION BY database_id, version_no, name_key)),
    {_CATALOG_RECORDS_CTES},
    dumped AS (
        SELECT database_id, version_no FROM fingerprinted SEMI JOIN ranked USING (database_id, version_no)),
    {build_successive_comparisons_cte("dumped")}, {CHANGE_LOG_CTES}, {LOG_DETAIL_CTES},
    sizes AS (SELECT database_id, version_no, FullTableName, count(*) AS log_rows FROM in_tables GROUP BY ALL)
    SELECT detail.* REPLACE ({_TRUNCATED_TIMESTAMP_EXPRS}), log_rows
    FROM detail JOIN sizes USING (database_id, version_no, FullTableName)"""

ATTACH_LOAD_ORDER = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}, {CATALOG_CTES}
    SELECT database_id, version_no, object_id, c.schema_name || '.' || c.table_name || '.json' AS file_name,
        count(*)::INT AS column_count,
        '[' || r.schema_name || '].[' || r.table_name || ']' AS full_table_name,
        schema_priority, section_level, table_level, hierarchy
    FROM catalog c LEFT JOIN ranked r USING (database_id, version_no, object_id) GROUP BY ALL"""

# Action counts for a complete archive, omitting which run completed each comparison.
COMPARISON_COUNTS = f"""
    WITH {SUCCESSIVE_LOG_CTES}
    SELECT database_id, version_no, old_version_no AS previous_version_no,
        count(*) FILTER (Action = 'Added') AS added, count(*) FILTER (Action = 'Deleted') AS deleted,
        count(*) FILTER (Action = 'Changed') AS changed,
        count(*) FILTER (Action = 'Unchanged') AS unchanged
    FROM comparisons LEFT JOIN log USING (database_id, version_no) GROUP BY ALL"""
