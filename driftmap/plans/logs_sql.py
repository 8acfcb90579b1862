"""DuckDB reference queries for the log jobs, run against views named after the input tables."""

_PARSE_TIMESTAMP_TEMPLATE = r"try_cast(regexp_extract({}, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?$') AS TIMESTAMP)"

# Requires a ``positioned`` relation of log rows with a ``place`` sort key.
NAMED_ENTRIES_CTE = r"""
    entries AS MATERIALIZED (
        SELECT * EXCLUDE (parts), parts[1] AS schema_name,
            array_to_string(parts[2:-2], '].[') AS table_name, parts[-1] AS column_name
        FROM (SELECT *, string_split(FullFieldName[2:-2], '].[') AS parts FROM positioned)
        WHERE FullFieldName LIKE '[%]' AND len(parts) >= 3)"""

LOG_ENTRIES_CTES = rf"""
    texts AS (
        SELECT DISTINCT database_id, version_no, line_no,
            regexp_replace(line_text, '\r\z', '') || ',' AS text
        FROM log_lines),
    split AS (SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^",]*),') AS raw FROM texts),
    unquoted AS (
        SELECT *, [nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN raw] AS f
        FROM split WHERE len(raw) = 11 AND array_to_string(raw, '') = text),
    positioned AS (
        SELECT database_id, version_no, line_no, f[1] AS FullFieldName, f[2] AS FileName,
            f[3] AS Action, f[4] AS SHA256Hash_from_n, f[5] AS SHA256Hash_from_n_minus_1,
            f[6] AS AdditionalRemark, f[7] AS ChangedColumns, try_cast(f[8] AS INT) AS TableHierarchy,
            {_PARSE_TIMESTAMP_TEMPLATE.format("f[9]")} AS TableCreatedOn,
            {_PARSE_TIMESTAMP_TEMPLATE.format("f[10]")} AS TableUpdatedOn,
            {_PARSE_TIMESTAMP_TEMPLATE.format("f[11]")} AS MetadataExtractedOn, line_no AS place
        FROM unquoted WHERE f[3] IN ('Added', 'Deleted', 'Changed', 'Unchanged')),
    {NAMED_ENTRIES_CTE}"""

# Requires an ``entries`` relation.
DETAIL_CTES = """
    in_tables AS (
        SELECT *, first('[' || schema_name || '].[' || table_name || ']') OVER whole AS FullTableName,
            if(count(DISTINCT Action) OVER whole = 1, Action, 'Changed') AS ChangeType,
            string_agg('[' || column_name || ']', ', ') FILTER (Action = 'Changed') OVER whole AS listed,
            row_number() OVER whole = 1 AS is_first
        FROM entries
        WINDOW whole AS (PARTITION BY database_id, version_no, lower(schema_name), lower(table_name)
            ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
    detail AS (
        SELECT database_id, version_no, FullTableName, schema_name AS SchemaName,
            table_name AS TableName, ChangeType, TableHierarchy, TableCreatedOn, TableUpdatedOn,
            MetadataExtractedOn, coalesce(listed, 'N/A') AS ChangedColumns
        FROM in_tables WHERE is_first)"""

_SUMMARY_CTES = f"""{LOG_ENTRIES_CTES}, {DETAIL_CTES},
    logs AS (SELECT DISTINCT database_id, version_no FROM log_lines),
    table_totals AS (
        SELECT database_id, version_no, 'Table ' || kind AS Action, '<Not Applicable>' AS TableName,
            '<Not Applicable>' AS ColumnName, count(*) FILTER (ChangeType = kind) AS Statistics
        FROM (SELECT *, unnest(['Added', 'Deleted', 'Changed', 'Unchanged']) AS kind FROM logs)
        LEFT JOIN detail USING (database_id, version_no) GROUP BY database_id, version_no, kind),
    column_totals AS (
        SELECT database_id, version_no, 'Columns ' || kind AS Action, FullTableName AS TableName,
            '<Not Applicable>' AS ColumnName, count(*) FILTER (t.Action = kind) AS Statistics
        FROM (SELECT *, unnest(['Added', 'Deleted', 'Changed', 'Unchanged']) AS kind FROM in_tables) t
        WHERE ChangeType IN ('Changed', 'Unchanged')
        GROUP BY database_id, version_no, FullTableName, kind
        HAVING kind <> 'Unchanged' OR Statistics > 0),
    attribute_totals AS (
        SELECT database_id, version_no, 'Columns Changed' AS Action, FullTableName AS TableName,
            '[' || column_name || ']' AS ColumnName,
            coalesce(len(string_split(ChangedColumns, ',')), 1) AS Statistics
        FROM in_tables t WHERE t.Action = 'Changed')"""

READ_CHANGE_LOG = f"WITH {LOG_ENTRIES_CTES} SELECT * EXCLUDE (place) FROM entries"
DETAILED_SUMMARY = f"WITH {LOG_ENTRIES_CTES}, {DETAIL_CTES} SELECT * FROM detail"
TABLE_CHANGE_COUNTS = f"WITH {_SUMMARY_CTES} SELECT * FROM table_totals"
COLUMN_CHANGE_COUNTS = f"WITH {_SUMMARY_CTES} SELECT * FROM column_totals"
ATTRIBUTE_CHANGE_COUNTS = f"WITH {_SUMMARY_CTES} SELECT * FROM attribute_totals"

CONSOLIDATED_SUMMARY = f"""
    WITH {_SUMMARY_CTES} FROM table_totals UNION ALL FROM column_totals UNION ALL FROM attribute_totals"""

CHANGE_ROLLOUT_ORDER = f"""
    WITH {LOG_ENTRIES_CTES}, {DETAIL_CTES},
    stepped AS (
        SELECT database_id, version_no, FullTableName, ChangeType, TableHierarchy,
            dense_rank() OVER (PARTITION BY database_id, version_no ORDER BY ChangeType = 'Deleted',
                if(ChangeType = 'Deleted', NULL, TableHierarchy) NULLS FIRST,
                TableHierarchy DESC NULLS LAST)::INT AS rollout_step
        FROM detail WHERE ChangeType <> 'Unchanged')
    SELECT *, count(*) OVER (PARTITION BY database_id, version_no, rollout_step) AS tables_in_step
    FROM stepped"""

CHANGED_ATTRIBUTE_FREQUENCY = rf"""
    WITH {LOG_ENTRIES_CTES},
    mentions AS (
        SELECT *, unnest(listed) AS attribute
        FROM (SELECT *, list_distinct(regexp_extract_all(ChangedColumns, '\[(.*?)\]', 1)) AS listed
            FROM entries WHERE Action = 'Changed'))
    SELECT attribute, count(*) AS record_count,
        count(*) FILTER (list_has_all([attribute, 'SHA256Hash'], listed)) AS sole_count,
        count(DISTINCT (database_id, lower(schema_name), lower(table_name))) AS table_count,
        count(DISTINCT database_id) AS database_count
    FROM mentions GROUP BY attribute"""

SERVER_DRIFT_BY_MONTH = f"""
    WITH {_SUMMARY_CTES}
    SELECT server_name, date_trunc('month', extracted_at)::DATE AS month_start,
        count(DISTINCT (database_id, version_no)) AS log_count,
        count(DISTINCT database_id) AS database_count,
        count(*) FILTER (ChangeType = 'Added') AS tables_added,
        count(*) FILTER (ChangeType = 'Deleted') AS tables_deleted,
        count(*) FILTER (ChangeType = 'Changed') AS tables_changed,
        count(*) FILTER (ChangeType = 'Unchanged') AS tables_unchanged,
        count(*) FILTER (ChangeType <> 'Unchanged') / nullif(count(ChangeType), 0) AS drift_share
    FROM logs LEFT JOIN db_versions USING (database_id, version_no)
    LEFT JOIN detail USING (database_id, version_no) GROUP BY ALL"""

TABLE_CHURN_RANKING = f"""
    WITH {LOG_ENTRIES_CTES},
    churn AS (
        SELECT database_id, lower(schema_name) AS schema_name, lower(table_name) AS table_name,
            count(DISTINCT version_no) AS version_count, count(*) AS edit_count,
            max(version_no) AS last_version_no
        FROM entries
        WHERE Action IN ('Added', 'Deleted')
            OR (Action = 'Changed' AND ChangedColumns IS DISTINCT FROM '[Hierarchy]')
        GROUP BY ALL)
    SELECT database_id, row_number() OVER (PARTITION BY database_id
        ORDER BY version_count DESC, edit_count DESC, schema_name, table_name)::INT AS churn_rank,
        * EXCLUDE (database_id)
    FROM churn QUALIFY churn_rank <= 5"""
