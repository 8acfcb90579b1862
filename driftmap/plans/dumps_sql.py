"""DuckDB reference queries for the dump jobs, run against views named after the input tables."""


def build_payload_ctes(lines_relation: str) -> str:
    """Build the CTEs that locate ``payloads`` in a relation of deduplicated dump lines with a ``text`` column."""
    return rf"""
    marks AS (
        SELECT database_id, version_no, dump_kind, count(*) AS total_lines,
            bool_and(regexp_full_match(text, '[ \t]*')) AS is_empty,
            min(line_no) FILTER (contains(lower(text),
                if(dump_kind = 'schema', '{{"schema_name":', '{{"fulltablename":'))) AS opening,
            max(line_no) FILTER (
                if(dump_kind = 'schema', ends_with(text, '}}]}}'), contains(text, '}}'))) AS closing
        FROM {lines_relation} GROUP BY database_id, version_no, dump_kind),
    payloads AS (
        SELECT database_id, version_no, dump_kind, total_lines,
            CASE WHEN is_empty THEN 'empty' WHEN opening IS NULL THEN 'no_start'
                WHEN closing IS NULL OR closing < opening THEN 'no_end' ELSE 'ok' END AS status,
            if(status = 'ok', opening, NULL) AS first_line_no,
            if(status = 'ok', closing, NULL) AS last_line_no
        FROM marks),
    payload_lines AS (
        SELECT database_id, version_no, dump_kind, line_no, text
        FROM {lines_relation} JOIN payloads USING (database_id, version_no, dump_kind)
        WHERE line_no BETWEEN first_line_no AND last_line_no)"""


def build_object_ctes(lines_relation: str) -> str:
    """Build the CTEs that split lines into JSON ``objects`` by brace depth; malformed lines go to ``bad_lines``."""
    return rf"""
    tokens AS (
        SELECT database_id, version_no, dump_kind, line_no, unnest(pieces) AS token,
            generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '(?s)[{{}}]|(?:"(?:[^"\\]|\\.)*"|[^"{{}}])+|"') AS pieces
            FROM {lines_relation})),
    nesting AS (
        SELECT *, sum((token = '{{')::INT - (token = '}}')::INT) OVER line + (token = '}}')::INT AS depth
        FROM tokens
        WINDOW line AS (PARTITION BY database_id, version_no, dump_kind, line_no ORDER BY place)),
    placed AS (
        SELECT *, count_if(token = '{{' AND depth = 1) OVER line AS position FROM nesting
        WINDOW line AS (PARTITION BY database_id, version_no, dump_kind, line_no ORDER BY place)),
    bodies AS MATERIALIZED (
        SELECT database_id, version_no, dump_kind, line_no, position::INT AS position,
            string_agg(token, '' ORDER BY place) AS body
        FROM placed WHERE depth > 0 GROUP BY ALL),
    bad_lines AS (
        SELECT database_id, version_no, dump_kind, line_no FROM placed
        WHERE depth <= 0 AND NOT regexp_full_match(token, '[\s,\[\]]*')
        UNION SELECT database_id, version_no, dump_kind, line_no FROM bodies WHERE NOT json_valid(body)),
    good_bodies AS MATERIALIZED (
        FROM bodies ANTI JOIN bad_lines USING (database_id, version_no, dump_kind, line_no)),
    objects AS MATERIALIZED (
        SELECT *, (body ->> 'schema_name') AS schema_name,
            coalesce(nullif(body ->> 'table_name', ''), 'UnknownTable') AS table_name,
            concat(schema_name, '.', table_name, '.json') AS file_name,
            if(json_type(body, 'Columns') = 'ARRAY', json_array_length(body, 'Columns'), NULL)::INT
                AS column_count,
            (body ->> 'Hierarchy')::INT AS hierarchy
        FROM good_bodies)"""


DUMP_LINES_CTE = r"""
    lines AS MATERIALIZED (
        SELECT DISTINCT database_id, version_no, dump_kind, line_no,
            regexp_replace(coalesce(line_text, ''), '\r\z', '') AS text
        FROM dump_lines WHERE dump_kind IN ('schema', 'hierarchy'))"""

MERGED_DOCUMENTS_CTES = f"""{DUMP_LINES_CTE}, {build_payload_ctes("lines")}, {build_object_ctes("payload_lines")},
    accepted AS (
        FROM payloads ANTI JOIN bad_lines USING (database_id, version_no, dump_kind)
        WHERE status = 'ok'),
    documents AS (FROM objects SEMI JOIN accepted USING (database_id, version_no, dump_kind)),
    last_objects AS (
        SELECT *, lower(file_name) AS file_key, count(*) OVER same_file AS copies FROM documents
        WINDOW same_file AS (PARTITION BY database_id, version_no, dump_kind, lower(file_name))
        QUALIFY row_number() OVER (same_file ORDER BY line_no DESC, position DESC) = 1),
    usable AS (SELECT database_id, version_no FROM accepted GROUP BY ALL HAVING count(*) = 2),
    merged AS (
        SELECT s.*, h.body AS partner
        FROM (FROM last_objects WHERE dump_kind = 'schema') s
        JOIN usable USING (database_id, version_no)
        LEFT JOIN (FROM last_objects WHERE dump_kind = 'hierarchy') h
            USING (database_id, version_no, file_key))"""

EXTRACT_DUMP_PAYLOAD = f"""
    WITH {DUMP_LINES_CTE}, {build_payload_ctes("lines")},
    sizes AS (SELECT database_id, version_no, dump_kind, count(*) AS size FROM payload_lines GROUP BY ALL)
    SELECT database_id, version_no, dump_kind, status, first_line_no, last_line_no,
        size AS payload_lines, total_lines
    FROM payloads LEFT JOIN sizes USING (database_id, version_no, dump_kind)"""

PARSE_DUMP_DOCUMENTS = f"""
    WITH {MERGED_DOCUMENTS_CTES}
    SELECT database_id, version_no, dump_kind, line_no, position, file_name, schema_name, table_name,
        column_count, hierarchy,
        coalesce(list_sum([length(note) FOR note IN
            json_extract_string(body, '$.Columns[*].extended_properties[*].property_value')]), 0)::BIGINT
            AS property_chars
    FROM documents"""

DUMP_SPLIT = f"""
    WITH {MERGED_DOCUMENTS_CTES}
    SELECT database_id, version_no, dump_kind, file_name, schema_name, table_name, line_no,
        column_count, hierarchy, copies
    FROM last_objects"""

DUMP_SNAPSHOT_BUILD = f"""
    WITH {MERGED_DOCUMENTS_CTES}
    SELECT database_id, version_no, file_name, schema_name, table_name, column_count,
        (partner ->> 'FullTableName') AS full_table_name,
        (partner ->> 'schema_priority')::INT AS schema_priority,
        (partner ->> 'section_level')::INT AS section_level,
        (partner ->> 'table_level')::INT AS table_level, (partner ->> 'Hierarchy')::INT AS hierarchy
    FROM merged WHERE partner IS NOT NULL"""

QUARANTINE_REJECTS = f"""
    WITH {MERGED_DOCUMENTS_CTES},
    problems AS (
        SELECT database_id, version_no, dump_kind, 'extract' AS stage, status AS reason,
            NULL::BIGINT AS line_no, NULL::INT AS position, NULL::VARCHAR AS file_name
        FROM payloads WHERE status <> 'ok'
        UNION ALL SELECT database_id, version_no, dump_kind, 'parse', 'bad_json', line_no, NULL, NULL
        FROM bad_lines
        UNION ALL SELECT database_id, version_no, dump_kind, 'parse', 'unnamed_table', line_no,
            position, file_name
        FROM documents WHERE coalesce(body ->> 'table_name', '') = ''
        UNION ALL SELECT *, 'merge', 'missing_dump', NULL, NULL, NULL FROM (
            SELECT database_id, version_no, unnest(['schema', 'hierarchy']) FROM payloads
            EXCEPT SELECT database_id, version_no, dump_kind FROM payloads)
        UNION ALL SELECT database_id, version_no, dump_kind, 'merge', 'no_hierarchy', line_no,
            position, file_name
        FROM merged WHERE partner IS NULL)
    SELECT *, reason NOT IN ('unnamed_table', 'no_hierarchy') AS is_fatal FROM problems"""

# Statuses are omitted because SQL cannot distinguish an explicit JSON null from a missing field.
DUMP_HASHES = f"""
    WITH {MERGED_DOCUMENTS_CTES},
    elements AS (
        SELECT *, unnest(records) AS element, generate_subscripts(records, 1)::INT AS list_position
        FROM (SELECT *, json_extract(body, '$.Columns[*]') AS records FROM last_objects)
        WHERE dump_kind = 'schema')
    SELECT database_id, version_no, file_name, list_position,
        (element ->> 'FullFieldName') AS full_field_name, (element ->> 'SHA256Hash') AS stored_hash
    FROM elements WHERE json_type(element) = 'OBJECT'"""
