"""DuckDB SQL equivalents of the snapshot jobs, run against views named after the input tables."""

from driftmap.plans.catalog_sql import json_property


def build_successive_comparisons_cte(source_table: str) -> str:
    """Build the ``comparisons`` CTE, which pairs each version in ``source_table`` with the previous one."""
    return f"""
    comparisons AS (
        SELECT *, database_id AS old_database_id,
            lag(version_no) OVER (PARTITION BY database_id ORDER BY version_no) AS old_version_no
        FROM (SELECT DISTINCT database_id, version_no FROM {source_table})
        QUALIFY old_version_no IS NOT NULL)"""


LATEST_DOCUMENTS_CTE = """
    winners AS MATERIALIZED (
        SELECT *, lower(file_name) AS file_key FROM snapshot_docs
        QUALIFY row_number() OVER (
            PARTITION BY database_id, version_no, lower(file_name) ORDER BY write_id DESC) = 1)"""

# Requires the ``winners`` CTE, with one document per version and file.
RECORDS_CTES = """
    elements AS (
        SELECT database_id, version_no, write_id, file_name, file_key, hierarchy,
            unnest(column_list) AS element, generate_subscripts(column_list, 1)::INT AS list_position
        FROM winners),
    records AS MATERIALIZED (
        SELECT * EXCLUDE (element), element.*, lower(element.full_field_name) AS field_key,
            coalesce(list_sort(list_distinct([
                to_json([lower(note.property_name), lower(note.property_value)])::VARCHAR
                FOR note IN element.extended_properties])), []) AS property_set
        FROM elements WHERE element.full_field_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY database_id, version_no, file_key, field_key ORDER BY list_position DESC) = 1)"""

_COMPARED_ATTRIBUTES = {
    "SHA256Hash": "lower(coalesce({}.sha256_hash, ''))",
    "column_name": "lower({}.column_name)",
    "column_order": "{}.column_order",
    "data_type": "lower({}.data_type)",
    "data_type_with_size": "lower({}.data_type_with_size)",
    "is_nullable": "lower({}.is_nullable)",
    "is_unique": "lower({}.is_unique)",
    "table_type": "lower({}.table_type)",
    "referenced_schema_name": "lower({}.referenced_schema_name)",
    "referenced_table_name": "lower({}.referenced_table_name)",
    "referenced_column_name": "lower({}.referenced_column_name)",
    "foreign_key_name": "lower({}.foreign_key_name)",
    "extended_properties": "{}.property_set",
    "Hierarchy": "{}.hierarchy",
}
_ATTRIBUTE_DIFF_EXPRS = ", ".join(
    f"if({template.format('n')} IS DISTINCT FROM {template.format('o')}, '{name}', NULL)"
    for name, template in _COMPARED_ATTRIBUTES.items()
)

# Requires the ``records`` and ``comparisons`` CTEs.
CHANGE_LOG_CTES = f"""
    new_side AS (
        SELECT c.*, file_key, field_key, r AS n
        FROM comparisons c JOIN records r ON r.database_id = c.database_id AND r.version_no = c.version_no),
    old_side AS (
        SELECT c.*, file_key, field_key, r AS o
        FROM comparisons c
        JOIN records r ON r.database_id = old_database_id AND r.version_no = old_version_no),
    pairs AS MATERIALIZED (
        SELECT *, if(n IS NULL, o, n) AS shown,
            if(n IS NULL OR o IS NULL, [], [name FOR name IN [{_ATTRIBUTE_DIFF_EXPRS}] IF name IS NOT NULL]) AS changed
        FROM new_side FULL JOIN old_side
            USING (database_id, version_no, old_database_id, old_version_no, file_key, field_key)),
    log AS (
        SELECT database_id, version_no, shown.full_field_name AS FullFieldName,
            shown.file_name AS FileName,
            CASE WHEN n IS NULL THEN 'Deleted' WHEN o IS NULL THEN 'Added'
                WHEN len(changed) > 0 THEN 'Changed' ELSE 'Unchanged' END AS Action,
            coalesce(nullif(lower(n.sha256_hash), ''), 'Missing') AS SHA256Hash_from_n,
            coalesce(nullif(lower(o.sha256_hash), ''), 'Missing') AS SHA256Hash_from_n_minus_1,
            CASE Action WHEN 'Deleted' THEN 'Deleted from version (n-1)'
                WHEN 'Added' THEN 'Added in version (n)' WHEN 'Unchanged' THEN 'No changes detected'
                ELSE 'Differences detected in columns: ' || array_to_string(changed, ', ')
                END AS AdditionalRemark,
            if(len(changed) > 0, '[' || array_to_string(changed, '], [') || ']', NULL) AS ChangedColumns,
            shown.hierarchy AS TableHierarchy, shown.table_created_timestamp AS TableCreatedOn,
            shown.table_last_updated_timestamp AS TableUpdatedOn,
            shown.last_accessed_timestamp AS MetadataExtractedOn
        FROM pairs)"""

SUCCESSIVE_LOG_CTES = f"{LATEST_DOCUMENTS_CTE}, {RECORDS_CTES}, {build_successive_comparisons_cte('snapshot_docs')}, {CHANGE_LOG_CTES}"

_DRIFT_CTE = """
    drift AS (
        SELECT database_id, version_no, old_database_id, old_version_no, shown.file_name,
            shown.full_field_name,
            CASE WHEN n IS NULL THEN 'Deleted' WHEN o IS NULL THEN 'Added' ELSE 'Changed' END AS action,
            if(len(listed) > 0, '[' || array_to_string(listed, '], [') || ']', NULL) AS changed_columns
        FROM (SELECT *, [name FOR name IN changed IF name <> 'Hierarchy'] AS listed FROM pairs)
        WHERE n IS NULL OR o IS NULL OR len(listed) > 0)"""

DEDUPE_LAST_WINS = f"""
    WITH {LATEST_DOCUMENTS_CTE},
    writes AS (
        SELECT database_id, version_no, lower(file_name) AS file_key,
            count(DISTINCT write_id) AS write_count
        FROM snapshot_docs GROUP BY ALL)
    SELECT database_id, version_no, file_name, write_id, hierarchy, written_at,
        len(column_list)::INT AS column_count, write_count
    FROM winners JOIN writes USING (database_id, version_no, file_key)"""

FLATTEN_COLUMNS = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES}
    SELECT database_id, version_no, file_name, full_field_name, list_position, column_name,
        column_order, data_type_with_size, is_nullable, is_unique, referenced_table_name,
        foreign_key_name, coalesce(len(extended_properties), 0)::INT AS property_count, sha256_hash,
        hierarchy
    FROM records"""

AUDIT_STORED_ORDER = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES},
    targets AS (
        SELECT DISTINCT database_id, version_no, file_key,
            lower(element.referenced_schema_name || '.' || element.referenced_table_name || '.json') AS target
        FROM elements
        WHERE '<Primary Key>' NOT IN (element.referenced_schema_name, element.referenced_table_name)
            AND target <> file_key),
    findings AS (
        SELECT t.database_id, t.version_no, unnest([
                if(d.section_level = 1, 'root_with_parent', NULL),
                if(p.write_id IS NULL, 'parent_missing', NULL),
                if(p.section_level IN (2, 999), 'leaf_with_child', NULL),
                if(p.hierarchy >= d.hierarchy, 'out_of_order', NULL)]) AS rule,
            t.file_key AS file_name, target AS other_file_name
        FROM targets t JOIN winners d USING (database_id, version_no, file_key)
        LEFT JOIN winners p ON p.database_id = t.database_id AND p.version_no = t.version_no
            AND p.file_key = target
        UNION ALL SELECT database_id, version_no, 'unranked', file_key, NULL
        FROM winners WHERE hierarchy IS NULL
        UNION ALL SELECT d.database_id, d.version_no, 'root_without_child', d.file_key, NULL
        FROM winners d ANTI JOIN targets t ON t.database_id = d.database_id
            AND t.version_no = d.version_no AND target = d.file_key
        WHERE section_level = 1)
    FROM findings WHERE rule IS NOT NULL"""

MATCH_SNAPSHOTS = f"""
    WITH {SUCCESSIVE_LOG_CTES}
    SELECT database_id, version_no, old_version_no AS previous_version_no, shown.file_name,
        shown.full_field_name,
        CASE WHEN n IS NULL THEN 'old_only' WHEN o IS NULL THEN 'new_only' ELSE 'both' END AS presence,
        n.write_id AS new_write_id, o.write_id AS old_write_id
    FROM pairs"""


def _values_as_text(side: str) -> str:
    properties_expr = f"""[{json_property("note.property_name", "note.property_value")} FOR note IN list_sort([
        {{'named': note.property_name IS NOT NULL, 'property_name': note.property_name,
            'valued': note.property_value IS NOT NULL, 'property_value': note.property_value}}
        FOR note IN {side}.extended_properties])]"""
    overrides = {
        "SHA256Hash": f"{side}.sha256_hash",
        "extended_properties": f"""
            if(len({side}.extended_properties) > 0, '[' || array_to_string({properties_expr}, ',') || ']', NULL)""",
    }
    return (
        "["
        + ", ".join(
            overrides.get(name, f"{side}.{name}::VARCHAR")
            for name in _COMPARED_ATTRIBUTES
        )
        + "]"
    )


CHANGED_ATTRIBUTES = f"""
    WITH {SUCCESSIVE_LOG_CTES}
    SELECT database_id, version_no, n.file_name, n.full_field_name, attribute,
        list_position({list(_COMPARED_ATTRIBUTES)}, attribute) AS position,
        {_values_as_text("o")}[position] AS old_value, {_values_as_text("n")}[position] AS new_value
    FROM (SELECT *, unnest(changed) AS attribute FROM pairs)"""

CHANGE_LOG = f"WITH {SUCCESSIVE_LOG_CTES} SELECT * FROM log"

CLASSIFY_TABLES = f"""
    WITH {SUCCESSIVE_LOG_CTES},
    judged AS (SELECT *, if(ChangedColumns = '[Hierarchy]', 'Unchanged', Action) AS structural FROM log)
    SELECT database_id, version_no, lower(FileName) AS file_name,
        if(min(Action) = max(Action), min(Action), 'Changed') AS change_type,
        if(min(structural) = max(structural), min(structural), 'Changed') AS structural_change_type,
        count(*) FILTER (Action = 'Added') AS added, count(*) FILTER (Action = 'Deleted') AS deleted,
        count(*) FILTER (structural = 'Changed') AS changed,
        count(*) FILTER (structural <> Action) AS rank_only,
        count(*) FILTER (Action = 'Unchanged') AS unchanged
    FROM judged GROUP BY ALL"""

DRIFT_BETWEEN_DATES = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES},
    in_force AS (
        SELECT database_id, version_no, instant
        FROM (SELECT *, unnest([TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01']) AS instant
            FROM db_versions SEMI JOIN snapshot_docs USING (database_id, version_no))
        WHERE extracted_at <= instant
        QUALIFY row_number() OVER (
            PARTITION BY database_id, instant ORDER BY extracted_at DESC, version_no DESC) = 1),
    comparisons AS (
        SELECT database_id, b.version_no, database_id AS old_database_id, a.version_no AS old_version_no
        FROM in_force a JOIN in_force b USING (database_id)
        WHERE a.instant < b.instant AND a.version_no <> b.version_no),
    {CHANGE_LOG_CTES}, {_DRIFT_CTE}
    SELECT database_id, old_version_no, version_no AS new_version_no, file_name, full_field_name,
        action, changed_columns
    FROM drift"""

BASELINE_DRIFT = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES},
    latest AS (SELECT database_id, max(version_no) AS version_no FROM snapshot_docs GROUP BY ALL),
    comparisons AS (
        SELECT c.database_id, c.version_no, baseline_id AS old_database_id, b.version_no AS old_version_no
        FROM latest c JOIN db_versions USING (database_id, version_no)
        JOIN latest b ON b.database_id = baseline_id),
    {CHANGE_LOG_CTES}, {_DRIFT_CTE}
    SELECT database_id, old_database_id AS baseline_id, file_name, full_field_name, action,
        changed_columns
    FROM drift"""

_DEFINITION_EXPRS = ", ".join(
    template.format("r")
    for name, template in _COMPARED_ATTRIBUTES.items()
    if name not in ("SHA256Hash", "Hierarchy")
)
_MERGE_ACTION_EXPRS = ", ".join(
    f"""CASE WHEN {side}.definition IS NOT DISTINCT FROM a.definition THEN 'Unchanged'
        WHEN a IS NULL THEN 'Added' WHEN {side} IS NULL THEN 'Deleted' ELSE 'Changed' END AS {name}_action"""
    for side, name in [("c", "copy"), ("b", "baseline")]
)

THREE_WAY_SCHEMA_MERGE = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES},
    spans AS (
        SELECT database_id, min(version_no) AS first_no, max(version_no) AS version_no
        FROM snapshot_docs GROUP BY ALL),
    sides AS (
        SELECT c.database_id, baseline_id, unnest(['a', 'c', 'b']) AS side,
            unnest([c.database_id, c.database_id, baseline_id]) AS source_id,
            unnest([c.first_no, c.version_no, b.version_no]) AS source_no
        FROM spans c JOIN db_versions USING (database_id, version_no)
        JOIN spans b ON b.database_id = baseline_id),
    described AS (
        SELECT s.database_id, baseline_id, file_key, field_key, side,
            {{'definition': to_json(row({_DEFINITION_EXPRS}))::VARCHAR, 'sized': data_type_with_size}} AS found
        FROM sides s JOIN records r ON r.database_id = source_id AND r.version_no = source_no),
    triples AS (
        SELECT database_id, baseline_id, file_key, field_key, any_value(found) FILTER (side = 'a') AS a,
            any_value(found) FILTER (side = 'c') AS c, any_value(found) FILTER (side = 'b') AS b
        FROM described GROUP BY ALL)
    SELECT database_id, baseline_id, file_key AS file_name, field_key AS full_field_name, {_MERGE_ACTION_EXPRS},
        CASE WHEN c.definition IS NOT DISTINCT FROM b.definition THEN 'agreed'
            WHEN copy_action = 'Unchanged' THEN 'take_baseline'
            WHEN baseline_action = 'Unchanged' THEN 'keep_copy' ELSE 'conflict' END AS resolution,
        if(resolution = 'take_baseline', b, c) IS NOT NULL AS in_merged,
        if(resolution = 'take_baseline', b, c).sized AS data_type_with_size
    FROM triples"""

COLUMN_HISTORY = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {RECORDS_CTES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY database_id ORDER BY version_no) AS step
        FROM (SELECT DISTINCT database_id, version_no FROM snapshot_docs)),
    sightings AS (
        SELECT *, coalesce(nullif(lower(sha256_hash), ''), 'Missing') AS digest,
            step - row_number() OVER (PARTITION BY database_id, file_key, field_key, digest ORDER BY step)
                AS island
        FROM records JOIN numbered USING (database_id, version_no)),
    runs AS (
        SELECT database_id, file_key, field_key, digest, island, min(version_no) AS from_version_no,
            max(step) + 1 AS step, count(*) AS version_count,
            first(data_type_with_size ORDER BY step) AS first_type
        FROM sightings GROUP BY database_id, file_key, field_key, digest, island)
    SELECT database_id, file_key AS file_name, field_key AS full_field_name, from_version_no,
        version_no AS until_version_no, version_count, digest AS sha256_hash,
        first_type AS data_type_with_size,
        CASE WHEN write_id IS NOT NULL THEN 'Changed' WHEN version_no IS NOT NULL THEN 'Deleted' END
            AS ended_by
    FROM runs LEFT JOIN numbered USING (database_id, step)
    LEFT JOIN records USING (database_id, version_no, file_key, field_key)"""

BREAKING_CHANGES = rf"""
    WITH {SUCCESSIVE_LOG_CTES},
    sized AS (
        SELECT *, [
            [if(size = 'max', 1e30, try_cast(size AS DOUBLE)) FOR size IN
                string_split(regexp_extract(lower(spelled), '\((\d+|max|\d+,\d+)\)$', 1), ',')]
            FOR spelled IN [n.data_type_with_size, o.data_type_with_size]] AS sizes,
            sizes[1] AS a, sizes[2] AS b
        FROM pairs),
    findings AS (
        SELECT database_id, version_no, file_key AS file_name, field_key AS full_field_name, unnest([
            if(n IS NULL, 'dropped', NULL),
            if(lower(n.data_type) <> lower(o.data_type), 'type_changed', NULL),
            if(lower(n.data_type) = lower(o.data_type) AND len(a) = len(b)
                AND if(len(a) = 1, a[1] < b[1], a[2] < b[2] OR a[1] - a[2] < b[1] - b[2]), 'narrowed', NULL),
            if(upper(o.is_nullable) = 'YES' AND upper(n.is_nullable) = 'NO', 'now_required', NULL),
            if(lower(n.is_unique) <> lower(o.is_unique), 'key_changed', NULL)]) AS rule
        FROM sized)
    FROM findings WHERE rule IS NOT NULL"""

TYPE_TRANSITION_COUNTS = f"""
    WITH {SUCCESSIVE_LOG_CTES},
    counts AS (
        SELECT lower(o.data_type_with_size) AS old_type, lower(n.data_type_with_size) AS new_type,
            count(*) AS transition_count, count(DISTINCT database_id) AS database_count
        FROM pairs WHERE old_type <> new_type GROUP BY ALL)
    SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY old_type) AS share_of_old_type
    FROM counts"""

COLUMN_RENAME_CANDIDATES = f"""
    WITH {SUCCESSIVE_LOG_CTES}
    SELECT database_id, version_no, file_key AS file_name, gone.o.full_field_name AS old_field_name,
        come.n.full_field_name AS new_field_name, come.n.column_order AS column_order
    FROM pairs gone JOIN pairs come USING (database_id, version_no, file_key)
    WHERE gone.n IS NULL AND come.o IS NULL AND gone.o.column_order = come.n.column_order
        AND lower(gone.o.data_type_with_size) = lower(come.n.data_type_with_size)"""

TABLE_RENAME_CANDIDATES = f"""
    WITH {LATEST_DOCUMENTS_CTE}, {build_successive_comparisons_cte("snapshot_docs")},
    name_sets AS (
        SELECT database_id, version_no, file_key,
            list_distinct([lower(element.column_name) FOR element IN column_list]) AS names
        FROM winners),
    newer AS (FROM name_sets SEMI JOIN comparisons USING (database_id, version_no)),
    older AS (
        SELECT c.database_id, c.version_no, file_key, names FROM comparisons c
        JOIN name_sets s ON s.database_id = c.database_id AND s.version_no = old_version_no),
    gone AS (FROM older ANTI JOIN newer USING (database_id, version_no, file_key)),
    come AS (FROM newer ANTI JOIN older USING (database_id, version_no, file_key))
    SELECT database_id, version_no, gone.file_key AS old_file_name, come.file_key AS new_file_name,
        len(list_intersect(gone.names, come.names)) AS shared_columns,
        shared_columns / nullif(len(gone.names) + len(come.names) - shared_columns, 0) AS similarity
    FROM gone JOIN come USING (database_id, version_no) WHERE similarity >= 4 / 5"""
