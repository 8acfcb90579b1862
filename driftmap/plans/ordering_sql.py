"""DuckDB reference queries for the graph jobs, run against views named after the input tables."""

from driftmap.plans.catalog_sql import (
    RELATIONS_CTES,
    MATCHED_TABLES_CTE,
    json_object,
    json_string,
)

# The surrogate key ``id`` is unique across databases and versions, so the graph needs no version columns.
_GRAPH_CTES = f"""{RELATIONS_CTES},
    nodes AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY database_id, version_no, object_id) AS id,
            list_position(['reference', 'master', 'regulatory', 'transactional'], lower(schema_name))
                AS schema_priority
        FROM tabs),
    refs AS MATERIALIZED (
        SELECT c.id AS child, p.id AS parent, count(DISTINCT constraint_object_id) AS key_count
        FROM key_cols k
        JOIN nodes c ON c.database_id = k.database_id AND c.version_no = k.version_no
            AND c.object_id = parent_object_id AND c.in_scope
        JOIN nodes p ON p.database_id = k.database_id AND p.version_no = k.version_no
            AND p.object_id = referenced_object_id
        GROUP BY ALL),
    edges AS MATERIALIZED (SELECT * FROM refs WHERE child <> parent),
    involved AS (SELECT * FROM nodes WHERE in_scope OR id IN (SELECT parent FROM edges)),
    reach AS (
        SELECT child AS id, parent AS ancestor FROM edges
        UNION SELECT id, parent FROM reach JOIN edges ON child = ancestor)"""

_ROLES_CTES = f"""{_GRAPH_CTES},
    keyed_tables AS (
        SELECT id FROM nodes JOIN sys_indexes USING (database_id, version_no, object_id)
        WHERE is_primary_key),
    degrees AS (
        SELECT *, id IN (SELECT child FROM refs WHERE child = parent) AS is_self_ref,
            id IN (SELECT id FROM keyed_tables) AS has_primary_key,
            (SELECT count(*) FROM edges WHERE child = id) AS parent_count,
            (SELECT count(*) FROM edges WHERE parent = id) AS child_count
        FROM involved),
    roots AS (SELECT id FROM degrees WHERE child_count > 0 AND parent_count = 0 AND NOT is_self_ref),
    inner_edges AS (SELECT * FROM edges WHERE parent NOT IN (SELECT id FROM roots)),
    roles AS MATERIALIZED (
        SELECT *, CASE
            WHEN id IN (SELECT id FROM roots) THEN 'root'
            WHEN child_count > 0 THEN 'middle'
            WHEN is_self_ref THEN 'other'
            WHEN parent_count > 0 AND id NOT IN (SELECT child FROM inner_edges) THEN 'root_leaf'
            WHEN parent_count > 0 THEN 'leaf'
            WHEN has_primary_key THEN 'isolated'
            ELSE 'other' END AS role
        FROM degrees)"""

LOAD_ORDER_CTES = f"""{_ROLES_CTES},
    tainted AS (SELECT id FROM reach WHERE ancestor IN (SELECT id FROM reach WHERE id = ancestor)),
    sound AS MATERIALIZED (
        SELECT id FROM roles WHERE role = 'middle' AND id NOT IN (SELECT id FROM tainted)),
    chains AS (
        SELECT id, 1 AS length FROM sound
        UNION SELECT child, length + 1 FROM chains JOIN edges ON parent = chains.id
            JOIN sound ON sound.id = child),
    levelled AS (
        SELECT * FROM roles
        LEFT JOIN (SELECT id, max(length) AS mid_level FROM chains GROUP BY id) USING (id)),
    unplaced AS (
        SELECT *, row_number() OVER (ORDER BY lower(schema_name), lower(table_name), id) AS number
        FROM levelled WHERE role = 'other' OR (role = 'middle' AND mid_level IS NULL)),
    sort_keys AS (
        SELECT child AS id, max(number) AS sort_key FROM refs JOIN unplaced ON unplaced.id = parent
        GROUP BY child),
    fallback AS (
        SELECT *, child_count > 0 OR is_self_ref AS is_referenced,
            dense_rank() OVER (PARTITION BY database_id, version_no ORDER BY sort_key NULLS FIRST)::INT
                AS fallback_level
        FROM unplaced LEFT JOIN sort_keys USING (id)),
    sections AS (
        SELECT id, CASE role WHEN 'isolated' THEN -1 WHEN 'root' THEN 1 WHEN 'root_leaf' THEN 2
            ELSE 999 END AS section_level, NULL::INT AS table_level
        FROM roles WHERE role NOT IN ('middle', 'other')
        UNION ALL SELECT id, 3, mid_level FROM levelled WHERE mid_level IS NOT NULL
        UNION ALL SELECT id, 4, fallback_level FROM fallback WHERE is_referenced),
    ranked AS MATERIALIZED (
        SELECT id, database_id, version_no, object_id, schema_name, table_name, schema_priority,
            section_level, table_level,
            dense_rank() OVER (PARTITION BY database_id, version_no ORDER BY section_level,
                table_level NULLS FIRST, schema_priority NULLS FIRST)::INT AS hierarchy
        FROM sections JOIN nodes USING (id))"""

_STRONG_COMPONENTS_CTES = f"""{_GRAPH_CTES},
    rings AS (
        SELECT a.id, min(a.ancestor) AS leader, count(*) AS members
        FROM reach a JOIN reach b ON a.id = b.ancestor AND a.ancestor = b.id GROUP BY a.id),
    units AS (SELECT id, coalesce(leader, id) AS unit FROM involved LEFT JOIN rings USING (id))"""

SCHEMA_PRIORITIES = f"""
    WITH RECURSIVE {_GRAPH_CTES}
    SELECT database_id, version_no, lower(schema_name) AS schema_name, schema_priority,
        count(*) AS table_count
    FROM involved GROUP BY ALL"""

DEPENDENCY_EDGES = f"""
    WITH RECURSIVE {_GRAPH_CTES}
    SELECT c.database_id, c.version_no, c.object_id AS child_object_id, p.object_id AS parent_object_id,
        c.schema_name AS child_schema_name, c.table_name AS child_table_name,
        c.schema_priority AS child_schema_priority, p.schema_name AS parent_schema_name,
        p.table_name AS parent_table_name, p.schema_priority AS parent_schema_priority, key_count
    FROM edges JOIN nodes c ON c.id = child JOIN nodes p ON p.id = parent"""

DEPENDENCY_EDGE_DRIFT = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    named AS (
        SELECT c.database_id, c.version_no,
            lower('[' || c.schema_name || '].[' || c.table_name || ']') AS child_table,
            lower('[' || p.schema_name || '].[' || p.table_name || ']') AS parent_table
        FROM edges JOIN nodes c ON c.id = child JOIN nodes p ON p.id = parent),
    newer AS (
        SELECT named.* FROM named JOIN steps USING (database_id, version_no)
        WHERE previous_no IS NOT NULL),
    older AS (
        SELECT s.database_id, s.version_no, child_table, parent_table
        FROM named n JOIN steps s ON s.database_id = n.database_id AND previous_no = n.version_no)
    SELECT *, 'Added' AS action FROM (FROM newer EXCEPT FROM older)
    UNION ALL SELECT *, 'Deleted' FROM (FROM older EXCEPT FROM newer)"""

TABLE_ROLES = f"""
    WITH RECURSIVE {_ROLES_CTES}
    SELECT database_id, version_no, object_id, role, is_self_ref, has_primary_key, parent_count,
        child_count
    FROM roles"""

_TABLE_FILTER_PREFIX = f"""
    WITH RECURSIVE {_ROLES_CTES}
    SELECT database_id, version_no, object_id, schema_name, table_name, parent_count, child_count
    FROM roles WHERE"""

ISOLATED_TABLES = f"{_TABLE_FILTER_PREFIX} role = 'isolated'"
SELF_REFERENCING_TABLES = f"{_TABLE_FILTER_PREFIX} is_self_ref"
ROOT_TABLES = f"{_TABLE_FILTER_PREFIX} role = 'root'"
LEAF_TABLES = (
    f"{_TABLE_FILTER_PREFIX} parent_count > 0 AND child_count = 0 AND NOT is_self_ref"
)
ROOT_ONLY_LEAVES = f"{_TABLE_FILTER_PREFIX} role = 'root_leaf'"

MID_LEVEL_EDGES = f"""
    WITH RECURSIVE {_ROLES_CTES}
    SELECT c.database_id, c.version_no, c.object_id AS child_object_id, p.object_id AS parent_object_id
    FROM inner_edges JOIN nodes c ON c.id = child JOIN nodes p ON p.id = parent"""

MID_LEVELS = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}
    SELECT database_id, version_no, object_id, mid_level AS table_level
    FROM levelled WHERE role = 'middle'"""

UNPLACED_TABLES = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}
    SELECT database_id, version_no, object_id, schema_name, table_name, role, is_self_ref
    FROM unplaced"""

FALLBACK_LEVELS = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}
    SELECT database_id, version_no, object_id, is_self_ref, is_referenced,
        fallback_level AS table_level
    FROM fallback"""

ASSIGN_SECTIONS = (
    f"WITH RECURSIVE {LOAD_ORDER_CTES} SELECT * EXCLUDE (id, hierarchy) FROM ranked"
)

LOAD_ORDER = f"WITH RECURSIVE {LOAD_ORDER_CTES} SELECT * EXCLUDE (id) FROM ranked"

_POSITION_JSON = json_object(
    FullTableName=json_string("'[' || schema_name || '].[' || table_name || ']'"),
    schema_priority="schema_priority",
    schema_name=json_string("schema_name"),
    table_name=json_string("table_name"),
    section_level="section_level",
    table_level="table_level",
    Hierarchy="hierarchy",
)

HIERARCHY_DOCUMENTS = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES}
    SELECT database_id, version_no, object_id, hierarchy, {_POSITION_JSON} AS table_hierarchy
    FROM ranked"""

AUDIT_LOAD_ORDER = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES},
    findings AS (
        SELECT 'missing' AS rule, id, NULL::BIGINT AS other_object_id
        FROM nodes WHERE in_scope AND id NOT IN (SELECT id FROM ranked)
        UNION ALL SELECT 'unlevelled', id, NULL FROM unplaced WHERE role = 'middle'
        UNION ALL SELECT 'out_of_order', c.id, p.object_id
        FROM edges JOIN ranked c ON c.id = child JOIN ranked p ON p.id = parent
        WHERE p.hierarchy >= c.hierarchy)
    SELECT database_id, version_no, rule, object_id, other_object_id, schema_name, table_name
    FROM findings JOIN nodes USING (id)"""

LOAD_ORDER_DRIFT = f"""
    WITH RECURSIVE {LOAD_ORDER_CTES},
    newer AS (FROM ranked JOIN steps USING (database_id, version_no) WHERE previous_no IS NOT NULL),
    older AS (
        SELECT r.* REPLACE (s.version_no AS version_no)
        FROM ranked r JOIN steps s ON s.database_id = r.database_id AND previous_no = r.version_no)
    SELECT database_id, version_no, object_id, CASE
            WHEN o.id IS NULL THEN 'entered'
            WHEN n.id IS NULL THEN 'left'
            WHEN n.section_level <> o.section_level OR n.table_level IS DISTINCT FROM o.table_level
                OR n.schema_priority IS DISTINCT FROM o.schema_priority THEN 'moved'
            WHEN n.hierarchy <> o.hierarchy THEN 'renumbered' END AS movement,
        o.section_level AS old_section_level, n.section_level AS new_section_level,
        o.table_level AS old_table_level, n.table_level AS new_table_level,
        o.hierarchy AS old_hierarchy, n.hierarchy AS new_hierarchy
    FROM newer n FULL JOIN older o USING (database_id, version_no, object_id)
    WHERE movement IS NOT NULL"""

DEPENDENCY_CYCLES = f"""
    WITH RECURSIVE {_STRONG_COMPONENTS_CTES}
    SELECT n.database_id, n.version_no, n.object_id, n.schema_name, n.table_name,
        l.object_id AS cycle_id, members AS cycle_size
    FROM rings JOIN nodes n USING (id) JOIN nodes l ON l.id = leader"""

CYCLE_SAFE_LOAD_WAVES = f"""
    WITH RECURSIVE {_STRONG_COMPONENTS_CTES},
    crossings AS MATERIALIZED (
        SELECT DISTINCT c.unit AS child, p.unit AS parent
        FROM edges e JOIN units c ON c.id = e.child JOIN units p ON p.id = e.parent
        WHERE c.unit <> p.unit),
    waves AS (
        SELECT unit, 1 AS wave FROM units
        UNION SELECT child, wave + 1 FROM waves JOIN crossings ON parent = unit)
    SELECT n.database_id, n.version_no, n.object_id, l.object_id AS unit_id, max(wave) AS wave
    FROM units JOIN waves USING (unit) JOIN nodes n USING (id) JOIN nodes l ON l.id = unit
    GROUP BY ALL"""

INDEPENDENT_TABLE_GROUPS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    links AS MATERIALIZED (
        SELECT child AS here, parent AS there FROM edges UNION SELECT parent, child FROM edges),
    spread AS (
        SELECT id, id AS origin FROM involved WHERE id NOT IN (SELECT here FROM links WHERE there < here)
        UNION SELECT there, origin FROM spread JOIN links ON here = id AND there > origin),
    grouped AS (SELECT id, min(origin) AS leader FROM spread GROUP BY id)
    SELECT n.database_id, n.version_no, n.object_id, l.object_id AS group_id,
        count(*) OVER (PARTITION BY leader) AS group_size
    FROM grouped JOIN nodes n USING (id) JOIN nodes l ON l.id = leader"""

_DISTANCES_CTE = """
    distances(id, ancestor, distance) USING KEY (id, ancestor) AS (
        SELECT id, id, 0 FROM nodes
        UNION ALL
        SELECT DISTINCT d.id, parent, d.distance + 1 FROM distances d JOIN edges ON child = d.ancestor
        ANTI JOIN recurring.distances known ON known.id = d.id AND known.ancestor = parent)"""

TABLE_PREREQUISITES = f"""
    WITH RECURSIVE {_GRAPH_CTES}, {_DISTANCES_CTE}
    SELECT n.database_id, n.version_no, n.object_id, a.object_id AS ancestor_object_id, distance
    FROM distances JOIN nodes n USING (id) JOIN nodes a ON a.id = ancestor WHERE distance > 0"""

CHANGE_IMPACT = f"""
    WITH RECURSIVE {_GRAPH_CTES}, {_DISTANCES_CTE}, {MATCHED_TABLES_CTE},
    contents AS (
        SELECT database_id, version_no, object_id,
            list((column_id, column_name, system_type_id, user_type_id, max_length, num_precision,
                num_scale, is_nullable) ORDER BY column_id) AS content
        FROM cols GROUP BY ALL),
    altered AS (
        SELECT id AS ancestor, s.object_id AS source_object_id
        FROM survivors s JOIN nodes USING (database_id, version_no, object_id)
        LEFT JOIN contents n USING (database_id, version_no, object_id)
        LEFT JOIN contents o ON o.database_id = s.database_id AND o.version_no = previous_no
            AND o.object_id = s.object_id
        WHERE n.content IS DISTINCT FROM o.content)
    SELECT database_id, version_no, object_id, distance, source_object_id
    FROM distances JOIN altered USING (ancestor) JOIN nodes USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, source_object_id) = 1"""
