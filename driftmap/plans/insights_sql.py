"""DuckDB reference queries that compute exact results for the similarity and sketch jobs."""

from driftmap.plans.catalog_sql import RELATIONS_CTES
from driftmap.plans.snapshots_sql import SUCCESSIVE_LOG_CTES

SIMILAR_TABLES = f"""
    WITH {RELATIONS_CTES},
    names AS (
        SELECT *, count(*) OVER (PARTITION BY database_id, version_no, object_id) AS size
        FROM (SELECT DISTINCT database_id, version_no, object_id, lower(column_name) AS name
            FROM cols JOIN tabs USING (database_id, version_no, object_id))
        QUALIFY size >= 5)
    SELECT database_id, version_no, a.object_id, b.object_id AS other_object_id,
        count(*) AS shared_columns, count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM names a JOIN names b USING (database_id, version_no, name) WHERE a.object_id < b.object_id
    GROUP BY ALL HAVING similarity >= 4 / 5"""

SIMILAR_DATABASES = f"""
    WITH {RELATIONS_CTES},
    latest AS (FROM tabs QUALIFY version_no = max(version_no) OVER (PARTITION BY database_id)),
    names AS (
        SELECT *, count(*) OVER (PARTITION BY database_id) AS size
        FROM (SELECT DISTINCT database_id, [lower(schema_name), lower(table_name), lower(column_name)] AS name
            FROM cols JOIN latest USING (database_id, version_no, object_id) WHERE in_scope))
    SELECT a.database_id, b.database_id AS other_database_id, count(*) AS shared_columns,
        count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM names a JOIN names b USING (name) WHERE a.database_id < b.database_id
    GROUP BY ALL HAVING similarity >= 7 / 10"""

EXACT_DISTINCT_DEFINITIONS = """
    WITH hashes AS (
        SELECT date_trunc('month', written_at)::DATE AS month_start,
            unnest(column_list).sha256_hash AS digest
        FROM (SELECT DISTINCT ON (write_id) * FROM snapshot_docs)),
    dated AS (
        SELECT *, min(month_start) OVER (PARTITION BY digest) AS debut FROM hashes WHERE digest <> '')
    SELECT month_start, count(*) AS record_count, count(DISTINCT digest) AS month_definitions,
        sum(count(DISTINCT digest) FILTER (debut = month_start)) OVER (ORDER BY month_start)::BIGINT
            AS total_definitions
    FROM dated GROUP BY month_start"""

EXACT_VERSION_SIMILARITY = f"""
    WITH {SUCCESSIVE_LOG_CTES},
    hashes AS (
        SELECT DISTINCT database_id, version_no, element.sha256_hash AS digest
        FROM elements WHERE digest <> ''),
    occurrences AS (
        SELECT c.database_id, c.version_no, old_version_no, digest, count(digest) AS sides
        FROM comparisons c LEFT JOIN hashes h
            ON h.database_id = c.database_id AND h.version_no IN (c.version_no, old_version_no)
        GROUP BY ALL)
    SELECT database_id, version_no, old_version_no AS previous_version_no,
        avg((sides <> 1)::INT) AS similarity
    FROM occurrences GROUP BY ALL"""
