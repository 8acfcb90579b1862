"""DuckDB reference queries for the lake jobs, run against views named after the tables."""

from driftmap.schemas import RETAIL_TABLES

_KEY_DATA_TYPES = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'VARCHAR')"

_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
        FROM (DESCRIBE {table}) WHERE column_type IN {_KEY_DATA_TYPES}"""
    for table in RETAIL_TABLES
)
_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""
    for table in RETAIL_TABLES
)

LAKE_KEY_DISCOVERY = f"""
    WITH cells AS MATERIALIZED (
        SELECT *, count(is_cell) AS n FROM ({_COLUMNS})
        LEFT JOIN (SELECT *, true AS is_cell FROM ({_CELLS})) USING (table_name, column_name) GROUP BY ALL),
    profiles AS MATERIALIZED (
        SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
            coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
            distinct_count = row_count AND row_count > 0 AS is_key
        FROM cells GROUP BY table_name, column_name),
    common AS (
        SELECT c.table_name, c.column_name, k.table_name AS referenced_table_name,
            k.column_name AS referenced_column_name, k.row_count AS key_rows, count(*) AS shared_values,
            sum(c.n)::BIGINT AS shared_rows
        FROM cells c JOIN (FROM cells JOIN profiles USING (table_name, column_name)) k USING (is_text, value)
        WHERE k.is_key AND (c.table_name, c.column_name) <> (k.table_name, k.column_name) GROUP BY ALL),
    candidates AS (
        SELECT table_name, column_name, referenced_table_name, referenced_column_name, shared_values,
            row_count - null_count - shared_rows AS orphan_rows,
            row_number() OVER (PARTITION BY table_name, column_name ORDER BY shared_values DESC, key_rows,
                referenced_table_name, referenced_column_name)::INT AS candidate_rank,
            candidate_rank = 1 AND 100 * shared_values >= 80 * key_rows AS is_proposed
        FROM common JOIN profiles USING (table_name, column_name)
        WHERE 100 * shared_values >= 95 * distinct_count)
    SELECT * REPLACE (coalesce(is_proposed, false) AS is_proposed)
    FROM profiles LEFT JOIN candidates USING (table_name, column_name)"""
