"""DuckDB reference queries for the row-level jobs with their default arguments."""

_NON_KEY_COLS = [
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_returnflag",
    "l_linestatus",
    "l_shipdate",
]
_CONFLICT_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '[{name}]', NULL)" for name in _NON_KEY_COLS
)

DIFF_KEY_CHECK = f"""
    SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT item) AS distinct_rows,
        nullif(concat_ws(', ', {_CONFLICT_EXPRS}), '') AS conflicting_columns
    FROM lineitem item GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1"""

# Expected output of ``row_fingerprint``, excluding the fingerprint column.
SAME_CONTENT_COUNTS = """
    SELECT database_id, version_no, major_id, minor_id, property_name,
        count(*) OVER (PARTITION BY property_name, property_value) AS same_content_rows
    FROM (SELECT DISTINCT * FROM sys_extended_properties)"""
