"""Job entry points: each takes a SparkSession and paths, and returns its result as a DataFrame.

Jobs that write output take an ``output_dir``. If it is omitted, they write to a new scratch directory,
which is useful for ad hoc inspection. Each module has a companion ``*_sql`` module with equivalent
DuckDB reference queries, which are not designed to scale; the tests compare the two.
"""
