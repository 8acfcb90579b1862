"""Discover the tables in a Parquet lake, along with their files, footer metadata and partitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    least,
    length,
    regexp_replace,
    substr,
    substring,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from driftmap.errors import InvalidInputError
from driftmap.files import literally, list_directory
from driftmap.functions.paths import (
    partition_layout_pattern,
    parent_directory,
    relativize_path,
)
from driftmap.operators.partitions import (
    build_column_catalog,
    describe_folders,
    with_folder_columns,
)
from driftmap.operators.relational import join_lookup, latest_per_key
from driftmap.scratch import save_with_metrics, stage
from driftmap.session import task_count
from driftmap.sources import file_tasks
from driftmap.sources.layouts import read_with_merged_schema
from driftmap.sources.listing import (
    resolve_direct_uri,
    resolve_existing_path,
    list_directly,
)


class Lake:
    """A lake with one table per Parquet file or folder directly under ``root``, optionally limited to ``tables``.

    As in Spark, any non-hidden file is a data file, regardless of extension. Raises ``InvalidInputError`` if a
    requested table has no data files or two table names collide, such as ``t/`` and ``T.parquet``.

    Spark's Parquet reader would run one job per table, expose a single schema for all files and mark every
    column nullable, so tasks list the files and read their footers directly. File systems that only Spark can
    access fall back to the ``binaryFile`` source for both, which must read an entire file to get its footer.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[str] = ()):
        self.spark = spark
        self.root = resolve_existing_path(spark, root).rstrip("/")
        self._address = resolve_direct_uri(spark, self.root)
        entries = [
            name
            for name in list_directory(spark, self.root)
            if not file_tasks.is_hidden(name)
        ]
        entries = [
            name for name in entries if not tables or _table_name(name) in tables
        ]
        layout_pattern = concat_ws(
            "/", "entry", partition_layout_pattern(col("folder"))
        )
        self._files, listed_entries, layout_patterns = save_with_metrics(
            self._placed(self._list(entries)),
            collect_set("entry"),
            collect_set(layout_pattern),
        )
        self._uneven = _find_inconsistent_layouts(layout_patterns)

        # A table's latest file is almost always Parquet, in which case no other file needs to be opened.
        self._newest, parquet_entries = self._read_footers(
            latest_per_key(self._files, ["entry"], ["modified", "path"])
        )
        if len(parquet_entries) < len(listed_entries):
            fallback_footers, fallback_entries = self._read_footers(
                join_lookup(self._files, self._newest, ["entry"], "left_anti")
            )
            self._newest = self._newest.union(fallback_footers)
            parquet_entries = parquet_entries + fallback_entries
        self.paths = self._paths_by_table(sorted(parquet_entries))
        if missing_tables := set(tables) - set(self.paths):
            raise InvalidInputError(
                f"The lake {root} has no Parquet file for {', '.join(sorted(missing_tables))}"
            )

    def read(self, table: str) -> DataFrame:
        """Read a table with the merged schema of all its files, including partition columns.

        Tables with conflicting column types or inconsistent partition layouts are read with one scan per layout.
        """
        path = self.paths[table]
        entry = path.rpartition("/")[2]
        if entry not in self._uneven:
            try:
                return self.spark.read.parquet(literally(path), mergeSchema=True)
            except Py4JJavaError as error:
                if "[CANNOT_MERGE_" not in str(error):
                    raise
        files = self._files.where(col("entry") == entry)
        return read_with_merged_schema(
            path,
            with_folder_columns(self._read_footers(files)[0], describe_folders(files)),
        )

    def catalog(self) -> DataFrame:
        """Return the top-level columns of each table's latest file, followed by its partition columns."""
        return build_column_catalog(with_folder_columns(self._newest, self._folders))

    def footers(self) -> DataFrame:
        """Return each file's partition, row count and columns, including partition columns."""
        return stage(
            with_folder_columns(self._read_footers(self._files)[0], self._folders)
        )

    @cached_property
    def _folders(self) -> DataFrame:
        return stage(describe_folders(self._files))

    def _list(self, entries: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/{name}" for name in entries]
        if self._address:
            return list_directly(
                self.spark,
                dict(zip(paths, [f"{self._address}/{name}" for name in entries])),
            )
        return self._scan(paths).select("path", "modified")

    def _read_footers(self, files: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the footers of the Parquet files in ``files`` and the top-level entries that contain them."""
        if self._address:
            files = files.select("path", "modified", "address").repartition(
                task_count(self.spark), "path"
            )
        else:
            binary_df = self._scan(files.select("path").toArrow()["path"].to_pylist())
            files = binary_df.select(
                "path", "modified", _footer_bytes(col("content")).alias("tail")
            )
        footers = files.mapInArrow(
            file_tasks.read_footers, from_arrow_schema(file_tasks.FOOTER_SCHEMA)
        )
        return save_with_metrics(self._placed(footers), collect_set("entry"))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        files = self.spark.read.load(
            list(map(literally, paths)), "binaryFile", recursiveFileLookup=True
        )
        return files.withColumn("modified", unix_micros("modificationTime"))

    def _placed(self, files: DataFrame) -> DataFrame:
        relative_path = relativize_path(self.root, col("path"))
        entry = substring_index(relative_path, "/", 1)
        folder = substr(parent_directory(relative_path), length(entry) + 2)
        table_name = regexp_replace(entry, r"\.parquet\z", "")
        return files.withColumns(
            {"entry": entry, "table_name": table_name, "folder": folder}
        )

    def _paths_by_table(self, entries: Sequence[str]) -> dict[str, str]:
        entry_by_table: dict[str, str] = {}
        for entry in entries:
            if (
                existing_entry := entry_by_table.setdefault(
                    _table_name(entry).lower(), entry
                )
            ) != entry:
                raise InvalidInputError(
                    f"{existing_entry} and {entry} in {self.root} are two tables of one name"
                )
        return {_table_name(entry): f"{self.root}/{entry}" for entry in entries}


def scan_lake(spark: SparkSession, root: str, tables: Sequence[str] = ()) -> DataFrame:
    """Return the ``Lake.catalog`` of columns that Spark reads for ``tables`` (all tables by default)."""
    return Lake(spark, root, tables).catalog().drop("is_partition_column")


def _table_name(entry: str) -> str:
    return entry.removesuffix(".parquet")


def _find_inconsistent_layouts(layout_patterns: Sequence[str]) -> set[str]:
    """Find entries with multiple layouts or a non-partition subfolder, given distinct ``entry/layout`` patterns."""
    seen, inconsistent = set(), set()
    for entry, *levels in (pattern.split("/") for pattern in layout_patterns):
        if entry in seen or "*" in levels:
            inconsistent.add(entry)
        seen.add(entry)
    return inconsistent


def _footer_bytes(content: Column) -> Column:
    """Extract the 4-byte header and, for Parquet, the footer, its little-endian length and trailing magic bytes."""
    footer_length = conv(
        F.hex(concat(*[substring(content, -offset, 1) for offset in (5, 6, 7, 8)])),
        16,
        10,
    )
    header = substring(content, 1, len(file_tasks.PARQUET_MAGIC))
    tail = substr(
        content,
        -least(footer_length.try_cast("bigint") + 8, length(content)).cast("int"),
    )
    return when(header == file_tasks.PARQUET_MAGIC, concat(header, tail)).otherwise(
        header
    )
