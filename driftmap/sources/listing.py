"""List files in tasks when they have direct file system access, falling back to Spark's own listing.

Neither approach makes a Python-to-JVM call per file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from driftmap.errors import InvalidInputError
from driftmap.files import (
    exists,
    literally,
    walk_paths,
    qualify_path,
    resolve_path,
    list_input_files,
)
from driftmap.functions.paths import lacks_version, uri_to_qualified_path
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import save_with_metrics, stage
from driftmap.session import task_count
from driftmap.sources import file_tasks


class FileSet(NamedTuple):
    """A listing with one ``path`` row per file, and a ``scan`` function that reads them with a Spark source.

    Spark data sources can read from any configured file system. Empty files produce no rows when scanned
    but still appear in the listing.
    """

    files: DataFrame
    scan: Callable[[str], DataFrame]


@dataclass(frozen=True)
class DirectScan:
    """A ``scan`` of files that tasks can also open directly. ``listed`` holds their path, address and size."""

    listed: DataFrame
    by_spark: Callable[[str], DataFrame]

    def __call__(self, source: str) -> DataFrame:
        return self.by_spark(source)


def find_files(
    spark: SparkSession,
    roots: Sequence[str],
    path_filter: Column | None = None,
    source: str = "text",
) -> FileSet:
    """Recursively find the non-hidden files under ``roots`` whose ``path`` matches ``path_filter``.

    When Spark has to list the files, a scan with the same ``source`` reuses that listing. Raises
    ``InvalidInputError`` if a root does not exist.
    """
    roots = [resolve_existing_path(spark, root) for root in dict.fromkeys(roots)]
    path_filter = (
        ~_has_hidden_name()
        if path_filter is None
        else path_filter & ~_has_hidden_name()
    )
    scan_all = cache(partial(scan_paths, spark, roots))

    def scan(source_format: str) -> DataFrame:
        # Spark pushes metadata filters down to the file listing, so excluded files are never opened.
        return scan_all(source_format).filter(path_filter)

    if direct_uris := resolve_direct_uris(spark, roots):
        is_complete = ~col("path").endswith("._COPYING_")
        listing = list_directly(spark, direct_uris, len(VERSION_KEY_COLS)).filter(
            path_filter & is_complete
        )
        listing = stage(
            listing.select("path", "address", "size").dropDuplicates(["path"])
        )
        return FileSet(listing.select("path"), DirectScan(listing, scan))
    listing = lists_to_dataframe(spark, address=list_input_files(scan_all(source)))
    return FileSet(
        listing.select(uri_to_qualified_path(col("address")).alias("path")).filter(
            path_filter
        ),
        scan,
    )


def scan_paths(spark: SparkSession, paths: Sequence[str], source: str) -> DataFrame:
    """Read ``paths`` recursively with a Spark data source, adding each row's source file ``path``."""
    df = spark.read.load(
        list(map(literally, paths)), source, recursiveFileLookup=True, lineSep="\n"
    )
    return df.withColumn("path", uri_to_qualified_path(col("_metadata.file_path")))


def materialize_listing(
    files: DataFrame, description: str, *, in_versions: bool = False
) -> DataFrame:
    """Materialize a listing for reuse. Fail if it is empty or, with ``in_versions``, has unversioned paths."""
    first_unversioned = F.min(when(lacks_version(col("path")), col("path")))
    files, file_count, unversioned_path = save_with_metrics(
        files, count("*"), first_unversioned
    )
    if not file_count:
        raise InvalidInputError(f"Found no {description}")
    if in_versions and unversioned_path:
        raise InvalidInputError(
            f"No database_id=/version_no= folders in {unversioned_path}"
        )
    return files


def read_hidden_files(
    spark: SparkSession, roots: Sequence[str], path_filter: Column
) -> DataFrame:
    """Return the ``path`` and ``content`` of files that ``find_files`` skips only for having a hidden file name.

    Spark readers ignore these files, so tasks read them directly. Raises ``InvalidInputError`` if they cannot.
    """
    path_filter &= _has_hidden_name()
    direct_uris = {
        root: resolve_direct_uri(spark, root)
        for root in (resolve_existing_path(spark, root) for root in roots)
    }
    for root in [root for root, uri in direct_uris.items() if not uri]:
        for (path,) in (
            lists_to_dataframe(spark, path=list(walk_paths(spark, root)))
            .filter(path_filter)
            .take(1)
        ):
            raise InvalidInputError(
                f"Spark skips {path} for its name, and tasks cannot open it themselves"
            )
        del direct_uris[root]
    return read_directly(spark, direct_uris, path_filter)


def read_directly(
    spark: SparkSession, direct_uris: Mapping[str, str], path_filter: Column
) -> DataFrame:
    """Return the ``path`` and ``content`` of matching files from ``list_directly``, including hidden files.

    A Spark scan keeps every file status on the driver, which does not scale to a million files.
    """
    files = (
        list_directly(spark, direct_uris, len(VERSION_KEY_COLS))
        .filter(path_filter)
        .select("path", "address")
    )
    repartitioned_df = files.repartition(task_count(spark), "path").dropDuplicates(
        ["path"]
    )
    return repartitioned_df.mapInArrow(
        file_tasks.read_whole, "path STRING, content BINARY"
    )


def resolve_direct_uris(
    spark: SparkSession, roots: Sequence[str]
) -> dict[str, str] | None:
    """Map each qualified root to its ``resolve_direct_uri`` result, or return None if any has no direct URI."""
    direct_uris = {
        root: resolve_direct_uri(spark, root)
        for root in (resolve_existing_path(spark, root) for root in roots)
    }
    return direct_uris if all(direct_uris.values()) else None


def resolve_direct_uri(spark: SparkSession, path: str) -> str | None:
    """Resolve an existing path through any mounts to a URI that tasks can open, or None if only Spark can."""
    uri = resolve_path(spark, path)
    return uri if file_tasks.can_open(uri) else None


def list_directly(
    spark: SparkSession, direct_uris: Mapping[str, str], fanout_depth: int = 1
) -> DataFrame:
    """Recursively list the ``path``, ``address``, ``size`` and ``modified`` time of each file at these paths.

    The listing fans out to one task per path and then one per subfolder, down to ``fanout_depth`` levels,
    so no single process holds the full listing.
    """
    roots_df = lists_to_dataframe(
        spark, path=list(direct_uris), address=list(direct_uris.values())
    )
    null_bigint = lit(None).cast("bigint")
    entries = roots_df.withColumns(
        {"may_be_folder": lit(True), "modified": null_bigint, "size": null_bigint}
    )
    for recursive in [False] * fanout_depth + [True]:
        repartitioned_df = entries.repartition(task_count(spark), "path")
        entries = repartitioned_df.mapInArrow(
            partial(file_tasks.open_folders, recursive), entries.schema
        )
    return entries.drop("may_be_folder")


def resolve_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, raising ``InvalidInputError`` if it does not exist."""
    path = qualify_path(spark, path)
    if not exists(spark, path):
        raise InvalidInputError(f"{path} does not exist")
    return path


def lists_to_dataframe(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one string column per list of names or paths."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _has_hidden_name() -> Column:
    return col("path").rlike(r"/(?:\.[^/]*|_[^/=]*)\z")
