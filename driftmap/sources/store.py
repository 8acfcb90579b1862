"""A keyed, directory-backed table with atomic commits.

Overwriting partitions in place cannot delete a key, exposes partial writes to readers, and requires
a directory per version. Instead, each write goes to a new subdirectory and is committed by creating an
empty marker file. Readers resolve each key from the latest commit that covers it (merge-on-read). The
cost of a write depends only on its own rows; compaction is a separate, explicit step.

Rows are clustered by the first key column and sorted by all key columns, so key lookups skip the files,
row groups and pages outside their ranges. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from driftmap.errors import InvalidInputError
from driftmap.files import CreatedFileTracker, create_file, list_directory
from driftmap.functions.names import column_named
from driftmap.operators.bloom import BloomFilter
from driftmap.operators.key_ranges import (
    build_range_predicate,
    null_safe_key,
    filter_by_keys,
)
from driftmap.operators.relational import join_lookup, union_all
from driftmap.session import run_concurrently

FILE_PATH_COL = "_file_path"

# Rows per Parquet page (the unit of data skipping), and the number of same-tier commits ``fold_recent`` merges.
PAGE_ROWS = 2000
FOLDED_TOGETHER = 8

_COMMIT_MARKER_FOLDER = "_published"

# What a commit replaces: the whole table, the keys in its rows, an explicit list of keys, or nothing.
_TABLE = "table"
_OWN_KEYS = "own"
_LISTED_KEYS = "listed"
_NOTHING = "nothing"


class _Commit(NamedTuple):
    """A published write that represents commits ``first`` through ``number``."""

    number: int
    first: int
    covers: str
    folder: str
    marker: str

    @property
    def tier(self) -> int:
        return int(math.log(self.number - self.first + 1, FOLDED_TOGETHER))


class KeyedParquetStore:
    """A Parquet table keyed by ``keys``, with any number of rows per key.

    ``schema`` is needed only to read a store that may not have been written yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._own_files = CreatedFileTracker(spark)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, _TABLE)

    def replace(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all existing rows for its keys.

        To delete keys as well, list all replaced and deleted keys in ``scope``.
        """
        self._commit(df, _OWN_KEYS if scope is None else _LISTED_KEYS, scope)

    def append(self, df: DataFrame) -> None:
        """Append rows without replacing existing ones."""
        self._commit(df, _NOTHING)

    def compact(self) -> None:
        """Compact all commits into one that supersedes them, making reads cheaper."""
        if self.write_count() > 1:
            self.overwrite(self.read())

    def fold_recent(self) -> None:
        """Run tiered compaction while at least ``FOLDED_TOGETHER`` recent commits are of a similar tier.

        When called after every write, this keeps read and write amplification logarithmic in the number
        of writes. Commits superseded by this instance's earlier compactions are vacuumed first, so
        readers have until the next compaction to finish.
        """
        if self._foldable():
            self.free_own_space()
        while commits := self._foldable():
            df = self._content(commits)
            scope = union_all([df.limit(0), *self._scopes(commits, df.schema)])
            self._commit(df, _LISTED_KEYS, scope, first=commits[0].first)

    def write_count(self) -> int:
        """Return the number of active commits a read has to open."""
        return len(self._live_writes())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._content(self._live_writes())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which holds all key columns or a prefix of them.

        Only the ranges containing those keys are scanned.
        """
        if not (commits := self._live_writes()):
            return self._no_rows()
        return filter_by_keys(
            self._content(commits, build_range_predicate(keys_df)), keys_df
        )

    def read_candidates(self, keys_df: DataFrame) -> DataFrame:
        """Approximate ``read_matching`` without shuffling rows, for callers that keep the latest row per key.

        The result may include superseded rows, and all rows of a few other keys (Bloom filter false positives).
        """
        if not (commits := self._live_writes()):
            return self._no_rows()
        df = (
            self._rows(commits)
            .drop(FILE_PATH_COL)
            .filter(build_range_predicate(keys_df))
        )
        key_hash = xxhash64(
            *[
                column_named(key).cast(df.schema[key].dataType)
                for key in keys_df.columns
            ]
        )
        return df.filter(
            BloomFilter(keys_df.select(key_hash), keys_df.count()).might_contain(
                key_hash
            )
        )

    def last_written(self) -> DataFrame:
        """Return only the rows of the latest commit."""
        return self._content(self._writes()[-1:])

    def superseded_paths(self) -> list[str]:
        """Return the marker and directory paths of commits that new readers no longer need."""
        superseded = sorted(set(self._writes()) - set(self._live_writes()))
        return [
            path for commit in superseded for path in (commit.marker, commit.folder)
        ]

    def free_own_space(self) -> list[str]:
        """Delete the superseded commits created by this instance and return the remaining superseded paths.

        DataFrames read before the superseding commit must not be used afterwards.
        """
        return [
            path for path in self.superseded_paths() if not self._own_files.remove(path)
        ]

    def publish(self, marker_path: str) -> None:
        """Create the commit marker, atomically making a finished write visible."""
        create_file(self.spark, marker_path)

    def write_files(self, df: DataFrame, path: str) -> None:
        """Write the data files of one commit. Subclasses can override this to use another format."""
        self._write_sorted(df, path)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the output of ``write_files`` from the given directories, adding ``FILE_PATH_COL``."""
        return self._read_parquet(paths, self._schema)

    def _write_sorted(self, df: DataFrame, path: str) -> None:
        key_cols = list(map(column_named, self.keys))
        # Rebalancing splits skewed keys and coalesces small ones, without the sampling of range partitioning.
        clustered_df = df.hint("rebalance", key_cols[0]).sortWithinPartitions(*key_cols)
        clustered_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            path, compression="zstd"
        )

    def _read_parquet(
        self, paths: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(*paths).withColumn(
            FILE_PATH_COL, col("_metadata.file_path")
        )

    def _content(
        self, commits: Sequence[_Commit], predicate: Column | str = "true"
    ) -> DataFrame:
        if not commits:
            return self._no_rows()
        # The first commit, usually by far the largest, has no earlier rows to replace.
        if all(commit.covers == _NOTHING for commit in commits[1:]):
            return self._rows(commits).filter(predicate).drop(FILE_PATH_COL)
        # Rows in the latest commit cannot have been superseded, so they skip the join.
        earlier_df, latest_df = (
            self._rows(subset).filter(predicate)
            for subset in (commits[:-1], commits[-1:])
        )
        join_key = null_safe_key(self.keys)
        scopes = self._scopes(commits[1:], latest_df.schema)
        commit_no = regexp_extract(
            FILE_PATH_COL, r".*/(\d{10})-[a-z]+-[0-9a-f]{32}[-/]", 1
        ).cast("bigint")
        replaced_keys_df = union_all(
            [
                scope.filter(predicate).select(join_key, FILE_PATH_COL)
                for scope in scopes
            ]
        )
        last_commit_df = replaced_keys_df.groupBy("_key").agg(
            F.max(commit_no).alias("_last_write")
        )
        versioned_df = earlier_df.select("*", join_key, commit_no.alias("_write")).drop(
            FILE_PATH_COL
        )
        active_df = (
            join_lookup(versioned_df, last_commit_df, ["_key"], "left")
            .filter(col("_last_write").isNull() | (col("_write") >= col("_last_write")))
            .drop("_key", "_write", "_last_write")
        )
        return union_all([active_df, latest_df.drop(FILE_PATH_COL)])

    def _scopes(
        self, commits: Sequence[_Commit], schema: StructType
    ) -> list[DataFrame]:
        """Return DataFrames containing the keys that the commits replace."""
        scopes = []
        if upsert_commits := [
            commit for commit in commits if commit.covers == _OWN_KEYS
        ]:
            scopes.append(self._rows(upsert_commits))
        if scope_paths := [
            f"{commit.folder}/scope"
            for commit in commits
            if commit.covers == _LISTED_KEYS
        ]:
            scopes.append(
                self._read_parquet(
                    scope_paths, StructType([schema[key] for key in self.keys])
                )
            )
        return scopes

    def _commit(
        self, df: DataFrame, mode: str, scope: DataFrame | None = None, first: int = 0
    ) -> None:
        commit_no = max((commit.number for commit in self._writes()), default=0) + 1
        mode = _TABLE if 1 in (commit_no, first) else mode
        commit = self._write_named(
            f"{commit_no:010d}-{mode}-{uuid.uuid4().hex}"
            + (f"-{first}" if first else "")
        )
        self._own_files.claim(commit.folder, commit.marker)
        actions = [lambda: self.write_files(df, f"{commit.folder}/rows")]
        if mode == _LISTED_KEYS:
            keys_df = scope.select(*map(column_named, self.keys)).distinct()
            actions.append(
                lambda: self._write_sorted(keys_df, f"{commit.folder}/scope")
            )
        run_concurrently(self.spark, *actions)
        self.publish(commit.marker)
        self._schema = self._schema or df.schema

    def _writes(self) -> list[_Commit]:
        return [
            self._write_named(name)
            for name in list_directory(
                self.spark, f"{self.path}/{_COMMIT_MARKER_FOLDER}"
            )
        ]

    def _write_named(self, name: str) -> _Commit:
        commit_no, mode, _, *compacted_from = name.split("-")
        first = 1 if mode == _TABLE else int([*compacted_from, commit_no][0])
        return _Commit(
            int(commit_no),
            first,
            mode,
            f"{self.path}/{name}",
            f"{self.path}/{_COMMIT_MARKER_FOLDER}/{name}",
        )

    def _live_writes(self) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in reversed(self._writes()):
            if not active_commits or commit.number < active_commits[-1].first:
                active_commits.append(commit)
        return active_commits[::-1]

    def _foldable(self) -> list[_Commit]:
        """Return the trailing commits at or below the latest commit's tier, if there are enough to compact."""
        commits = self._live_writes()
        start = max(
            (
                i + 1
                for i, commit in enumerate(commits)
                if commit.tier > commits[-1].tier
            ),
            default=0,
        )
        return commits[start:] if len(commits) - start >= FOLDED_TOGETHER else []

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        return self.read_files([f"{commit.folder}/rows" for commit in commits])

    def _no_rows(self) -> DataFrame:
        if not self._schema:
            raise InvalidInputError(f"Nothing has been published in {self.path}")
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(0).select(*null_cols).limit(0)
