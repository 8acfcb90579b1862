"""Generic row-level diffs, rollups and fingerprints for any two tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    assert_true,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from driftmap.functions.alignment import align_field, common_type, get_field_type
from driftmap.functions.changes import (
    ACTION_COUNTS,
    ADDED,
    CHANGED,
    DELETED,
    UNCHANGED,
    canonicalize,
    count_actions,
    classify_group_from_counts,
    differs,
    select_flagged_names,
)
from driftmap.functions.digests import group_digest, row_fingerprint, row_hashes
from driftmap.functions.names import format_bracketed_list, column_named
from driftmap.operators.bloom import BloomFilter
from driftmap.operators.pairs import latest_per_side, with_differences
from driftmap.operators.relational import join_lookup, union_all
from driftmap.scratch import save_with_metrics, stage

_SIDES = ("new", "old")


class _SideSchemas(NamedTuple):
    """Schemas of the ``new`` and ``old`` structs, with helpers to align their fields to common types."""

    new: StructType
    old: StructType

    @property
    def names(self) -> list[str]:
        new_names = {name.lower() for name in self.new.names}
        return self.new.names + [
            name for name in self.old.names if name.lower() not in new_names
        ]

    def type_of(self, name: str) -> DataType:
        return common_type(
            get_field_type(self.new, name), get_field_type(self.old, name)
        )

    def value(self, side: str, name: str) -> Column:
        return align_field(
            col(side), name, *(self if side == "new" else reversed(self))
        )

    def newest(self, name: str) -> Column:
        return when(col("new").isNotNull(), self.value("new", name)).otherwise(
            self.value("old", name)
        )


class TableComparison:
    """Compare two versions of a table in two phases to avoid sorting or shuffling unchanged rows.

    Phase one shuffles only each row's key and a 128-bit hash, which is enough to determine its action.
    Phase two rescans the tables and uses a Bloom filter to drop most unchanged rows before the join.
    Both inputs must therefore be deterministic, returning the same rows on every read.

    Columns are matched by name, and a column missing from one side is treated as null there. A column
    whose type changed is compared in a lossless common type, falling back to string; output rows keep
    their original types. Equality is null-safe, including for keys, and NaN equals NaN. Keys are always
    compared exactly. A duplicate key on either side fails the job with an error that includes the
    table's ``name``; use ``find_duplicate_keys`` to check beforehand.
    """

    def __init__(
        self,
        new_df: DataFrame,
        old_df: DataFrame,
        keys: Sequence[str],
        ignore: Collection[str] = (),
        *,
        case_sensitive: bool = True,
        name: str = "the table",
    ):
        self._tables = dict(zip(_SIDES, (new_df, old_df)))
        self._sides = _SideSchemas(new_df.schema, old_df.schema)
        self._keys = keys
        self._ignore_case = not case_sensitive
        self._name = name
        excluded_cols = {column.lower() for column in (*keys, *ignore)}
        if unknown_cols := excluded_cols - {
            column.lower() for column in self._sides.names
        }:
            raise ValueError(
                f"Neither side of {name} has the columns {sorted(unknown_cols)}"
            )
        self.compared = [
            column
            for column in self._sides.names
            if column.lower() not in excluded_cols
        ]

    def actions(self, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Return each ``key``, its ``action`` and its latest row's passthrough columns as ``carried_<n>``."""
        if not self._keys:
            raise ValueError("A keyed diff needs keys")
        is_new = col("is_new")
        new_count = count_if("is_new")
        old_count = count_if(~col("is_new"))
        digests_match = (
            bit_xor(col("digest.first")).bitwiseOR(bit_xor(col("digest.second"))) == 0
        )
        matched_action = when(digests_match, UNCHANGED).otherwise(CHANGED)
        action = (
            when(old_count == 0, ADDED)
            .when(new_count == 0, DELETED)
            .otherwise(matched_action)
        )

        def get_latest_value(name: str) -> Column:
            new_value, old_value = (
                any_value(when(side, col(name)), True) for side in (is_new, ~is_new)
            )
            return when(new_count > 0, new_value).otherwise(old_value).alias(name)

        cols_by_alias = {
            f"carried_{index}": name for index, name in enumerate(passthrough_cols)
        }
        error_message = concat(
            lit(f"A key of {self._name} occurs more than once on one side: "),
            to_json("key"),
        )
        return (
            self._digests(cols_by_alias)
            .groupBy("key")
            .agg(
                action.alias("action"),
                *map(get_latest_value, cols_by_alias),
                greatest(new_count, old_count).alias("most_rows"),
            )
            .filter(assert_true(col("most_rows") == 1, error_message).isNull())
            .drop("most_rows")
        )

    def differences(self) -> tuple[DataFrame, int, int, int, int]:
        """Return ``whole_rows`` for the differing keys, plus the key count for each of the four actions."""
        diff_keys_df, *action_counts = save_with_metrics(
            self.actions(),
            *count_actions(col("action")),
            save=lambda keys: stage(_drop_unchanged(keys)),
        )
        return self.whole_rows(diff_keys_df, sum(action_counts[:-1])), *action_counts

    def whole_rows(self, keys: DataFrame, key_count: int) -> DataFrame:
        """Return the ``action``, ``changed`` columns and full ``new`` and ``old`` rows for ``key_count`` keys."""
        bloom_filter = BloomFilter(keys.select(xxhash64("key")), key_count)
        pairs_df = keys.select("key")
        for side in _SIDES:
            pairs_df = pairs_df.join(
                self._admitted(side, self._key(side), bloom_filter), "key", "left"
            )
        change_flags = {
            name: differs(*[self._comparable(side, name) for side in _SIDES])
            for name in self.compared
        }
        return with_differences(pairs_df, change_flags).select(
            "key", "action", "changed", *_SIDES
        )

    def surplus_rows(self) -> tuple[DataFrame, int, int, int, int]:
        """Compute a multiset diff, the equivalent of ``differences`` for tables without keys.

        Equal rows are matched one-to-one, and unmatched rows count as added or deleted. Each distinct
        unmatched row is returned once, as ``new`` or ``old``, with its unmatched count in ``copies``.
        """
        count_delta = col("in_new") - col("in_old")
        matched_count = least("in_new", "in_old")
        count_exprs = (
            greatest(count_delta, lit(0)),
            greatest(-count_delta, lit(0)),
            lit(0),
            matched_count,
        )
        side_counts = count_if("is_new").alias("in_new"), count_if(
            ~col("is_new")
        ).alias("in_old")
        unmatched_df, digest_count, *action_counts = save_with_metrics(
            self._digests({}).groupBy(col("digest").alias("key")).agg(*side_counts),
            count_if(count_delta != 0),
            *[coalesce(F.sum(expr), lit(0)) for expr in count_exprs],
            save=lambda digests_df: stage(digests_df.filter(count_delta != 0)),
        )
        bloom_filter = BloomFilter(unmatched_df.select(xxhash64("key")), digest_count)

        def get_unmatched_rows(side: str, action: str, copies: Column) -> DataFrame:
            candidates_df = self._admitted(
                side, self._digest(side), bloom_filter
            ).dropDuplicates(["key"])
            joined_df = unmatched_df.filter(copies > 0).join(candidates_df, "key")
            return joined_df.select(
                lit(action).alias("action"), copies.alias("copies"), side
            )

        return (
            union_all(
                [
                    get_unmatched_rows("new", ADDED, count_delta),
                    get_unmatched_rows("old", DELETED, -count_delta),
                ]
            ),
            *action_counts,
        )

    def _rows(self, side: str) -> DataFrame:
        return self._tables[side].select(struct("*").alias(side))

    def _digests(self, cols_by_alias: dict[str, str]) -> DataFrame:
        def project_side(side: str) -> DataFrame:
            exprs = {
                alias: self._sides.value(side, name)
                for alias, name in cols_by_alias.items()
            }
            exprs |= {
                "is_new": lit(side == "new"),
                "digest": self._digest(side),
                "key": self._key(side),
            }
            return self._rows(side).select(
                *[expr.alias(name) for name, expr in exprs.items()]
            )

        return union_all([project_side(side) for side in _SIDES])

    def _admitted(self, side: str, key: Column, bloom_filter: BloomFilter) -> DataFrame:
        # Use explode so Spark does not inline the key expression into all nine references in the filter.
        keyed_df = self._rows(side).withColumn("key", explode(array(key)))
        return keyed_df.filter(bloom_filter.might_contain(xxhash64("key")))

    def _key(self, side: str) -> Column:
        return struct(
            *[self._sides.value(side, name).alias(name) for name in self._keys]
        )

    def _digest(self, side: str) -> Column:
        typed_values = [
            (self._sides.value(side, name), self._sides.type_of(name))
            for name in self.compared
        ]
        first_hash, second_hash = row_hashes(
            typed_values, ignore_case=self._ignore_case
        )
        return struct(first_hash.alias("first"), second_hash.alias("second"))

    def _comparable(self, side: str, name: str) -> Column:
        return canonicalize(
            self._sides.value(side, name),
            self._sides.type_of(name),
            ignore_case=self._ignore_case,
        )


def diff_rows(
    new_df: DataFrame,
    old_df: DataFrame,
    keys: Sequence[str],
    ignore: Collection[str] = (),
    *,
    case_sensitive: bool = True,
) -> DataFrame:
    """Return one row per ``key`` struct with its ``action``, using the ``TableComparison`` rules.

    Keys that differ also include the ``changed`` columns and the full ``new`` and ``old`` rows.
    """
    comparison = TableComparison(
        new_df, old_df, keys, ignore, case_sensitive=case_sensitive
    )
    actions_df, diff_count = save_with_metrics(
        comparison.actions(), count_if(col("action") != UNCHANGED)
    )
    unchanged_df = actions_df.filter(col("action") == UNCHANGED)
    return union_all(
        [comparison.whole_rows(_drop_unchanged(actions_df), diff_count), unchanged_df]
    )


def build_diff_report(diff_df: DataFrame, *, alphabetical: bool = False) -> DataFrame:
    """Format a diff as its key columns, ``action`` and ``changed_columns`` (in schema order by default)."""
    changed_cols = sort_array("changed") if alphabetical else col("changed")
    return diff_df.select(
        "key.*", "action", format_bracketed_list(changed_cols).alias("changed_columns")
    )


def classify_groups(
    comparison: TableComparison, group_cols: Sequence[str]
) -> DataFrame:
    """Count actions and derive a change type per group in a single scan.

    Grouping values come from the new row, or from the old row for deleted keys.
    """
    group_exprs = [
        col(f"carried_{index}").alias(name) for index, name in enumerate(group_cols)
    ]
    counts_df = (
        comparison.actions(group_cols)
        .groupBy(*group_exprs)
        .agg(*count_actions(col("action")))
    )
    return counts_df.select(
        *map(column_named, group_cols),
        classify_group_from_counts().alias("change_type"),
        *ACTION_COUNTS,
    )


def build_change_set(diff_df: DataFrame) -> DataFrame:
    """Return the ``key``, ``action`` and new ``row`` of each change to apply to the old table."""
    return _drop_unchanged(diff_df).select("key", "action", col("new").alias("row"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have multiple rows, along with the columns whose values conflict."""

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    conflict_flags = {
        name: has_conflict(column_named(name))
        for name in df.columns
        if name not in keys
    }
    canonical_cols = [
        canonicalize(column_named(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    return (
        df.groupBy(*canonical_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(*map(column_named, keys))
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            select_flagged_names(conflict_flags).alias("conflicting_columns"),
        )
        .filter(col("row_count") > 1)
        .withColumn("conflicting_columns", format_bracketed_list("conflicting_columns"))
    )


def fingerprint_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``fingerprint`` of the given columns and the row count per fingerprint, ``same_content_rows``."""
    fingerprinted_df = df.withColumn(
        "fingerprint", row_fingerprint(df.schema[name] for name in columns)
    )
    counts_df = fingerprinted_df.groupBy("fingerprint").agg(
        count("*").alias("same_content_rows")
    )
    return join_lookup(fingerprinted_df, counts_df, ["fingerprint"])


def reconcile_partitions(
    new_df: DataFrame, old_df: DataFrame, **partitions: Column
) -> DataFrame:
    """Compare two tables using one digest per side and partition. No key is required.

    Each keyword argument names a partitioning expression. Columns are matched as in ``diff_rows``.
    Only counts and sums are shuffled, never full rows.
    """
    schemas = _SideSchemas(new_df.schema, old_df.schema)
    aligned_cols = [schemas.newest(name).alias(name) for name in schemas.names]
    combined_df = _union_sides(new_df, old_df).select(
        *aligned_cols, col("new").isNotNull().alias("_is_new")
    )
    digest = group_digest(combined_df.drop("_is_new").schema)
    summaries_df = combined_df.groupBy(
        *[expr.alias(name) for name, expr in partitions.items()],
        col("_is_new").alias("is_new"),
    ).agg(struct(count("*").alias("rows"), digest.alias("digest")).alias("summary"))
    partition_cols = list(map(column_named, partitions))
    return (
        summaries_df.groupBy(*partition_cols)
        .agg(*latest_per_side(col("summary"), lit(0)))
        .select(
            *partition_cols,
            coalesce("old.rows", lit(0)).alias("old_rows"),
            coalesce("new.rows", lit(0)).alias("new_rows"),
            col("old.digest").alias("old_digest"),
            col("new.digest").alias("new_digest"),
            differs(col("new.digest"), col("old.digest")).alias("differs"),
        )
    )


def _drop_unchanged(diff_df: DataFrame) -> DataFrame:
    return diff_df.filter(col("action") != UNCHANGED)


def _union_sides(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Union both tables, nesting rows in a ``new`` or ``old`` struct to avoid clashes with internal columns."""
    return union_all(
        [
            new_df.select(struct("*").alias("new")),
            old_df.select(struct("*").alias("old")),
        ]
    )
