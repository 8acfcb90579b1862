"""Tests for row-level diffs and fingerprints of generic tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, length, lit

from driftmap.operators import row_diff
from driftmap.plans import rows, rows_sql
from driftmap.sources.loading import apply_change_set, sync_table
from driftmap.sources.output import OutputFolder
from tests.builders import make_dataframe
from tests.oracle import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at_publication

NAN = float("nan")
SCHEMA = "key INT, `a.b` STRING, new DOUBLE, seen INT"
OLD_ROWS = [
    (1, "x", NAN, 1),
    (2, "x", 0.0, 1),
    (3, "x", 1.0, 1),
    (4, None, None, 1),
    (None, "x", None, 1),
]
NEW_ROWS = [
    (1, "x", NAN, 2),
    (2, "x", -0.0, 1),
    (3, "X", None, 2),
    (5, None, None, 2),
    (None, "", None, 1),
]


@pytest.fixture
def sides(spark):
    return make_dataframe(spark, NEW_ROWS, SCHEMA), make_dataframe(
        spark, OLD_ROWS, SCHEMA
    )


def test_diff_lists_changed_columns_and_is_symmetric(sides):
    common_rows = [(1, "Unchanged", None), (2, "Unchanged", None)]
    common_rows += [(3, "Changed", "[a.b], [new]"), (None, "Changed", "[a.b]")]
    for (new_df, old_df), (added_key, deleted_key) in [
        (sides, (5, 4)),
        (sides[::-1], (4, 5)),
    ]:
        report_df = row_diff.build_diff_report(
            row_diff.diff_rows(new_df, old_df, ["key"], ignore=["seen"])
        )
        assert_same_rows(
            report_df,
            [*common_rows, (added_key, "Added", None), (deleted_key, "Deleted", None)],
        )


def test_diff_matches_columns_by_name_and_can_ignore_case_in_nested_strings(spark):
    old_df = spark.sql(
        "SELECT id, map('a', 'X', 'b', 'y') AS tags, if(id = 1, 'v', NULL) AS gone FROM range(3)"
    )
    new_df = spark.sql(
        "SELECT if(id = 2, 0, NULL) AS born, map('b', 'Y', 'a', 'x') AS tags, id FROM range(3)"
    )
    report_df = row_diff.build_diff_report(
        row_diff.diff_rows(new_df, old_df, ["id"], case_sensitive=False)
    )
    assert_same_rows(
        report_df,
        [(0, "Unchanged", None), (1, "Changed", "[gone]"), (2, "Changed", "[born]")],
    )


def test_diff_supports_key_only_tables(spark):
    report_df = row_diff.build_diff_report(
        row_diff.diff_rows(spark.range(1, 3), spark.range(2), ["id"])
    )
    assert_same_rows(
        report_df, [(0, "Deleted", None), (1, "Unchanged", None), (2, "Added", None)]
    )


def test_diff_raises_on_duplicate_key_or_unknown_key_column(sides):
    new_df, old_df = sides
    with pytest.raises(Exception, match='more than once on one side: {"key":3}'):
        row_diff.diff_rows(
            new_df, old_df.union(old_df.filter("key = 3")), ["key"]
        ).count()
    with pytest.raises(ValueError, match="nothing"):
        row_diff.diff_rows(new_df, old_df, ["nothing"])


def test_deleted_rows_are_grouped_by_old_values(spark, sides, tmp_path):
    paths = [f"{tmp_path}/new", f"{tmp_path}/old"]
    for df, path in zip(sides, paths):
        df.write.parquet(path)
    groups_df = rows.compare_tables(
        spark, *paths, ["key"], ignore=["seen"], group_by=["seen"]
    )
    assert_same_rows(
        groups_df, [(1, "Changed", 0, 1, 1, 1), (2, "Changed", 1, 0, 1, 1)]
    )
    partitions_df = rows.reconcile_tables(spark, *paths, "key = 2").select(
        "partition", "differs"
    )
    assert_same_rows(partitions_df, [(True, False), (False, True), (None, True)])


def test_interrupted_merge_leaves_table_unchanged_and_retry_is_idempotent(
    spark, sides, tmp_path
):
    new_df, old_df = sides
    output = OutputFolder(spark, str(tmp_path))
    table_store = output.store("table", ["key"])
    changes_store = output.store("changes", ["key"])
    table_store.overwrite(old_df)
    with stopped_at_publication(2):
        sync_table(table_store, changes_store, new_df, ignore=["seen"])
    assert_same_rows(table_store.read(), OLD_ROWS)
    for _ in range(2):
        apply_change_set(table_store, changes_store.read())
        assert_same_rows(table_store.read(), [*OLD_ROWS[:2], *NEW_ROWS[2:]])


def test_find_duplicate_keys_lists_only_conflicting_columns(sides):
    new_df, old_df = sides
    assert_same_rows(
        row_diff.find_duplicate_keys(new_df.union(old_df), ["key"]),
        [
            (1, 2, 2, "[seen]"),
            (2, 2, 1, None),
            (3, 2, 2, "[a.b], [new], [seen]"),
            (None, 2, 2, "[a.b]"),
        ],
    )


def test_fingerprints_preserve_column_boundaries_and_distinguish_nulls_from_strings(
    spark,
):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
    ]
    pairs += [('a","1":"b', None), ("a", "b"), ("A", "b"), (None, None)]
    fingerprinted_df = row_diff.fingerprint_rows(
        make_dataframe(spark, pairs * 2, "x STRING, y STRING"), ["x", "y"]
    )
    assert_same_rows(
        fingerprinted_df.select(length("fingerprint"), "same_content_rows"),
        [(64, 2)] * 20,
    )


def test_digests_are_sensitive_to_duplicate_rows_and_null_positions(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 1, 1, microsecond=1)
    cases = {
        "reordered": ([(1, 2, []), (3, 4, [earlier])], [(3, 4, [earlier]), (1, 2, [])]),
        "other_row_doubled": ([(1, 1, None)] * 2, [(2, 2, None)] * 2),
        "null_moved": ([(1, None, None)], [(None, 1, None)]),
        "values_traded": ([(1, 2, None), (3, 4, None)], [(1, 4, None), (3, 2, None)]),
        "empty_or_null": ([(1, 1, [])], [(1, 1, None)]),
        "a_microsecond": ([(1, 1, [earlier])], [(1, 1, [later])]),
        "one_side": ([(1, 1, None)], []),
    }
    schema = "name STRING, a INT, b INT, times ARRAY<TIMESTAMP_NTZ>"
    new_df, old_df = (
        make_dataframe(
            spark,
            [(name, *row) for name, case in cases.items() for row in case[side]],
            schema,
        )
        for side in (0, 1)
    )
    result_df = row_diff.reconcile_partitions(new_df, old_df, case=col("name")).select(
        "case", "differs"
    )
    assert_same_rows(result_df, [(name, name != "reordered") for name in cases])


def test_key_check_matches_sql_on_sample_line_items(spark, sample_dir):
    assert_matches_sql(
        rows.diff_key_check(spark, sample_dir), rows_sql.DIFF_KEY_CHECK, sample_dir
    )


def test_fingerprints_match_if_and_only_if_content_matches(spark, fleet_dir):
    counts_df = rows.row_fingerprint(spark, fleet_dir).drop("fingerprint")
    assert_matches_sql(counts_df, rows_sql.SAME_CONTENT_COUNTS, fleet_dir)


# Each case is (old value, new value of a different type, whether it counts as a change).
TYPE_CHANGE_CASES = [
    ("7", "'007'", True),
    ("7", "'A7'", True),
    ("7", "'7'", False),
    ("7", "7L", False),
    ("7L", "7.0D", False),
    ("9007199254740992D", "9007199254740993L", True),
    ("4611686018427387904D", "4611686018427388000L", True),
    ("1.50BD", "1.5D", False),
    ("1.5BD", "1.500BD", False),
    ("CAST(1 AS DECIMAL(38, 0))", "CAST(1.0000000001 AS DECIMAL(38, 10))", True),
    ("DATE'2024-01-01'", "TIMESTAMP_NTZ'2024-01-01 00:00:00'", False),
    ("true", "1", True),
    (
        "array(named_struct('a', 7))",
        "array(named_struct('b', INT(NULL), 'a', 7L))",
        False,
    ),
    ("array(named_struct('a', 7))", "array(named_struct('a', '007'))", True),
    ("map(1, 7)", "map(1L, '7')", False),
    ("array(1)", "'x'", True),
]


def test_columns_with_changed_types_are_compared_losslessly(spark):
    old_df, new_df = (
        spark.sql(
            f"SELECT {key} AS id, "
            + ", ".join(
                f"{case[side]} AS c{i}" for i, case in enumerate(TYPE_CHANGE_CASES)
            )
        )
        for side, key in enumerate(["1", "'1'"])
    )
    diff_df = row_diff.diff_rows(new_df, old_df, ["id"])
    assert diff_df.first().changed == [
        f"c{i}" for i, case in enumerate(TYPE_CHANGE_CASES) if case[2]
    ]
    assert (diff_df.first().old.c0, diff_df.first().new.c0) == (7, "007")
    comparison = row_diff.TableComparison(new_df, old_df, ["id"])
    assert row_diff.classify_groups(comparison, ["c1"]).first()[:2] == ("A7", "Changed")
    for i in (0, 1, 3, 5):
        result_df = row_diff.reconcile_partitions(
            new_df.select(f"c{i}"), old_df.select(f"c{i}"), whole=lit("table")
        )
        assert result_df.first().differs == TYPE_CHANGE_CASES[i][2]


def test_find_duplicate_keys_compares_maps_by_entries(spark):
    maps_df = spark.sql(
        "VALUES (1, map('a', 1, 'b', 2)), (1, map('b', 2, 'a', 1)), (2, map()), (2, map('a', 1))"
    )
    assert_same_rows(
        row_diff.find_duplicate_keys(maps_df, ["col1"]),
        [(1, 2, 1, None), (2, 2, 2, "[col2]")],
    )
