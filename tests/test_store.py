"""Tests for keyed stores: replace semantics and atomicity of failed writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, format_string, lit, raise_error

from driftmap.errors import InvalidInputError
from driftmap.plans import upkeep
from driftmap.schemas import SNAPSHOT_DOCS_SCHEMA, VERSION_FIELDS
from driftmap.scratch import disposable_scratch, stage
from driftmap.sources.ingestion import snapshot_store, write_snapshots
from driftmap.sources.output import OutputFolder
from driftmap.sources.store import KeyedParquetStore
from tests import builders as build
from tests.oracle import assert_same_rows
from tests.scans import scanned_rows
from tests.stops import stopped_at_publication

SCHEMA = "k INT, v STRING"


@pytest.fixture
def store(spark, tmp_path):
    return KeyedParquetStore(spark, f"{tmp_path}/store", ["k"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: build.make_dataframe(spark, values, SCHEMA)


def test_replace_overwrites_all_rows_for_matching_keys_only(spark, store, rows):
    store.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    original_df = store.read()
    store.replace(rows((1, "f"), (None, "g")))
    store.replace(rows((4, "h")), scope=rows((2, None), (4, None)))
    expected = [(1, "f"), (3, "d"), (4, "h"), (None, "g")]
    assert_same_rows(store.read(), expected)
    assert_same_rows(KeyedParquetStore(spark, store.path, ["k"]).read(), expected)
    assert original_df.count() == 5


def test_failed_write_leaves_store_unchanged_and_can_be_retried(store, rows):
    store.replace(rows((1, "a")))
    failing_df = (
        rows((1, "b"))
        .repartition(1)
        .withColumn("v", raise_error(lit("lost")).cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(failing_df, scope=rows((1, None)))
    assert_same_rows(store.read(), [(1, "a")])
    store.replace(rows((1, "b")))
    assert_same_rows(store.read(), [(1, "b")])


def test_only_compaction_merges_writes_and_cleanup_deletes_only_own_writes(
    spark, store, rows
):
    KeyedParquetStore(spark, store.path, ["k"]).replace(rows((0, "of an earlier run")))
    for i in range(3):
        store.replace(rows((0, str(i)), (i + 1, "own")))
    assert store.superseded_paths() == [] and store.last_written().count() == 2

    store.compact()
    superseded = store.superseded_paths()
    assert store.free_own_space() == superseded[:2]
    assert [Path(path).exists() for path in superseded] == [True] * 2 + [False] * 6
    assert_same_rows(store.read(), [(0, "2"), *[(key, "own") for key in range(1, 4)]])


@pytest.mark.parametrize("keys", [[], [1, 1, 3, None, -9], range(0, 3000, 2)], ids=len)
def test_read_matching_handles_any_number_of_keys(store, rows, keys):
    store.replace(rows(*[(key, "a") for key in [None, *range(2000)]]))
    store.replace(rows((2, "b")), scope=rows((2, None), (3, None)))
    expected = [row for row in store.read().collect() if row.k in keys]
    assert_same_rows(
        store.read_matching(rows(*[(key, None) for key in keys]).select("k")), expected
    )


def test_single_key_lookup_skips_most_data(spark, store, rows):
    store.replace(
        spark.range(500_000).selectExpr("INT(id % 500) AS k", "STRING(id) AS v")
    )
    matched_df = store.read_matching(rows((7, None)).select("k"))
    assert matched_df.count() == 1000 <= scanned_rows(matched_df) < 50_000


def test_multi_key_lookup_in_few_databases_skips_most_data(spark, tmp_path):
    database_col = expr("IF(id < 200000, 77, id DIV 2000) AS database_id")
    tables_df = spark.range(600_000).select(
        database_col, format_string("t'%07d", "id").alias("name")
    )
    store = KeyedParquetStore(spark, str(tmp_path), tables_df.columns)
    store.replace(tables_df)
    large_database_filter = col("name").between("t'0100000", "t'0119999")
    for predicate, expected_count, scan_limit in [
        (large_database_filter, 20_000, 30_000),
        (large_database_filter | (col("database_id") == 299), 22_000, 36_000),
        (col("name").isin("t'0000005", "t'0199995"), 2, 10_000),
    ]:
        matched_df = store.read_matching(tables_df.filter(predicate))
        assert (
            matched_df.count()
            == expected_count
            <= scanned_rows(matched_df)
            < scan_limit
        )


def test_incremental_compaction_bounds_read_amplification_and_preserves_data(
    store, rows, monkeypatch
):
    monkeypatch.setattr("driftmap.sources.store.FOLDED_TOGETHER", 3)
    expected, write_counts = {}, []
    for i in range(16):
        upserted_key, deleted_key = i % 7, (i * 3 + 1) % 7
        scope_df = rows((upserted_key, None), (deleted_key, None)) if i % 2 else None
        store.replace(rows((upserted_key, str(i))), scope_df)
        expected.pop(deleted_key if i % 2 else None, None)
        expected[upserted_key] = str(i)
        store.fold_recent()
        write_counts.append(store.write_count())
    assert max(write_counts) <= 4 and len(store.superseded_paths()) <= 2 * 3
    assert_same_rows(store.read(), expected.items())
    assert_same_rows(
        store.read_matching(rows((1, None)).select("k")), [(1, expected[1])]
    )


def test_read_amplification_stays_bounded_after_hundreds_of_batches(
    store, rows, monkeypatch
):
    empty_df = rows()
    for method in ("_write_sorted", "_content"):
        monkeypatch.setattr(store, method, lambda *args: empty_df)
    monkeypatch.setattr(store, "_scopes", lambda *args: [])
    for _ in range(200):
        store.replace(empty_df)
        store.fold_recent()
        assert store.write_count() <= 16


def test_retention_keeps_latest_documents_of_recent_versions(spark, tmp_path):
    def make_document(write_id, version_no, table_name, database=1):
        return build.document(
            build.version(version_no, database),
            write_id,
            table_name,
            [build.record(table_name, "c")] * write_id,
        )

    store = snapshot_store(OutputFolder(spark, str(tmp_path)))
    store.append(
        build.make_dataframe(
            spark,
            [
                make_document(1, 1, "t"),
                make_document(2, 9, "t"),
                make_document(3, 4, "t"),
            ],
            SNAPSHOT_DOCS_SCHEMA,
        )
    )
    store.append(
        build.make_dataframe(
            spark,
            [make_document(4, 9, "T"), make_document(5, 1, "t", database=2)],
            SNAPSHOT_DOCS_SCHEMA,
        )
    )
    with stopped_at_publication(1):
        upkeep.snapshot_store_retention(spark, str(tmp_path))
    assert store.read().count() == 5

    assert_same_rows(
        upkeep.snapshot_store_retention(spark, str(tmp_path)),
        [
            (1, 1, "expired", 1, 0, 0),
            (1, 4, "kept", 1, 1, 3),
            (1, 9, "kept", 2, 1, 4),
            (2, 1, "kept", 1, 1, 5),
        ],
    )
    assert_same_rows(store.read().select("write_id"), [(3,), (4,), (5,)])
    assert_same_rows(
        KeyedParquetStore(spark, f"{store.path}/removable", ["path"]).read(),
        zip(store.superseded_paths()),
    )

    files = store.read().inputFiles()
    rerun_df = upkeep.snapshot_store_retention(spark, str(tmp_path))
    assert store.read().inputFiles() == files
    assert rerun_df.filter("documents_before = documents_after").count() == 3


def test_unwritten_store_reads_as_empty_only_if_schema_is_known(spark, store):
    assert store.read().dtypes == [("k", "int"), ("v", "string")]
    assert store.read().isEmpty()
    with pytest.raises(InvalidInputError):
        KeyedParquetStore(spark, store.path, ["k"]).read()


def test_overwriting_snapshot_with_no_documents_deletes_it(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    versions = [
        build.version(1),
        build.version(2),
        build.version(2),
        build.version(2, database=2),
    ]
    documents = [
        build.document(version, write_id, "t", [])
        for write_id, version in enumerate(versions)
    ]
    stored_df = write_snapshots(
        output, build.make_dataframe(spark, documents, SNAPSHOT_DOCS_SCHEMA)
    )
    assert_same_rows(stored_df.select("write_id"), [(0,), (2,), (3,)])
    write_snapshots(
        output,
        stored_df.limit(0),
        versions=build.make_dataframe(spark, [(1, 2)], VERSION_FIELDS),
    )
    assert_same_rows(snapshot_store(output).read().select("write_id"), [(0,), (3,)])


def test_disposable_scratch_removes_only_its_own_tables(spark):
    def get_local_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_path = get_local_path(stage(spark.range(3)))
    with disposable_scratch(spark):
        inner_path = get_local_path(stage(spark.range(3)))
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()
