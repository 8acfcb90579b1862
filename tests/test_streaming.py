"""Tests that each streaming job, interrupted mid-batch and restarted, matches a batch computation over all rows."""

import functools
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftmap.operators.dumps import (
    explode_lines,
    get_latest_documents,
    extract_documents,
    mark_lines,
    parse_lines,
)
from driftmap.plans import logs_sql, snapshots_sql
from driftmap.schemas import DUMP_LINES_SCHEMA
from driftmap.sources.store import KeyedParquetStore
from driftmap.streaming.dumps import DumpIngest, DumpPairing
from driftmap.streaming.logs import DailyChangeCounts
from driftmap.streaming.snapshots import ChangeFeed, CurrentTables
from tests import builders as build
from tests.awkward import generate_edge_case_tables
from tests.oracle import assert_matches_sql, assert_same_rows
from tests.scans import collect_job_exchanges, scanned_rows
from tests.stops import stopped_at_publication

EDGE_CASE_TABLES = generate_edge_case_tables(seed=4)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows as one input file and runs a new job instance on pending files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job_class, rows):
        if rows:
            file_name = f"{len(list(input_dir.iterdir()))}.parquet"
            pq.write_table(
                build.make_arrow_table(rows, job_class.input_schema),
                input_dir / file_name,
            )
        job = job_class(spark, f"{tmp_path}/out")
        job.catch_up(str(input_dir), files_per_batch=1)
        return job

    return write_and_process


@pytest.fixture
def run_with_a_stop(deliver):
    """Return a function that runs three overlapping batches and interrupts the second at a given write."""

    def run(job_class, rows, fail_at_write=1):
        deliver(job_class, rows[0::3])
        with stopped_at_publication(fail_at_write):
            deliver(job_class, rows[1::3])
        return deliver(job_class, rows[2::3] + rows[:20])

    return run


def test_dump_ingest_keeps_latest_complete_document(spark, run_with_a_stop):
    job = run_with_a_stop(DumpIngest, EDGE_CASE_TABLES["dump_lines"], fail_at_write=2)
    parsed_df = parse_lines(
        mark_lines(
            build.make_dataframe(
                spark, EDGE_CASE_TABLES["dump_lines"], DUMP_LINES_SCHEMA
            )
        ).filter("is_start")
    )
    documents_df = job.documents.read()
    bad_lines_df = job.bad_lines.read()
    latest_df = get_latest_documents(extract_documents(explode_lines(parsed_df)))
    assert_same_rows(documents_df, latest_df.select(*documents_df.columns))
    assert_same_rows(
        bad_lines_df,
        parsed_df.filter("is_bad").select(*bad_lines_df.columns).distinct(),
    )
    assert job.result().count() == documents_df.count() and not bad_lines_df.isEmpty()


def test_dump_pairing_counts_each_line_once(run_with_a_stop):
    arrival_times = defaultdict(lambda: {"schema": {}, "hierarchy": {}})
    for row in EDGE_CASE_TABLES["dump_lines"]:
        if row["dump_kind"] != "notes":
            times_by_kind = arrival_times[row["database_id"], row["version_no"]]
            times_by_kind[row["dump_kind"]][row["line_no"]] = row["received_at"]

    def summarize_pairing(schema, hierarchy):
        latest_times = [
            max(lines.values(), default=None) for lines in (schema, hierarchy)
        ]
        if schema and hierarchy:
            status = (
                "paired"
                if abs(latest_times[0] - latest_times[1]) <= timedelta(hours=24)
                else "late"
            )
        else:
            status = "schema_only" if schema else "hierarchy_only"
        return status, *latest_times, len(schema), len(hierarchy)

    expected = [
        (*version, *summarize_pairing(**times_by_kind))
        for version, times_by_kind in arrival_times.items()
    ]
    assert_same_rows(
        run_with_a_stop(DumpPairing, EDGE_CASE_TABLES["dump_lines"]).result(), expected
    )


def test_current_tables_are_not_overwritten_by_late_arriving_older_versions(
    run_with_a_stop,
):
    documents = sorted(
        EDGE_CASE_TABLES["snapshot_docs"],
        key=lambda row: (row["version_no"], row["write_id"]),
    )
    latest_versions = {row["database_id"]: row["version_no"] for row in documents}
    histories = defaultdict(list)
    for row in documents:
        histories[row["database_id"], row["file_name"].lower()].append(row)
    expected = [
        (
            rows[-1]["write_id"],
            rows[0]["version_no"],
            rows[-1]["version_no"] < latest_versions[database_id],
        )
        for (database_id, _), rows in histories.items()
    ]
    result_df = run_with_a_stop(
        CurrentTables, EDGE_CASE_TABLES["snapshot_docs"]
    ).result()
    assert_same_rows(
        result_df.select("write_id", "first_version_no", "is_dropped"), expected
    )


@pytest.mark.parametrize("stop", [2, 3])
def test_change_feed_converges_to_batch_change_log(run_with_a_stop, tmp_path, stop):
    result_df = run_with_a_stop(
        ChangeFeed, EDGE_CASE_TABLES["snapshot_docs"], stop
    ).result()
    columns = ", ".join(result_df.columns)
    expected_sql = f"SELECT {columns} FROM ({snapshots_sql.CHANGE_LOG}) WHERE Action <> 'Unchanged'"
    assert_matches_sql(
        result_df,
        expected_sql,
        build.write_data_folder(tmp_path / "all", **EDGE_CASE_TABLES),
    )


def test_change_feed_retracts_rows_invalidated_by_late_data(deliver):
    def make_document(version_no, write_id, *columns):
        return build.document(
            build.version(version_no),
            write_id,
            "t",
            [build.record("t", c) for c in columns],
        )

    def run_feed(*documents):
        return (
            deliver(ChangeFeed, list(documents))
            .result()
            .select("version_no", "FullFieldName", "Action")
        )

    assert_same_rows(
        run_feed(make_document(1, 1, "a"), make_document(3, 2, "a", "b")),
        [(3, "[s].[t].[b]", "Added")],
    )
    assert_same_rows(
        run_feed(make_document(2, 3, "a", "b")), [(2, "[s].[t].[b]", "Added")]
    )
    assert_same_rows(
        run_feed(make_document(1, 4, "a", "b"), make_document(2, 0, "outdated")), []
    )


def test_daily_counts_are_unaffected_by_duplicates_and_batch_replay(
    run_with_a_stop, tmp_path
):
    job = run_with_a_stop(
        DailyChangeCounts, EDGE_CASE_TABLES["log_lines"], fail_at_write=3
    )
    expected_sql = f"""
        SELECT MetadataExtractedOn::DATE AS extraction_day, Action AS action, count(*) AS record_count,
            count(DISTINCT database_id) AS database_count
        FROM ({logs_sql.READ_CHANGE_LOG}) GROUP BY ALL"""
    assert_matches_sql(
        job.result(),
        expected_sql,
        build.write_data_folder(tmp_path / "all", **EDGE_CASE_TABLES),
    )
    line_counts_df = (
        job.bad_lines.read().groupBy("database_id", "version_no", "line_no").count()
    )
    assert line_counts_df.agg(F.max("count")).first()[0] == 1


@pytest.fixture
def watch_reads(monkeypatch):
    """Return a function that starts recording the DataFrames read from each store, keyed by store name."""
    reads = defaultdict(list)

    def make_spy(method):
        def read(store, *args):
            reads[store.path.rpartition("/")[2]].append(method(store, *args))
            return method(store, *args)

        return read

    def start_recording():
        # Disable scratch table cleanup, because the DataFrames are measured after their batch finishes.
        monkeypatch.setattr("driftmap.streaming.job.disposable_scratch", nullcontext)
        for name in ("read", "read_matching"):
            monkeypatch.setattr(
                KeyedParquetStore, name, make_spy(getattr(KeyedParquetStore, name))
            )
        return reads

    return start_recording


def test_small_batch_reads_only_adjacent_versions(deliver, watch_reads):
    def make_documents(*version_numbers):
        tables = [
            (version_no, f"t{table_no}")
            for version_no in version_numbers
            for table_no in range(10)
        ]
        return [
            build.document(
                build.version(version_no), version_no, name, [build.record(name, "c")]
            )
            for version_no, name in tables
        ]

    deliver(ChangeFeed, make_documents(*range(100)))
    deliver(ChangeFeed, make_documents(100))
    reads = watch_reads()
    deliver(ChangeFeed, make_documents(101))
    assert max(map(scanned_rows, reads["feed_documents"])) in range(20, 100)


def test_small_batch_recomputes_only_affected_days_and_state_is_off_heap(
    deliver, watch_reads, tmp_path
):
    def make_log_lines(version_no, *years):
        texts = [
            build.log_line(
                "[s].[t].[c]", "Added", MetadataExtractedOn=f"{y}-01-01T00:00:00"
            )
            for y in years
        ]
        return build.lines(build.version(version_no), texts)

    deliver(DailyChangeCounts, make_log_lines(1, *range(1900, 2000)) * 2)
    reads = watch_reads()
    job = deliver(DailyChangeCounts, make_log_lines(2, 1950, 2024))
    assert [df.count() for df in reads["batch_tallies"]] == [3]
    assert list((tmp_path / "out" / "checkpoints").rglob("*.changelog"))
    assert not job.compact().isEmpty()
    assert_same_rows(job.result().groupBy("record_count").count(), [(1, 100), (2, 1)])


def test_dump_ingest_handles_deeply_nested_object(deliver):
    nested = functools.reduce(lambda inner, _: {"in": inner}, range(200), 1)
    text = build.schema_object("t", [build.record("t", "c")], more=nested)
    job = deliver(DumpIngest, build.lines(build.version(1), [text], dump_kind="schema"))
    assert_same_rows(job.result().select("file_name"), [("s.t.json",)])


def count_shuffled_documents(spark, job, *batches):
    """Apply batches of (version_no, write_id, table_no) and count the documents shuffled by the last batch."""

    def apply_batch(batch):
        rows = [
            build.document(
                build.version(version_no),
                write_id,
                f"t{table_no}",
                [build.record("t", f"c{write_id}")],
            )
            for version_no, write_id, table_no in batch
        ]
        job.apply(build.make_dataframe(spark, rows, job.input_schema), 0)
        return spark.range(0)

    for batch in batches[:-1]:
        apply_batch(batch)
    exchanges = collect_job_exchanges(lambda: apply_batch(batches[-1]))
    return sum(
        exchange.rows for exchange in exchanges if "column_list" in exchange.schema
    )


def test_rewriting_table_does_not_shuffle_other_documents_in_same_versions(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = ChangeFeed(spark, str(tmp_path))
    initial_batch = [
        (version_no, 1, table_no) for version_no in (1, 2) for table_no in range(100)
    ]
    assert (
        count_shuffled_documents(
            spark, job, initial_batch, [(2, 2, 7), (2, 2, 7), (1, 0, 7)]
        )
        < 20
    )
    expected = [
        ("s.t7.json", "[s].[t].[c1]", "Deleted"),
        ("s.t7.json", "[s].[t].[c2]", "Added"),
    ]
    assert_same_rows(
        job.result().select("FileName", "FullFieldName", "Action"), expected
    )


def test_stored_documents_are_shuffled_once_for_deduplication(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = CurrentTables(spark, str(tmp_path))
    batches = [
        [(version_no, version_no, table_no) for table_no in range(50)]
        for version_no in (2, 3, 1)
    ]
    # Allow four shuffled rows per table: three candidates, plus the latest when it is written to the store.
    assert count_shuffled_documents(spark, job, *batches) <= 4 * 50
    assert_same_rows(
        job.result().select("version_no", "first_version_no"), [(3, 1)] * 50
    )
