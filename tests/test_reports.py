"""Tests for report output, read back with Python's built-in CSV reader."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from driftmap.errors import InvalidInputError, RejectedInputError
from driftmap.plans import drift, logs, snapshots
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.sources import report_sets
from driftmap.sources.ingestion import snapshot_store
from driftmap.sources.output import OutputFolder
from tests import builders as build
from tests.oracle import assert_same_rows, read_report_rows
from tests.scans import count_spark_jobs

RUN_TIME = datetime(2025, 2, 3, 4, 5, 6)
STAMP = "20250203_040506"
NOT_APPLICABLE = "<Not Applicable>"


def make_version_dumps(version_no: int, **tables: dict[str, str]) -> list[dict]:
    """Build a version's schema and hierarchy dump lines from each table's column names and types."""
    schema_objects = [
        build.schema_object(
            name,
            [
                build.record(name, c, data_type=data_type)
                for c, data_type in columns.items()
            ],
        )
        for name, columns in tables.items()
    ]
    hierarchy_objects = [build.hierarchy_object(name, 1) for name in tables]
    version = build.version(version_no)
    return build.lines(version, schema_objects, dump_kind="schema") + build.lines(
        version, hierarchy_objects, dump_kind="hierarchy"
    )


def test_schema_drift_report_writes_three_consistent_reports(spark, tmp_path):
    old_lines = make_version_dumps(
        1,
        edited={"b": "int", "a": "int", "x": "int"},
        gone={"a": "int"},
        same={"a": "int"},
    )
    incomplete_lines = make_version_dumps(2, other={"a": "int"})[:1]
    new_lines = make_version_dumps(
        3,
        edited={"b": "bit", "a": "bit", "y": "int"},
        born={"a": "int"},
        same={"a": "int"},
    )
    data_dir = build.write_data_folder(
        tmp_path, dump_lines=old_lines + incomplete_lines + new_lines
    )
    out_dir = tmp_path / "out"
    drift.schema_drift_report(spark, data_dir, str(out_dir), RUN_TIME)

    log_rows = read_report_rows(out_dir / f"ComparisonLog_{STAMP}")
    assert Counter(row["Action"] for row in log_rows) == {
        "Added": 2,
        "Deleted": 2,
        "Changed": 2,
        "Unchanged": 1,
    }
    detail_rows = read_report_rows(out_dir / f"DetailedSummary_{STAMP}")
    assert [
        (row["TableName"], row["ChangeType"], row["ChangedColumns"])
        for row in detail_rows
    ] == [
        ("born", "Added", "N/A"),
        ("edited", "Changed", "[a], [b]"),
        ("gone", "Deleted", "N/A"),
        ("same", "Unchanged", "N/A"),
    ]
    assert [
        tuple(row.values())[2:]
        for row in read_report_rows(out_dir / f"Summary_{STAMP}")
    ] == [
        ("Table Added", NOT_APPLICABLE, NOT_APPLICABLE, "1"),
        ("Table Deleted", NOT_APPLICABLE, NOT_APPLICABLE, "1"),
        ("Table Changed", NOT_APPLICABLE, NOT_APPLICABLE, "1"),
        ("Table Unchanged", NOT_APPLICABLE, NOT_APPLICABLE, "1"),
        ("Columns Added", "[s].[edited]", NOT_APPLICABLE, "1"),
        ("Columns Deleted", "[s].[edited]", NOT_APPLICABLE, "1"),
        ("Columns Changed", "[s].[edited]", NOT_APPLICABLE, "2"),
        ("Columns Changed", "[s].[edited]", "[a]", "1"),
        ("Columns Changed", "[s].[edited]", "[b]", "1"),
        ("Columns Added", "[s].[same]", NOT_APPLICABLE, "0"),
        ("Columns Deleted", "[s].[same]", NOT_APPLICABLE, "0"),
        ("Columns Changed", "[s].[same]", NOT_APPLICABLE, "0"),
        ("Columns Unchanged", "[s].[same]", NOT_APPLICABLE, "1"),
    ]

    rerun_dir = build.write_data_folder(
        tmp_path / "again", dump_lines=make_version_dumps(3, only={"a": "int"})
    )
    drift.schema_drift_report(spark, rerun_dir, str(out_dir), datetime(2025, 3, 1))
    stored_df = (
        snapshot_store(OutputFolder(spark, str(out_dir)))
        .read()
        .select("version_no", "table_name")
    )
    assert_same_rows(stored_df, [(1, "edited"), (1, "gone"), (1, "same"), (3, "only")])
    assert read_report_rows(out_dir / f"ComparisonLog_{STAMP}") == log_rows


def test_invalid_log_lines_are_quarantined_with_a_reason(spark, tmp_path):
    valid_line = build.log_line(
        "[s].[t].[c]", "Added", MetadataExtractedOn="2024-01-01T00:00:00"
    )
    # These invalid lines are synthetic test data.
    invalid_lines = {
        valid_line[:-3]: "malformed_csv",
        build.log_line("[s].[t].[c]", "Renamed"): "unknown_action",
        build.log_line("s.t.c", "Added"): "malformed_field_name",
    }
    texts = [
        build.LOG_HEADER,
        valid_line,
        None,
        " ",
        build.LOG_HEADER + "\r",
        *invalid_lines,
    ]
    data_dir = build.write_data_folder(
        tmp_path, log_lines=build.lines(build.version(1), texts)
    )
    output = OutputFolder(spark, f"{tmp_path}/out")
    assert logs.read_change_log(spark, data_dir, output.path).count() == 1
    with pytest.raises(RejectedInputError, match="3 problems"):
        logs.detailed_summary(spark, data_dir, output.path, strict=True)
    rejects_df = output.store("log_rejects", VERSION_KEY_COLS).read()
    assert_same_rows(rejects_df.select("line_text", "reason"), invalid_lines.items())


def test_summaries_from_written_log_match_direct_summaries(spark, sample_dir, tmp_path):
    drift.snapshot_drift_report(spark, sample_dir, f"{tmp_path}/direct", RUN_TIME)
    logs.summarize_log_files(spark, f"{tmp_path}/direct", f"{tmp_path}/again", RUN_TIME)
    for name in (f"Summary_{STAMP}", f"DetailedSummary_{STAMP}"):
        assert (
            read_report_rows(tmp_path / "again" / name)
            == read_report_rows(tmp_path / "direct" / name)
            != []
        )


def test_strict_mode_does_not_write_inconsistent_reports(spark, tmp_path):
    records = [build.record("t", "c", full_field_name="s.t.c")]
    documents = [
        build.document(build.version(version_no), version_no, "t", records)
        for version_no in (1, 2)
    ]
    data_dir = build.write_data_folder(tmp_path, snapshot_docs=documents)
    with pytest.raises(RejectedInputError, match="malformed_field_name"):
        drift.snapshot_drift_report(spark, data_dir, f"{tmp_path}/out", strict=True)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["unsummarized_rows"]


def save_dumps(folder: Path, lines: list[dict]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for kind in ("schema", "hierarchy"):
        texts = [line["line_text"] for line in lines if line["dump_kind"] == kind]
        (folder / f"{kind}.dat").write_text("\n".join(texts), encoding="utf-8")


@pytest.mark.parametrize(
    "step, name", [("write", "Summary"), ("move", "finished_reports")]
)
def test_interrupted_run_leaves_no_success_markers(spark, tmp_path, step, name):
    documents = [
        build.document(
            build.version(version_no), version_no, "t", [build.record("t", "c")]
        )
        for version_no in (1, 2)
    ]
    data_dir = build.write_data_folder(tmp_path, snapshot_docs=documents)
    out_dir = tmp_path / "out"
    patch_target = report_sets.ReportSet if step == "write" else report_sets
    original_step = getattr(patch_target, step)

    def failing_step(first_arg, target, *args):
        assert not target.endswith(name), "stopped on purpose"
        original_step(first_arg, target, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AssertionError, match="stopped on purpose"
    ):
        patch.setattr(patch_target, step, failing_step)
        drift.snapshot_drift_report(spark, data_dir, str(out_dir), RUN_TIME)
    assert (
        not list(out_dir.rglob("_SUCCESS"))
        and not (out_dir / "finished_reports").exists()
    )
    assert len(list(out_dir.glob(f"*_{STAMP}"))) == (0 if step == "write" else 3)
    with pytest.raises(InvalidInputError, match="Found no log"):
        logs.summarize_log_files(spark, str(out_dir))

    drift.snapshot_drift_report(spark, data_dir, str(out_dir), RUN_TIME)
    assert len(list(out_dir.rglob("_SUCCESS"))) == 3


def test_log_summary_includes_zero_totals_for_empty_comparison(spark, tmp_path):
    documents = [
        build.document(build.version(version_no), version_no, "t", [])
        for version_no in (1, 2)
    ]
    snapshots.change_log(
        spark,
        build.write_data_folder(tmp_path, snapshot_docs=documents),
        f"{tmp_path}/out",
    )
    summary_df = logs.summarize_log_files(spark, f"{tmp_path}/out")
    assert_same_rows(
        summary_df.select(*VERSION_KEY_COLS, "Statistics"), [(1, 2, 0)] * 4
    )


def test_two_folder_report_writes_plain_csv_that_can_be_resummarized(spark, tmp_path):
    for folder, data_type in [("old", "int"), ("new", "bit")]:
        save_dumps(tmp_path / folder, make_version_dumps(1, t={"a": data_type}))
    folders = [f"{tmp_path}/{name}" for name in ("new", "old", "out")]
    drift.two_folder_drift_report(spark, *folders, RUN_TIME, plain=True)
    detail_lines = (
        (tmp_path / "out" / f"Reports_{STAMP}" / f"DetailedSummary_{STAMP}.csv")
        .read_text()
        .splitlines()
    )
    assert detail_lines[1:] == [
        '"[s].[t]","s","t","Changed","1",,,"2024-01-01T12:00:00","[a]"'
    ]
    resummarized_df = logs.summarize_log_files(spark, f"{tmp_path}/out").filter(
        "report = 'DetailedSummary'"
    )
    assert_same_rows(
        resummarized_df.select("TableName", "ChangedColumns"), [("t", "[a]")]
    )


def test_incremental_run_reports_only_affected_comparisons(spark, tmp_path):
    dumps = {
        version_no: make_version_dumps(version_no, t={"a": f"type{version_no}"})
        for version_no in range(1, 6)
    }
    lines = []

    def run_incremental(*new_lines):
        lines.extend(new_lines)
        data_dir = build.write_data_folder(tmp_path / str(len(lines)), dump_lines=lines)
        detail_df = drift.schema_drift_report(
            spark, data_dir, f"{tmp_path}/out", only_new=True
        )
        return sorted(
            row.version_no
            for row in detail_df.filter("ChangedColumns = '[a]'").collect()
        )

    assert run_incremental(*dumps[1], *dumps[2], dumps[3][0], *dumps[4]) == [2, 4]
    assert run_incremental(*dumps[4]) == []
    assert run_incremental(dumps[3][1]) == [3, 4]
    # This synthetic malformed line causes the previously accepted version 2 to be rejected.
    assert run_incremental(
        dumps[2][0] | {"line_no": 5, "line_text": '{"schema_name":'}, *dumps[5]
    ) == [3, 5]


def test_schema_drift_report_avoids_extra_jobs_for_counts_and_checks(
    spark, awkward_dir
):
    assert (
        count_spark_jobs(spark, lambda: drift.schema_drift_report(spark, awkward_dir))
        <= 30
    )
