"""Tests for the command-line interface."""

from datetime import datetime
from fractions import Fraction

import pytest

from driftmap import cli
from tests import builders as build
from tests.oracle import assert_same_rows


def parse(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_as_job_parameter_types():
    options = parse(
        "schema_drift_report in --output-dir out --run-time 2025-01-02T03:04 --ignore Hierarchy --strict"
    )
    assert options["run_time"] == datetime(2025, 1, 2, 3, 4)
    assert (options["ignore"], options["strict"], options["output_dir"]) == (
        ["Hierarchy"],
        True,
        "out",
    )
    assert parse("similar_tables in --threshold 0.9")["threshold"] == Fraction(9, 10)
    assert parse("compare_tables new old a b")["keys"] == ["a", "b"]
    assert (
        parse("stream_change_log inbox out --files-per-batch 5")["files_per_batch"] == 5
    )


def test_report_jobs_require_output_dir(capsys):
    with pytest.raises(SystemExit):
        parse("schema_drift_report in")
    assert "--output-dir" in capsys.readouterr().err
    options = parse(
        "two_folder_drift_report new old --output-dir out --schema-file a.txt --hierarchy-end x"
    )
    assert (options["schema_file"], options["hierarchy_end"]) == ("a.txt", "x")


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_job_applies_scope_and_saves_result(spark, tmp_path, capsys):
    version = build.version(1)
    data_dir = build.write_data_folder(
        tmp_path,
        sys_tables=[
            build.table(version, 1, "kept", "dbo"),
            build.table(version, 2, "left_out"),
        ],
        sys_columns=[build.column(version, object_id, 1, "id") for object_id in (1, 2)],
    )
    cli.main(
        [
            "describe_columns",
            data_dir,
            "--excluded-schemas",
            "master",
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert "kept" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("table_name"), [("kept",)]
    )


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["load_order", str(tmp_path)])
    assert exc_info.value.code == 1 and "cannot be read" in capsys.readouterr().err
