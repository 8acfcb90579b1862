"""Tests for reading dump, log and snapshot files. The malformed contents are synthetic test data."""

import codecs
import gzip
import json
from datetime import datetime

import pytest

from driftmap.errors import InvalidInputError, RejectedInputError
from driftmap.plans import drift, dumps, logs, snapshots
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import checkpoint
from driftmap.session import settings
from driftmap.sources.listing import FileSet, find_files
from driftmap.sources.output import OutputFolder
from driftmap.sources.text_files import read_text_lines
from tests import builders as build
from tests.mounts import get_viewfs_uri, disable_pyarrow_access
from tests.oracle import assert_same_rows
from tests.scans import collect_job_exchanges

ENCODINGS = {
    "utf-8": (b"", "utf-8"),
    "utf-8-bom": (codecs.BOM_UTF8, "utf-8"),
    "utf-16le": (codecs.BOM_UTF16_LE, "utf-16-le"),
    "utf-16be": (codecs.BOM_UTF16_BE, "utf-16-be"),
}


def save(path, text, encoding="utf-8"):
    bom, codec = ENCODINGS[encoding]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bom + text.encode(codec))


def version_folder(root, version_no):
    return root / "in" / "database_id=-5" / f"version_no={version_no}"


@pytest.mark.parametrize("block_bytes", [4, 7, 10, 1 << 20])
def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, block_bytes):
    # In UTF-16, the third line contains the byte sequence for a line feed across a character boundary.
    lines = ["", "first\r", "一ਅ一", "", "", "🙂 " * 9, "上ĊĀਊ", "lastਊ"]
    expected = []
    for encoding in ENCODINGS:
        for name, terminator in [("closed 100%", "\n"), ("open+", "")]:
            path = tmp_path / encoding / f"{name}.txt"
            save(path, "\n".join(lines) + terminator, encoding)
            expected += [
                (f"file:{path}", encoding, *line) for line in enumerate(lines, start=1)
            ]
        save(tmp_path / encoding / "empty", "", encoding)
        expected.append((f"file:{tmp_path}/{encoding}/empty", encoding, None, None))
    files, scan = find_files(spark, [str(tmp_path)])

    def scan_with_split_size(source):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
            return checkpoint(scan(source).select("*", "_metadata").coalesce(3))

    assert_same_rows(read_text_lines(FileSet(files, scan_with_split_size)), expected)


def test_undecodable_bytes_affect_only_their_own_line(spark, tmp_path):
    (tmp_path / "narrow [1]").write_bytes(b"a\xff\nb")
    (tmp_path / "wide").write_bytes(codecs.BOM_UTF16_LE + b"a\x00\x00\xdc\n\x00b\x00")
    lines_df = read_text_lines(
        find_files(spark, [f"{tmp_path}/narrow [1]", f"{tmp_path}/wide"])
    )
    assert_same_rows(
        lines_df.select("line_no", "line_text"), [(1, "a\ufffd"), (2, "b")] * 2
    )


def test_reads_dumps_and_logs_from_filesystem_without_pyarrow_access(
    spark, tmp_path, monkeypatch
):
    disable_pyarrow_access(monkeypatch)
    for version_no, encoding in enumerate(ENCODINGS):
        table = build.schema_object(
            "上", [build.record("上", "c", column_order=version_no)]
        )
        save(
            version_folder(tmp_path, version_no) / "schema.dat",
            f"--\r\n{table}\r\n" * bool(version_no),
            encoding,
        )
        save(
            version_folder(tmp_path, version_no) / "hierarchy.dat",
            build.hierarchy_object("上", 1),
            encoding,
        )
    save(
        version_folder(tmp_path, 1) / "log.csv",
        build.log_line("[s].[上].[c]", "Added"),
        "utf-16le",
    )
    root = get_viewfs_uri(spark, tmp_path)

    detail_df = drift.dump_files_drift_report(spark, f"{root}/in", f"{root}/out")
    changes_df = detail_df.select("version_no", "TableName", "ChangedColumns")
    assert_same_rows(changes_df, [(2, "上", "[c]"), (3, "上", "[c]")])
    rejects_df = (
        OutputFolder(spark, f"{root}/out")
        .store("dump_rejects", VERSION_KEY_COLS)
        .read()
    )
    empty_dump_path = f"{root}/in/database_id=-5/version_no=0/schema.dat"
    assert_same_rows(rejects_df.select("reason", "path"), [("empty", empty_dump_path)])
    summaries_df = logs.summarize_log_files(spark, f"{root}/in").filter(
        "report = 'DetailedSummary'"
    )
    assert_same_rows(summaries_df.select("TableName", "ChangeType"), [("上", "Added")])


@pytest.mark.parametrize(
    "job",
    [
        drift.dump_files_drift_report,
        drift.table_files_drift_report,
        logs.summarize_log_files,
    ],
)
def test_missing_directory_or_no_input_files_raises(spark, tmp_path, job):
    save(version_folder(tmp_path, 1) / "notes.txt", "text")
    for dir_name, error_pattern in [("absent", "does not exist"), ("in", "Found no")]:
        with pytest.raises(InvalidInputError, match=error_pattern):
            job(spark, f"{tmp_path}/{dir_name}")


def test_combines_multipart_dumps_and_reports_rejected_file_paths(spark, tmp_path):
    def make_table_json(name):
        return build.schema_object(name, [build.record(name, "c")])

    files_by_version = {
        1: {"schema.dat": make_table_json("a")},
        2: {"schema.dat": ""},
        3: {"schema 1.dat": make_table_json("a"), "schema 2.dat": make_table_json("b")},
        4: {
            "schema 1.dat": make_table_json("a"),
            "schema 2.dat": f"\n{{cut\n{make_table_json('b')}",
        },
    }
    for version_no, files in files_by_version.items():
        files["hierarchy.dat"] = build.hierarchy_object(
            "a", 1
        ) + build.hierarchy_object("b", 1)
        for name, text in files.items():
            save(version_folder(tmp_path, version_no) / name, text)
    input_dir = f"{tmp_path}/in"
    output = OutputFolder(spark, f"{tmp_path}/out")

    detail_df = drift.dump_files_drift_report(spark, input_dir, output.path)
    assert_same_rows(
        detail_df.select("version_no", "TableName", "ChangeType"),
        [(3, "a", "Unchanged"), (3, "b", "Added")],
    )
    assert_same_rows(
        output.store("dump_rejects", VERSION_KEY_COLS)
        .read()
        .select("reason", "path", "line_no"),
        [
            ("empty", f"file:{version_folder(tmp_path, 2)}/schema.dat", None),
            ("bad_json", f"file:{version_folder(tmp_path, 4)}/schema 2.dat", 2),
        ],
    )
    inspection_df = dumps.inspect_dump_files(spark, input_dir).filter(
        "dump_kind = 'schema'"
    )
    assert_same_rows(
        inspection_df.select("status", "total_lines"),
        [("empty", 0), ("ok", 3), *[("ok", 1)] * 4],
    )
    with pytest.raises(RejectedInputError, match="2 problems"):
        drift.dump_files_drift_report(spark, input_dir, strict=True)


def test_detects_drift_in_undeclared_attributes(spark, tmp_path):
    old_attrs = {
        "same": "A",
        "gone": "x",
        "emptied": "x",
        "nested": {"a": 1},
        "Case": "x",
    }
    new_attrs = {
        "nested": {"a": 2},
        "same": "a",
        "born": "x",
        "null": None,
        "emptied": None,
        "case": "x",
    }
    documents = [
        build.document(
            build.version(version_no),
            version_no,
            "t",
            [None, build.record("t", "c", **attrs)],
            hierarchy=version_no,
        )
        for version_no, attrs in enumerate([old_attrs, new_attrs])
    ]
    save(
        tmp_path / "all.json",
        "\n".join(json.dumps(doc, default=datetime.isoformat) for doc in documents),
    )
    log_df = snapshots.extra_attribute_drift(spark, str(tmp_path), ignore=["born"])
    assert_same_rows(
        log_df.select("ChangedColumns"), [("[nested], [emptied], [case], [Hierarchy]",)]
    )


def test_dump_files_in_mixed_encodings_are_inspected_and_compared(spark, tmp_path):
    for version_no, encoding in [(1, "utf-16le"), (2, "utf-8-bom")]:
        table = build.schema_object(
            "倉庫", [build.record("倉庫", "c", column_order=version_no)]
        )
        save(
            version_folder(tmp_path, version_no) / "RawSchema.dat",
            f"-----\r\n{table}\r\n\r\n",
            encoding,
        )
        save(
            version_folder(tmp_path, version_no) / "hierarchy.dat",
            build.hierarchy_object("倉庫", 1),
            encoding,
        )
    inspection_df = dumps.inspect_dump_files(spark, f"{tmp_path}/in").filter(
        "dump_kind = 'schema'"
    )
    assert_same_rows(
        inspection_df.select(
            "encoding",
            "status",
            "total_lines",
            "first_line",
            "last_line",
            "payload_chars",
        ),
        [
            (encoding, "ok", 3, 2, 2, len(table))
            for encoding in ("utf-16le", "utf-8-bom")
        ],
    )
    detail_df = drift.dump_files_drift_report(spark, f"{tmp_path}/in")
    assert_same_rows(
        detail_df.select("database_id", "TableName", "ChangedColumns"),
        [(-5, "倉庫", "[c]")],
    )


def test_log_summary_reads_all_parts_and_ignores_other_reports(spark, tmp_path):
    log_dir = version_folder(tmp_path, 2)
    output = OutputFolder(spark, f"{tmp_path}/out")
    for part, table in enumerate(["a.b", "other"]):
        lines = [
            build.LOG_HEADER,
            build.log_line(f"[s].[{table}].[c]", "Changed"),
            '"cut' * part,
        ]
        save(log_dir / f"ComparisonLog_{part}.csv", "\r\n".join(lines), "utf-8-bom")
    save(log_dir / "Summary_0.csv", "not a log")
    save(version_folder(tmp_path, 3) / "ComparisonLog_0.csv", "")

    summaries_df = logs.summarize_log_files(spark, f"{tmp_path}/in", output.path)
    detail_df = summaries_df.filter("report = 'DetailedSummary'").select(
        "version_no", "TableName", "ChangedColumns"
    )
    assert_same_rows(detail_df, [(2, "a.b", "[c]"), (2, "other", "[c]")])
    assert_same_rows(
        summaries_df.filter("version_no = 3").select("Statistics"), [(0,)] * 4
    )
    rejects_df = output.store("log_rejects", VERSION_KEY_COLS).read()
    assert_same_rows(
        rejects_df.select("path", "line_no"),
        [(f"file:{log_dir}/ComparisonLog_1.csv", 3)],
    )
    assert len(list((tmp_path / "out").glob("*Summary_*"))) == 2


def test_single_log_file_does_not_require_version_directory(spark, tmp_path):
    save(
        tmp_path / "log.csv",
        build.log_line("[s].[t].[c]", "Added", TableCreatedOn="2024-01-01T12:00:00Z"),
    )
    detail_df = logs.summarize_log_files(spark, f"{tmp_path}/log.csv").filter(
        "report = 'DetailedSummary'"
    )
    assert_same_rows(
        detail_df.select(*VERSION_KEY_COLS, "TableCreatedOn"),
        [(0, 1, build.DEFAULT_TIMESTAMP)],
    )


def test_compares_multiline_json_table_files(spark, tmp_path):
    for version_no, encoding in enumerate(ENCODINGS):
        table = json.loads(
            build.schema_object(
                "t", [build.record("t", "é")], Hierarchy=version_no // 2
            )
        )
        save(
            version_folder(tmp_path, version_no) / "_s%2F.t.json",
            json.dumps(table, indent=2),
            encoding,
        )
        save(version_folder(tmp_path, version_no) / "raw dump.json", "not JSON")
        save(version_folder(tmp_path, version_no) / "backup" / "s.t.json", "not read")
    log_df = drift.table_files_drift_report(
        spark, f"{tmp_path}/in", skip=["raw dump.json"], strict=True
    )
    expected = [
        (version_no, "_s/.t.json", action)
        for version_no, action in enumerate(["Unchanged", "Changed", "Unchanged"], 1)
    ]
    assert_same_rows(log_df.select("version_no", "FileName", "Action"), expected)


def test_unpartitioned_directory_with_only_corrupt_files_is_still_compared(
    spark, tmp_path
):
    save(
        tmp_path / "old" / "100%.json",
        build.schema_object("t", [build.record("t", "c")]),
    )
    save(tmp_path / "new" / "100%.json", "")
    output = OutputFolder(spark, f"{tmp_path}/out")
    log_df = drift.table_files_drift_report(
        spark, f"{tmp_path}/new", output.path, old_dir=f"{tmp_path}/old"
    )
    assert_same_rows(log_df.select("FileName", "Action"), [("100%.json", "Deleted")])
    corrupt_df = output.store("damaged_documents", ["source_file"]).read()
    assert_same_rows(corrupt_df, [(f"file:{tmp_path}/new/100%.json", None)])


def test_small_large_and_gzipped_files_are_read_consistently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("driftmap.sources.text_files.STREAMED_FILE_BYTES", 100)
    lines = ["", "first\r", "一ਅ一", "", "上ĊĀਊ🙂"]
    expected = []
    for encoding in ENCODINGS:
        for name, file_lines, terminator in [
            ("empty", [], ""),
            ("small 100%", lines, "\n"),
            ("large", lines * 9, ""),
        ]:
            path, gzip_path = (
                tmp_path / encoding / name,
                tmp_path / encoding / f"{name}.gz",
            )
            save(path, "\n".join(file_lines) + terminator, encoding)
            gzip_path.write_bytes(gzip.compress(path.read_bytes()))
            numbered_lines = list(enumerate(file_lines, start=1)) or [(None, None)]
            expected += [
                (f"file:{file}", encoding, *line)
                for file in (path, gzip_path)
                for line in numbered_lines
            ]
    save(tmp_path / "unfinished._COPYING_", "not read")
    assert_same_rows(read_text_lines(find_files(spark, [str(tmp_path)])), expected)


def test_raw_dump_text_is_never_shuffled(spark, tmp_path):
    for dir_name, encoding in [("new", "utf-8"), ("old", "utf-16le")]:
        save(
            tmp_path / dir_name / "schema.dat",
            build.schema_object("t", [build.record("t", "c")]),
            encoding,
        )
        save(
            tmp_path / dir_name / "hierarchy.dat",
            build.hierarchy_object("t", 1),
            encoding,
        )
    input_dirs = f"{tmp_path}/new", f"{tmp_path}/old"
    shuffles = collect_job_exchanges(
        lambda: drift.two_folder_drift_report(spark, *input_dirs)
    )
    assert (
        sum(shuffle.rows for shuffle in shuffles if "column_list" in shuffle.schema) > 0
    )
    assert (
        sum(
            shuffle.rows
            for shuffle in shuffles
            if "line_text" in shuffle.schema or '"data"' in shuffle.schema
        )
        == 0
    )
