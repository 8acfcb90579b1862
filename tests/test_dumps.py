"""Tests for extracting JSON from dumps. The malformed lines are synthetic test data."""

import base64
import hashlib
import itertools
import json

import pytest
from pyspark.sql.functions import array, col, lit

from driftmap.errors import RejectedInputError
from driftmap.functions import json_text
from driftmap.functions.text import contains_match, strip_carriage_return
from driftmap.operators.dumps import Markers, ParsedDumps, parse_lines
from driftmap.plans import dumps, dumps_sql
from driftmap.schemas import DUMP_KEY_COLS, DUMP_LINES_SCHEMA, VERSION_KEY_COLS
from driftmap.sources.output import OutputFolder
from tests import builders as build
from tests.oracle import assert_matches_sql, assert_same_rows

DEEPLY_NESTED_JSON = '{"table_name":"deep","more":' + '{"in":' * 200 + "1" + "}" * 201

# Maps each input line to its expected table names, or to None if the line is malformed.
LINES = {
    "": [],
    " ],[ ": [],
    '{"table_name":"a"}{"table_name":"b"} ,{"table_name":"c"}': ["a", "b", "c"],
    '[{"table_name":"x} {y"}]': ["x} {y"],
    r'{"table_name":"\\"} {"table_name":"\"}"}': ["\\", '"}'],
    '{"more":[[{}],[{}]],"table_name":"a"}': ["a"],
    '{"TABLE_NAME":"a"}': [None],
    '{"table_name":"a"': None,
    '{"table_name":"a"} x': None,
    '{"table_name":"a"},{"table_name":"b",}': None,
    '{"more":[{} {}]}': None,
    '{"more":NaN}': None,
    '{"more":01}': None,
    '{"more":"raw\ttab"}': None,
    r'{"more":"\x"}': None,
    '{"Columns":"no list"}': None,
    "12": None,
    '}{"table_name":"a"}{': None,
    'null {"table_name":"a"}': None,
    '{"table_name":"a"} "}': None,
    DEEPLY_NESTED_JSON: ["deep"],
    DEEPLY_NESTED_JSON[:-1]: None,
}


def test_lines_are_parsed_into_objects_or_marked_malformed(spark):
    lines_df = build.make_dataframe(
        spark, [(text, text) for text in LINES], "given STRING, line_text STRING"
    )
    assert (
        dict(parse_lines(lines_df).select("given", "objects.table_name").collect())
        == LINES
    )


def test_multi_megabyte_line_is_parsed_without_truncation(spark):
    long_name = '} { \\ " ' * 200_000
    text = json.dumps({"table_name": long_name}) + '{"table_name":"t"}' * 50_000
    parsed_df = parse_lines(build.make_dataframe(spark, [(text,)], "line_text STRING"))
    assert (
        parsed_df.select("objects.table_name").first()[0]
        == [long_name] + ["t"] * 50_000
    )


def test_single_object_fast_path_matches_slow_path(spark, monkeypatch):
    object_json = '{"table_name":"é}"}'
    fragments = [
        object_json,
        "{'a':'}'}",
        "{",
        "}",
        "]",
        ",",
        '"',
        "\\",
        " ",
        ',"":0',
        "",
    ]
    texts = {*LINES, *map("".join, itertools.product(fragments, repeat=3))}
    lines_df = build.make_dataframe(
        spark, [(text, text) for text in texts], "given STRING, line_text STRING"
    )
    is_single_object = json_text.is_one_object(col("given"))
    fast_path_rows = (
        parse_lines(lines_df)
        .select("given", "objects.table_name", is_single_object)
        .collect()
    )
    assert {
        text.rstrip()
        for text, _, is_single in fast_path_rows
        if is_single and text.startswith(object_json)
    } == {object_json}

    monkeypatch.setattr(json_text, "is_one_object", lambda text: lit(False))
    slow_path_rows = (
        parse_lines(lines_df).select("given", "objects.table_name").collect()
    )
    assert {text: names for text, names, _ in fast_path_rows} == dict(slow_path_rows)


def test_literal_suffix_matching_agrees_with_rlike(spark):
    texts = [
        "",
        "}]}",
        "é}]}\r",
        "}]}\r\r",
        "}]} ",
        "}]}\n",
        "a\\",
        "a\\z",
        "a1",
        "ad",
        "a.",
        None,
    ]
    regexes = [
        r"\}\]\}\z",
        r"a\\\z",
        r"a\\z",
        r"a\d\z",
        r"a.\z",
        r"a\.\z",
        r"\}",
        r"\}$",
        r"\}|a\z",
    ]
    lines_df = build.make_dataframe(spark, [(text,) for text in texts], "line STRING")
    text_col = strip_carriage_return("line")
    agrees_with_rlike = array(
        *[contains_match(text_col, regex) == text_col.rlike(regex) for regex in regexes]
    )
    for line, stripped, checks in lines_df.select(
        "line", text_col, agrees_with_rlike
    ).collect():
        assert stripped == (line or "").removesuffix("\r") and all(checks)


def test_payload_markers_are_configurable(spark):
    texts = ["noise", '[{"table_name":"a"},', '{"table_name":"b"}]', "done"]
    lines_df = build.make_dataframe(
        spark,
        build.lines(build.version(1), texts, dump_kind="schema"),
        DUMP_LINES_SCHEMA,
    )
    parsed = ParsedDumps.of(lines_df, Markers(schema_start="[{", schema_end=r"\]$"))
    assert_same_rows(
        parsed.documents().select("file_name"), [(".a.json",), (".b.json",)]
    )


def write_dump_folder(data_dir, **texts_by_version):
    rows = [
        row
        for name, texts in texts_by_version.items()
        for row in build.lines(build.version(int(name[1:])), texts, dump_kind="schema")
    ]
    return build.write_data_folder(data_dir, dump_lines=rows)


def make_single_column_table(table, column):
    return build.schema_object(table, [build.record(table, column)])


def test_rerun_deletes_stored_documents_of_newly_rejected_dump(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    valid_lines = [
        "-----",
        make_single_column_table("a", "old"),
        make_single_column_table("", "id") + make_single_column_table("A", "new"),
        "(2 rows)",
    ]
    dumps.dump_split(
        spark,
        write_dump_folder(tmp_path / "first", v1=valid_lines, v2=valid_lines),
        output.path,
    )
    dumps.dump_split(
        spark,
        write_dump_folder(
            tmp_path / "second", v2=[valid_lines[1], "{cut", valid_lines[1]]
        ),
        output.path,
    )

    stored_df = output.store("dump_documents", DUMP_KEY_COLS).read()
    assert_same_rows(
        stored_df.select(
            "version_no", "file_name", "column_list.column_name", "copies"
        ),
        [(1, "s.A.json", ["new"], 2), (1, "s.UnknownTable.json", ["id"], 1)],
    )
    assert_same_rows(
        output.store("split_rejects", DUMP_KEY_COLS)
        .read()
        .select("version_no", "reason", "line_text"),
        [(1, "unnamed_table", None), (2, "bad_json", "{cut")],
    )


def test_strict_mode_writes_rejects_but_no_snapshot(spark, tmp_path):
    output = OutputFolder(spark, f"{tmp_path}/out")
    with pytest.raises(RejectedInputError, match="missing_dump"):
        dumps.dump_snapshot_build(
            spark,
            write_dump_folder(tmp_path, v1=[make_single_column_table("a", "id")]),
            output.path,
            True,
        )
    assert output.store("dump_rejects", VERSION_KEY_COLS).read().count() == 1
    assert not (tmp_path / "out" / "snapshots").exists()


def test_strict_mode_does_not_fail_on_warnings(spark, tmp_path):
    version = build.version(1)
    rows = build.lines(
        version, [make_single_column_table("", "id")], dump_kind="schema"
    )
    rows += build.lines(
        version, [build.hierarchy_object("other", 1)], dump_kind="hierarchy"
    )
    rejects_df = dumps.quarantine_rejects(
        spark, build.write_data_folder(tmp_path, dump_lines=rows), strict=True
    )
    assert_same_rows(
        rejects_df.select("reason"), [("unnamed_table",), ("no_hierarchy",)]
    )


def test_fingerprints_are_recomputed_from_raw_dump_fields(spark, tmp_path):
    def compute_hash(text):
        return base64.b64encode(
            hashlib.sha256(text.encode("utf-16-le")).digest()
        ).decode()

    properties = [
        {"property_value": "a/b", "property_name": "z"},
        {"property_name": "a", "property_value": None},
    ]
    properties_json = r'[{"property_value":"a\/b","property_name":"z"},{"property_name":"a","property_value":null}]'
    base_hash = compute_hash("sc1intYESNO")
    hash_with_properties = compute_hash("sc1intYESNO" + properties_json)
    stored_hashes = [base_hash.lower(), "", None]
    records = [
        build.record(
            "", "c", extended_properties=properties, sha256_hash=hash_with_properties
        ),
        None,
    ]
    records += [
        build.record("", "c", sha256_hash=stored_hash) for stored_hash in stored_hashes
    ]
    result_df = dumps.verify_dump_fingerprints(
        spark, write_dump_folder(tmp_path, v1=[build.schema_object("", records)])
    )
    assert_same_rows(
        result_df.select("list_position", "computed_hash", "status"),
        [
            (1, hash_with_properties, "match"),
            (3, base_hash, "mismatch"),
            (4, base_hash, "missing"),
            (5, base_hash, "missing"),
        ],
    )


def test_sample_dump_fingerprint_match_rate_exceeds_90_percent(spark, sample_dir):
    result_df = dumps.verify_dump_fingerprints(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("computed_hash", "status"), dumps_sql.DUMP_HASHES, sample_dir
    )
    status_counts = dict(result_df.groupBy("status").count().collect())
    assert status_counts["match"] > 0.9 * sum(status_counts.values())
