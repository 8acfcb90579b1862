"""Test the three-way schema merge of a database copy with its baseline."""

from driftmap.plans import snapshots
from driftmap.sources.output import OutputFolder
from tests import builders as build
from tests.oracle import assert_same_rows

# Column name -> (ancestor type, copy type, baseline type, resolution, merged type).
# Types are data_type_with_size values.
CASES = {
    "same": ("int", "INT", "int", "agreed", "INT"),
    "both_alike": ("int", "bit", "bit", "agreed", "bit"),
    "both_dropped": ("int", None, None, "agreed", None),
    "new_in_baseline": (None, None, "bit", "take_baseline", "bit"),
    "dropped_in_baseline": ("int", "int", None, "take_baseline", None),
    "own_change": ("int", "bit", "int", "keep_copy", "bit"),
    "both_changed": ("int", "bit", "date", "conflict", "bit"),
    "dropped_and_changed": ("int", None, "date", "conflict", None),
}


def test_three_way_merge_resolves_and_persists_all_cases(spark, tmp_path):
    versions = [
        build.version(1, database=2),
        build.version(5, database=2),
        build.version(9),
    ]

    def make_document(side, write_id):
        column_types = {name: case[side] for name, case in CASES.items() if case[side]}
        overrides = {"sha256_hash": f"hash {side}"}
        records = [
            build.record("t", name, data_type_with_size=data_type, **overrides)
            for name, data_type in column_types.items()
        ]
        return build.document(versions[side], write_id, "t", records, hierarchy=side)

    superseded = build.document(versions[2], 0, "T", [build.record("t", "never")])
    db_versions = [
        versions[1] | {"baseline_id": 1, "extracted_at": build.DEFAULT_TIMESTAMP}
    ]
    documents = [make_document(side, side + 1) for side in range(3)]
    data_dir = build.write_data_folder(
        tmp_path, snapshot_docs=[*documents * 2, superseded], db_versions=db_versions
    )
    output = OutputFolder(spark, f"{tmp_path}/out")

    merged_df = snapshots.three_way_schema_merge(spark, data_dir, output.path)
    assert_same_rows(
        merged_df.select(
            "full_field_name", "resolution", "data_type_with_size", "in_merged"
        ),
        [
            (f"[s].[t].[{name}]", *case[3:], bool(case[4]))
            for name, case in CASES.items()
        ],
    )
    assert_same_rows(
        output.store("merged_columns", ["database_id"])
        .read()
        .select("column_name", "data_type_with_size"),
        [(name, case[4]) for name, case in CASES.items() if case[4]],
    )
    type_fields = [
        f"{side}.data_type_with_size" for side in ("ancestor", "copy", "baseline")
    ]
    assert_same_rows(
        output.store("merge_conflicts", ["database_id"]).read().select(*type_fields),
        [case[:3] for case in CASES.values() if case[3] == "conflict"],
    )
