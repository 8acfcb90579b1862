"""Tests on small schema histories with manually calculated expected results."""

from datetime import datetime

from driftmap.plans import logs, ordering, snapshots
from tests import builders as build
from tests.oracle import assert_same_rows


def make_snapshot(version_no, database=1, hierarchy=1, **column_types):
    """Build a snapshot document for table ``t``, using each column's data type as its hash."""
    records = [
        build.record("t", name, data_type_with_size=dtype, sha256_hash=dtype)
        for name, dtype in column_types.items()
    ]
    return build.document(
        build.version(version_no, database),
        100 * database + version_no,
        "t",
        records,
        hierarchy=hierarchy,
    )


def make_registered_version(
    version_no, database=1, extracted_at=build.DEFAULT_TIMESTAMP, baseline_id=None
):
    return build.version(version_no, database) | {
        "extracted_at": extracted_at,
        "baseline_id": baseline_id,
    }


def test_baseline_drift_compares_each_database_with_its_latest_baseline_snapshot(
    spark, tmp_path
):
    data_dir = build.write_data_folder(
        tmp_path,
        snapshot_docs=[
            make_snapshot(1, a="bit"),
            make_snapshot(2, a="int", b="int"),
            make_snapshot(1, database=2, a="bit", c="int"),
            make_snapshot(1, database=3, hierarchy=9, a="bit", c="int"),
            make_snapshot(1, database=4, z="int"),
        ],
        db_versions=[
            make_registered_version(1, db_id, baseline_id=baseline)
            for db_id, baseline in [(2, 1), (3, 2), (4, 99)]
        ],
    )
    assert_same_rows(
        snapshots.baseline_drift(spark, data_dir).drop("file_name"),
        [
            (2, 1, "[s].[t].[a]", "Changed", "[SHA256Hash], [data_type_with_size]"),
            (2, 1, "[s].[t].[b]", "Deleted", None),
            (2, 1, "[s].[t].[c]", "Added", None),
        ],
    )


def test_drift_between_dates_excludes_reverted_changes(spark, tmp_path):
    dates = [(2024, 6, 1), (2025, 1, 1), (2025, 6, 1), (2025, 12, 31), (2026, 1, 2)]
    data_dir = build.write_data_folder(
        tmp_path,
        snapshot_docs=[
            make_snapshot(1, z="int"),
            make_snapshot(2, a="int"),
            make_snapshot(3, a="bit"),
            make_snapshot(4, hierarchy=5, a="int", b="int"),
            make_snapshot(5),
        ],
        db_versions=[
            make_registered_version(version_no, extracted_at=datetime(*date))
            for version_no, date in enumerate(dates, start=1)
        ],
    )
    expected = [(1, 2, 4, "s.t.json", "[s].[t].[b]", "Added", None)]
    assert_same_rows(snapshots.drift_between_dates(spark, data_dir), expected)


def test_changed_dropped_and_readded_column_has_three_validity_intervals(
    spark, tmp_path
):
    history = [
        make_snapshot(1, A="int"),
        make_snapshot(3, a="INT"),
        make_snapshot(4, a="bit"),
        make_snapshot(7),
        make_snapshot(8, a="bit"),
    ]
    intervals_df = snapshots.column_history(
        spark, build.write_data_folder(tmp_path, snapshot_docs=history)
    )
    assert_same_rows(
        intervals_df.drop("database_id", "file_name", "full_field_name"),
        [
            (1, 4, 2, "int", "int", "Changed"),
            (4, 7, 1, "bit", "bit", "Deleted"),
            (8, None, 1, "bit", "bit", None),
        ],
    )


def test_audit_stored_order_reports_each_rule_violation(spark, tmp_path):
    # Table name -> (section level, rank, referenced tables).
    tables = {
        "root": (1, 1, ["root"]),
        "leaf": (999, 3, ["ROOT"]),
        "false_root": (1, 3, ["leaf"]),
        "stray": (None, None, ["gone"]),
    }
    documents = []
    for name, (section, rank, parents) in tables.items():
        records = [
            build.record(
                name, parent, referenced_schema_name="s", referenced_table_name=parent
            )
            for parent in parents
        ]
        position = {"section_level": section, "hierarchy": rank}
        documents.append(
            build.document(build.version(1), len(documents), name, records, **position)
        )
    findings_df = snapshots.audit_stored_order(
        spark, build.write_data_folder(tmp_path, snapshot_docs=documents)
    )
    assert_same_rows(
        findings_df.select("rule", "file_name", "other_file_name"),
        [
            ("root_with_parent", "s.false_root.json", "s.leaf.json"),
            ("leaf_with_child", "s.false_root.json", "s.leaf.json"),
            ("out_of_order", "s.false_root.json", "s.leaf.json"),
            ("root_without_child", "s.false_root.json", None),
            ("parent_missing", "s.stray.json", "s.gone.json"),
            ("unranked", "s.stray.json", None),
        ],
    )


def test_load_order_drift_detects_added_removed_moved_and_renumbered_tables(
    spark, tmp_path
):
    # In version 1, table 9 is isolated and 2 references 1. Version 2 drops 9 and adds 3, which references 2.
    old_version = build.version(1)
    new_version = build.version(2)
    data_dir = build.write_data_folder(
        tmp_path,
        sys_tables=[
            build.table(version, table_id, f"t{table_id}")
            for version, table_ids in [
                (old_version, (1, 2, 9)),
                (new_version, (1, 2, 3)),
            ]
            for table_id in table_ids
        ],
        sys_indexes=[build.primary_key(old_version, 9)],
        sys_foreign_key_columns=[
            build.foreign_key(version, child, child, child - 1)
            for version, child in [(old_version, 2), (new_version, 2), (new_version, 3)]
        ],
    )
    assert_same_rows(
        ordering.load_order_drift(spark, data_dir).drop("database_id", "version_no"),
        [
            (9, "left", -1, None, None, None, 1, None),
            (1, "renumbered", 1, 1, None, None, 2, 1),
            (2, "moved", 2, 3, None, 1, 3, 2),
            (3, "entered", None, 999, None, None, None, 3),
        ],
    )


def test_rollout_builds_parents_first_then_drops_children_first(spark, tmp_path):
    # Table name -> (action, rank, expected step, expected step size).
    tables = {
        "unranked": ("Added", None, 1, 1),
        "parent": ("Changed", 2, 2, 2),
        "peer": ("Added", 2, 2, 2),
        "child": ("Added", 7, 3, 1),
        "old_child": ("Deleted", 7, 4, 1),
        "old_parent": ("Deleted", 1, 5, 1),
        "old_unranked": ("Deleted", None, 6, 1),
    }
    raw_lines = [
        build.log_line(f"[s].[{name}].[c]", spec[0], TableHierarchy=spec[1])
        for name, spec in tables.items()
    ]
    raw_lines.append(build.log_line("[s].[untouched].[c]", "Unchanged"))
    data_dir = build.write_data_folder(
        tmp_path, log_lines=build.lines(build.version(1), raw_lines)
    )
    steps_df = logs.change_rollout_order(spark, data_dir).drop(
        "database_id", "version_no"
    )
    assert_same_rows(
        steps_df, [(f"[s].[{name}]", *spec) for name, spec in tables.items()]
    )
