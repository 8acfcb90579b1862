"""Tests for change detection, with hand-computed expected results."""

from datetime import datetime

import pytest

from driftmap.operators import evolution
from driftmap.operators.comparison import (
    build_change_log,
    match_any_versions,
    match_snapshots,
)
from driftmap.operators.versions import successive_comparisons
from driftmap.schemas import COMPARISON_FIELDS, SNAPSHOT_DOCS_SCHEMA
from tests import builders as build
from tests.oracle import assert_same_rows


def make_extended_properties(*pairs):
    return {
        "extended_properties": [
            {"property_name": n, "property_value": v} for n, v in pairs
        ]
    }


def make_type_fields(type_with_size):
    return {
        "data_type": type_with_size.split("(")[0],
        "data_type_with_size": type_with_size,
    }


def make_version_pair(spark, cases, new_hierarchy=1):
    """Build two versions of a single-column table per case, using the case's old and new fields."""
    documents = [
        build.document(
            build.version(version_idx + 1),
            2 * case_idx + version_idx,
            name,
            [build.record(name, "c", **case[version_idx])],
            hierarchy=new_hierarchy if version_idx else 1,
        )
        for case_idx, (name, case) in enumerate(cases.items())
        for version_idx in (0, 1)
    ]
    return build.make_dataframe(spark, documents, SNAPSHOT_DOCS_SCHEMA)


def log_of(documents_df, ignore=()):
    return build_change_log(
        match_snapshots(documents_df, successive_comparisons(documents_df)), ignore
    )


def test_attribute_change_detection_rules(spark):
    cases = {
        "timestamps": ({}, {"last_accessed_timestamp": datetime(2025, 1, 1)}, None),
        "name_case": ({}, {"column_name": "C", "sha256_hash": "Other"}, "[SHA256Hash]"),
        "hash_case": ({}, {"sha256_hash": "HASH"}, None),
        "hash_lost": ({}, {"sha256_hash": None}, "[SHA256Hash]"),
        "no_hashes": ({"sha256_hash": ""}, {"sha256_hash": None}, None),
        "same_hash": (
            {},
            make_type_fields("bigint"),
            "[data_type], [data_type_with_size]",
        ),
        "padding": ({}, {"is_nullable": "YES "}, "[is_nullable]"),
        "null_or_empty": ({}, {"foreign_key_name": ""}, "[foreign_key_name]"),
        "notes_reordered": (
            make_extended_properties(("a", "x"), ("b", None)),
            make_extended_properties(("B", None), ("a", "X"), ("a", "x")),
            None,
        ),
        "no_notes": ({}, make_extended_properties(), None),
        "note_emptied": (
            make_extended_properties(("a", None)),
            make_extended_properties(("a", "")),
            "[extended_properties]",
        ),
    }
    assert_same_rows(
        log_of(make_version_pair(spark, cases)).select(
            "FileName", "Action", "ChangedColumns"
        ),
        [
            (f"s.{name}.json", "Changed" if case[2] else "Unchanged", case[2])
            for name, case in cases.items()
        ],
    )


def test_hierarchy_change_is_reported_unless_ignored(spark):
    documents_df = make_version_pair(spark, {"t": ({}, {})}, new_hierarchy=None)
    row = log_of(documents_df).first()
    assert (row.AdditionalRemark, row.TableHierarchy) == (
        "Differences detected in columns: Hierarchy",
        None,
    )
    assert (
        log_of(documents_df, ignore=["Hierarchy"]).first().AdditionalRemark
        == "No changes detected"
    )
    with pytest.raises(ValueError, match="Rank"):
        log_of(documents_df, ignore=["Rank"])


def test_rename_is_logged_as_deletion_and_addition(spark):
    log_df = log_of(
        make_version_pair(
            spark, {"t": ({}, {"full_field_name": "[s].[t].[d]"})}, new_hierarchy=2
        )
    )
    selected_cols = [
        "FullFieldName",
        "SHA256Hash_from_n",
        "SHA256Hash_from_n_minus_1",
        "AdditionalRemark",
    ]
    assert_same_rows(
        log_df.select(*selected_cols, "TableHierarchy"),
        [
            ("[s].[t].[c]", "Missing", "hash", "Deleted from version (n-1)", 1),
            ("[s].[t].[d]", "hash", "Missing", "Added in version (n)", 2),
        ],
    )


def test_detects_type_narrowing(spark):
    type_changes = [
        ("varchar(100)", "varchar(20)", True),
        ("varchar(20)", "varchar(100)", False),
        ("varchar(MAX)", "varchar(8000)", True),
        ("varchar(8000)", "varchar(max)", False),
        ("decimal(10,2)", "decimal(10,4)", True),
        ("decimal(10,2)", "decimal(12,1)", True),
        ("decimal(10,2)", "decimal(12,4)", False),
        ("decimal(10,2)", "decimal(5)", False),
        ("varchar(10)", "varchar", False),
    ]
    cases = {
        str(i): (make_type_fields(old), make_type_fields(new))
        for i, (old, new, _) in enumerate(type_changes)
    }
    assert_same_rows(
        evolution.detect_breaking_changes(make_version_pair(spark, cases)).select(
            "file_name", "rule"
        ),
        [
            (f"s.{i}.json", "narrowed")
            for i, change in enumerate(type_changes)
            if change[2]
        ],
    )


def test_overlapping_comparisons_require_match_any_versions(spark):
    documents = [
        build.document(build.version(n), n, "t", [build.record("t", "c")])
        for n in (1, 2, 3)
    ]
    documents = build.make_dataframe(spark, documents, SNAPSHOT_DOCS_SCHEMA)
    comparisons_df = build.make_dataframe(
        spark, [(1, 2, 1, 1), (1, 3, 1, 1)], COMPARISON_FIELDS
    )
    pairs_df = match_any_versions(documents, comparisons_df)
    assert_same_rows(pairs_df.select("new.write_id", "old.write_id"), [(2, 1), (3, 1)])
    with pytest.raises(Exception, match="overlap in time"):
        match_snapshots(documents, comparisons_df).collect()
