"""Evaluate model predictions on held-out databases."""

import random
from datetime import datetime

import pytest

from driftmap.operators.predictions import fit_and_score
from driftmap.plans import insights, logs
from tests import builders as build
from tests.oracle import assert_same_rows


def held_out_auc(scored_df, label_col, score_col):
    """Return the ROC AUC on held-out rows: the probability that a positive outscores a negative."""
    pdf = scored_df.toArrow().to_pandas()
    assert pdf[score_col].between(0, 1).all()
    pdf = pdf[pdf.is_held_out & pdf[label_col].notna()]
    is_positive = pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (pdf[score_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_foreign_key_suggestions_generalize_to_held_out_databases(spark, tables_root):
    scored_df = insights.foreign_key_suggestions(spark, str(tables_root / "sf0.1"))
    assert held_out_auc(scored_df, "is_declared", "score") >= 0.95


def test_change_risk_generalizes_to_held_out_databases(spark, tables_root):
    scored_df = insights.table_change_risk(spark, str(tables_root / "sf0.1"))
    assert held_out_auc(scored_df, "changed_next", "risk") >= 0.65


def test_risk_labels_use_next_version_without_leaking_into_scores(spark, tmp_path):
    modified = {"modify_date": datetime(2025, 1, 1)}

    def make_history(database_id, overrides):
        first, second, third = (
            build.version(version_no, database_id) for version_no in (1, 4, 6)
        )
        rows = [
            build.table(version, object_id, "t")
            for version in (first, third)
            for object_id in (1, 2, 3)
        ]
        return [
            *rows,
            build.table(second, 1, "t"),
            build.table(second, 2, "t", **overrides),
        ]

    tables = (
        make_history(1, modified) + make_history(5, modified) + make_history(10, {})
    )
    scored_rows = insights.table_change_risk(
        spark, build.write_data_folder(tmp_path, sys_tables=tables * 2)
    ).collect()
    labels = {
        (row.version_no, row.object_id): row.changed_next
        for row in scored_rows
        if row.database_id == 1
    }
    assert labels == {
        (1, 1): False,
        (1, 2): True,
        (1, 3): True,
        (4, 1): False,
        (4, 2): True,
    } | {(6, object_id): None for object_id in (1, 2, 3)}
    # The two held-out databases diverge only after version 1, so their version 1 scores must match.
    assert (
        len(
            {row.risk for row in scored_rows if row.is_held_out and row.version_no == 1}
        )
        == 1
    )


def test_held_out_labels_are_excluded_from_training(spark):
    training_rows = [("a", True, False), ("b", False, False)] * 5
    held_out_rows = [("a", False, True), ("b", True, True)] * 50
    examples_df = build.make_dataframe(
        spark,
        training_rows + held_out_rows,
        "word STRING, label BOOLEAN, is_held_out BOOLEAN",
    )
    scored_df = fit_and_score(examples_df, ["word"], "label", "score").where(
        "is_held_out"
    )
    assert_same_rows(
        scored_df.selectExpr("label", "score > 0.5").distinct(),
        [(False, True), (True, False)],
    )


def test_scores_default_to_one_half_without_declared_keys(spark, tmp_path):
    version = build.version(1)
    columns = [
        build.column(version, 1, 0, ""),
        build.column(version, 1, 2, "_"),
        build.column(version, 2, 1, "no table"),
    ]
    data_dir = build.write_data_folder(
        tmp_path, sys_tables=[build.table(version, 1, "t")], sys_columns=columns * 2
    )
    scored_df = insights.foreign_key_suggestions(spark, data_dir)
    assert_same_rows(
        scored_df.select("column_id", "is_declared", "score"),
        [(0, False, 0.5), (2, False, 0.5)],
    )


def test_flags_only_anomalous_releases(spark, tmp_path):
    rng = random.Random(1)
    normal_releases = [
        [rng.choice(["Added", "Changed"])] * rng.randrange(3) for _ in range(40)
    ]
    releases = dict(enumerate(normal_releases)) | {
        100: ["Deleted"] * 30,
        101: ["Changed"] * 50,
    }

    def make_log_rows(version_no, actions):
        changed_columns = "[Hierarchy]" if version_no == 101 else "[data_type]"
        padded_actions = actions + ["Unchanged"] * (50 - len(actions))
        lines = [
            build.log_line(f"[s].[t].[c{i}]", action, ChangedColumns=changed_columns)
            for i, action in enumerate(padded_actions)
        ]
        return build.lines(build.version(version_no), lines)

    rows = [row for release in releases.items() for row in make_log_rows(*release)]
    rows += build.lines(build.version(102), [build.LOG_HEADER])
    data_dir = build.write_data_folder(tmp_path, log_lines=rows)
    scored_by_version = {
        row.version_no: row for row in logs.unusual_releases(spark, data_dir).collect()
    }
    assert {
        version_no: row.reason
        for version_no, row in scored_by_version.items()
        if row.is_unusual
    } == {100: "deleted_share"}
    assert (
        scored_by_version[101].score == scored_by_version[102].score == pytest.approx(0)
    )
