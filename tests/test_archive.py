"""Tests for resuming a fleet-wide comparison."""

import pytest

from driftmap.plans import drift, drift_sql, snapshots_sql
from driftmap.sources.archive import ComparisonArchive
from driftmap.sources.output import OutputFolder
from tests import builders as build
from tests.oracle import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at_publication


@pytest.mark.parametrize(
    "stop", [3, 4], ids=["before_a_log", "between_a_log_and_its_record"]
)
def test_resume_completes_failed_run_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop
):
    archive = ComparisonArchive(OutputFolder(spark, str(tmp_path)))
    with stopped_at_publication(stop):
        drift.resume_comparisons(spark, awkward_dir, str(tmp_path), installments=2)
    first_run_rows = archive.action_counts().collect()

    counts_df = drift.resume_comparisons(
        spark, awkward_dir, str(tmp_path), installments=1
    )
    assert 0 < len(first_run_rows) < counts_df.count()
    assert_same_rows(counts_df.filter("finished_in_run = 1"), first_run_rows)
    assert_matches_sql(
        counts_df.drop("finished_in_run"), drift_sql.COMPARISON_COUNTS, awkward_dir
    )
    assert_matches_sql(archive.logs.read(), snapshots_sql.CHANGE_LOG, awkward_dir)

    files_before = set(tmp_path.rglob("*"))
    drift.resume_comparisons(spark, awkward_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


def test_late_arriving_version_recomputes_only_affected_comparison(spark, tmp_path):
    def run_comparisons(*versions):
        documents = [
            build.document(build.version(n), n, "t", [build.record("t", f"c{n}")])
            for n in versions
        ]
        data_dir = build.write_data_folder(
            tmp_path / str(len(versions)), snapshot_docs=documents
        )
        return drift.resume_comparisons(
            spark, data_dir, f"{tmp_path}/out", installments=1
        )

    run_comparisons(1, 3, 4)
    assert_same_rows(
        run_comparisons(1, 2, 3, 4).select(
            "version_no", "previous_version_no", "deleted", "finished_in_run"
        ),
        [(2, 1, 1, 2), (3, 2, 1, 2), (4, 3, 1, 1)],
    )
