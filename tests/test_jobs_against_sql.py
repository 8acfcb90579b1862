"""Test every job expressible in SQL against its reference query, using the sample and edge-case fleets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from driftmap.plans import (
    catalog,
    catalog_sql,
    drift,
    drift_sql,
    dumps,
    dumps_sql,
    insights,
    insights_sql,
    logs,
    logs_sql,
    ordering,
    ordering_sql,
    snapshots,
    snapshots_sql,
)
from tests.oracle import assert_matches_sql

SQL_BY_JOB = {
    catalog.scan_catalog: catalog_sql.SCAN_CATALOG,
    catalog.catalog_orphan_check: catalog_sql.CATALOG_ORPHAN_CHECK,
    catalog.filter_scope: catalog_sql.FILTER_SCOPE,
    catalog.describe_columns: catalog_sql.DESCRIBE_COLUMNS,
    catalog.flag_primary_keys: catalog_sql.FLAG_PRIMARY_KEYS,
    catalog.resolve_column_keys: catalog_sql.RESOLVE_COLUMN_KEYS,
    catalog.resolve_foreign_keys: catalog_sql.RESOLVE_FOREIGN_KEYS,
    catalog.collect_column_properties: catalog_sql.COLLECT_COLUMN_PROPERTIES,
    catalog.column_catalog: catalog_sql.COLUMN_CATALOG,
    catalog.column_fingerprint: catalog_sql.COLUMN_FINGERPRINT,
    catalog.nest_table_documents: catalog_sql.SCHEMA_DOCUMENTS,
    catalog.schema_metadata_extract: catalog_sql.SCHEMA_DOCUMENTS,
    catalog.renames_by_id: catalog_sql.RENAMES_BY_ID,
    catalog.current_catalog_merge: catalog_sql.CURRENT_CATALOG_MERGE,
    ordering.schema_priorities: ordering_sql.SCHEMA_PRIORITIES,
    ordering.dependency_edges: ordering_sql.DEPENDENCY_EDGES,
    ordering.dependency_edge_drift: ordering_sql.DEPENDENCY_EDGE_DRIFT,
    ordering.table_roles: ordering_sql.TABLE_ROLES,
    ordering.isolated_tables: ordering_sql.ISOLATED_TABLES,
    ordering.self_referencing_tables: ordering_sql.SELF_REFERENCING_TABLES,
    ordering.root_tables: ordering_sql.ROOT_TABLES,
    ordering.leaf_tables: ordering_sql.LEAF_TABLES,
    ordering.root_only_leaves: ordering_sql.ROOT_ONLY_LEAVES,
    ordering.mid_level_edges: ordering_sql.MID_LEVEL_EDGES,
    ordering.mid_levels: ordering_sql.MID_LEVELS,
    ordering.unplaced_tables: ordering_sql.UNPLACED_TABLES,
    ordering.fallback_levels: ordering_sql.FALLBACK_LEVELS,
    ordering.assign_sections: ordering_sql.ASSIGN_SECTIONS,
    ordering.load_order: ordering_sql.LOAD_ORDER,
    ordering.load_order_documents: ordering_sql.HIERARCHY_DOCUMENTS,
    ordering.table_sequence_export: ordering_sql.HIERARCHY_DOCUMENTS,
    ordering.audit_load_order: ordering_sql.AUDIT_LOAD_ORDER,
    ordering.load_order_drift: ordering_sql.LOAD_ORDER_DRIFT,
    ordering.dependency_cycles: ordering_sql.DEPENDENCY_CYCLES,
    ordering.cycle_safe_load_waves: ordering_sql.CYCLE_SAFE_LOAD_WAVES,
    ordering.independent_table_groups: ordering_sql.INDEPENDENT_TABLE_GROUPS,
    ordering.table_prerequisites: ordering_sql.TABLE_PREREQUISITES,
    ordering.change_impact: ordering_sql.CHANGE_IMPACT,
    dumps.extract_dump_payload: dumps_sql.EXTRACT_DUMP_PAYLOAD,
    dumps.parse_dump_documents: dumps_sql.PARSE_DUMP_DOCUMENTS,
    dumps.dump_split: dumps_sql.DUMP_SPLIT,
    dumps.dump_snapshot_build: dumps_sql.DUMP_SNAPSHOT_BUILD,
    dumps.quarantine_rejects: dumps_sql.QUARANTINE_REJECTS,
    snapshots.dedupe_last_wins: snapshots_sql.DEDUPE_LAST_WINS,
    snapshots.flatten_columns: snapshots_sql.FLATTEN_COLUMNS,
    snapshots.audit_stored_order: snapshots_sql.AUDIT_STORED_ORDER,
    snapshots.three_way_schema_merge: snapshots_sql.THREE_WAY_SCHEMA_MERGE,
    snapshots.match_snapshots: snapshots_sql.MATCH_SNAPSHOTS,
    snapshots.changed_attributes: snapshots_sql.CHANGED_ATTRIBUTES,
    snapshots.change_log: snapshots_sql.CHANGE_LOG,
    snapshots.classify_tables: snapshots_sql.CLASSIFY_TABLES,
    snapshots.drift_between_dates: snapshots_sql.DRIFT_BETWEEN_DATES,
    snapshots.baseline_drift: snapshots_sql.BASELINE_DRIFT,
    snapshots.column_history: snapshots_sql.COLUMN_HISTORY,
    snapshots.breaking_changes: snapshots_sql.BREAKING_CHANGES,
    snapshots.type_transition_counts: snapshots_sql.TYPE_TRANSITION_COUNTS,
    snapshots.column_rename_candidates: snapshots_sql.COLUMN_RENAME_CANDIDATES,
    snapshots.table_rename_candidates: snapshots_sql.TABLE_RENAME_CANDIDATES,
    logs.read_change_log: logs_sql.READ_CHANGE_LOG,
    logs.detailed_summary: logs_sql.DETAILED_SUMMARY,
    logs.consolidated_summary: logs_sql.CONSOLIDATED_SUMMARY,
    logs.table_change_counts: logs_sql.TABLE_CHANGE_COUNTS,
    logs.column_change_counts: logs_sql.COLUMN_CHANGE_COUNTS,
    logs.attribute_change_counts: logs_sql.ATTRIBUTE_CHANGE_COUNTS,
    logs.change_rollout_order: logs_sql.CHANGE_ROLLOUT_ORDER,
    logs.changed_attribute_frequency: logs_sql.CHANGED_ATTRIBUTE_FREQUENCY,
    logs.server_drift_by_month: logs_sql.SERVER_DRIFT_BY_MONTH,
    logs.table_churn_ranking: logs_sql.TABLE_CHURN_RANKING,
    drift.schema_drift_report: drift_sql.SCHEMA_DRIFT_REPORT,
    drift.catalog_drift_report: drift_sql.CATALOG_DRIFT_REPORT,
    drift.chained_drift_report: drift_sql.CHAINED_DRIFT_REPORT,
    drift.snapshot_drift_report: drift_sql.SNAPSHOT_DRIFT_REPORT,
    drift.attach_load_order: drift_sql.ATTACH_LOAD_ORDER,
    insights.similar_tables: insights_sql.SIMILAR_TABLES,
    insights.similar_databases: insights_sql.SIMILAR_DATABASES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, fleet_dir):
    """Yield a comparison future per selected job. Run concurrently, since one alone leaves most cores idle."""

    def compare_with_sql(job):
        assert_matches_sql(job(spark, fleet_dir), SQL_BY_JOB[job], fleet_dir)

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
