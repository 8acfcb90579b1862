"""Test physical plan properties that determine performance at scale but do not affect results."""

import re

import pytest

from driftmap import session
from driftmap.operators import comparison, row_diff, versions
from driftmap.operators.dumps import (
    Markers,
    ParsedDumps,
    explode_lines,
    mark_lines,
    parse_lines,
)
from driftmap.plans import catalog, logs, snapshots
from driftmap.schemas import SNAPSHOT_DOCS_SCHEMA
from driftmap.sources.tables import read_input, read_table
from tests import builders as build
from tests.scans import collect_exchanges


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan_text):
    return re.findall(r"Exchange hashpartitioning\((.*)", plan_text)


def test_scan_prunes_unused_nested_fields(spark, sample_dir, plan):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*", plan(snapshots.type_transition_counts(spark, sample_dir))
        )
    )
    assert "data_type_with_size" in read_schemas
    assert (
        "sha256_hash" not in read_schemas and "extended_properties" not in read_schemas
    )


@pytest.mark.parametrize(
    "job", [snapshots.changed_attributes, snapshots.flatten_columns]
)
def test_shuffles_once_by_file_key_and_never_by_field_key(spark, sample_dir, plan, job):
    shuffle_keys = extract_shuffle_keys(plan(job(spark, sample_dir)))
    assert sum("file_key" in key for key in shuffle_keys) == 1
    assert not any("field_key" in key for key in shuffle_keys)


@pytest.mark.parametrize(
    "match", [comparison.match_snapshots, comparison.match_all_documents]
)
def test_comparison_shuffles_documents_once_and_not_by_version(
    spark, sample_dir, configure, match
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = read_input(spark, sample_dir, "snapshot_docs")
    exchanges = collect_exchanges(
        match(documents_df, versions.successive_comparisons(documents_df))
    )
    (document_exchange,) = [
        exchange for exchange in exchanges if "full_field_name" in exchange.schema
    ]
    assert (
        "file_key" in document_exchange.keys and "version" not in document_exchange.keys
    )


def test_row_diff_with_key_check_uses_one_shuffle_and_no_sort(spark, sample_dir, plan):
    orders_df = read_table(spark, sample_dir, "orders")
    plan_text = plan(
        row_diff.TableComparison(orders_df, orders_df, ["o_orderkey"]).actions()
    )
    assert len(extract_shuffle_keys(plan_text)) == 1 and "Sort" not in plan_text


def test_unchanged_wide_rows_are_never_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_df = spark.range(50_000).selectExpr("id", "sha2(STRING(id), 512) AS wide")
    new_df = old_df.selectExpr("id", "IF(id % 1000 = 0, 'edited', wide) AS wide")
    action_exchanges = collect_exchanges(
        row_diff.TableComparison(new_df, old_df, ["id"]).actions()
    )
    report_exchanges = collect_exchanges(
        row_diff.build_diff_report(row_diff.diff_rows(new_df, old_df, ["id"]))
    )
    assert not any("string" in exchange.schema for exchange in action_exchanges)
    assert (
        100
        <= sum(
            exchange.rows
            for exchange in report_exchanges
            if "string" in exchange.schema
        )
        < 200
    )


def test_lines_are_parsed_once_without_python_udfs(spark, sample_dir, plan):
    dump_plan = plan(
        explode_lines(
            parse_lines(mark_lines(read_input(spark, sample_dir, "dump_lines")))
        )
    )
    log_plan = plan(logs.changed_attribute_frequency(spark, sample_dir))
    assert dump_plan.count("from_json(") == log_plan.count("from_csv(") == 1
    assert "Python" not in dump_plan + log_plan


def test_document_merge_uses_one_join_and_no_aggregation(
    spark, sample_dir, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(
        ParsedDumps.of(read_input(spark, sample_dir, "dump_lines")).snapshots()
    )
    assert plan_text.count("Join") == 1 and "Aggregate" not in plan_text
    assert all("line_no" in key for key in extract_shuffle_keys(plan_text))


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(logs.table_churn_ranking(spark, sample_dir)),
    )


def test_column_catalog_requires_no_broadcast_or_nested_loop_join(
    spark, sample_dir, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_text = plan(catalog.column_catalog(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_text)


def test_columns_are_not_shuffled_after_table_join(spark, sample_dir, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_lines = plan(catalog.nest_table_documents(spark, sample_dir)).splitlines()
    inline_index = next(
        i for i, line in enumerate(plan_lines) if "inline(columns" in line
    )
    assert sum("Join" in line for line in plan_lines[:inline_index]) == 3
    assert not any("Exchange" in line for line in plan_lines[:inline_index])


def test_exported_documents_are_compared_without_shuffling_their_records(
    spark, sample_dir, plan, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = read_input(spark, sample_dir, "snapshot_docs")
    shuffle_keys = extract_shuffle_keys(
        plan(
            comparison.match_all_documents(
                documents_df, versions.successive_comparisons(documents_df)
            )
        )
    )
    assert sum("file_key" in key for key in shuffle_keys) == 1 and not any(
        "field_key" in key for key in shuffle_keys
    )


def test_surplus_rows_hashes_each_row_once(spark, plan):
    new_df, old_df = (
        spark.range(start, start + 9).selectExpr("id", "STRING(id) AS text")
        for start in (0, 1)
    )
    surplus_df, *_ = row_diff.TableComparison(new_df, old_df, []).surplus_rows()
    assert plan(surplus_df).count("xxhash64(0, ") == 2


@pytest.mark.parametrize(
    "match", [comparison.match_snapshots, comparison.match_all_documents]
)
def test_partition_count_scales_with_record_count(spark, monkeypatch, match):
    monkeypatch.setattr(session, "ROWS_PER_SORT", 10, raising=False)
    records = [build.record("t", f"c{i}") for i in range(45)]
    rows = [
        build.document(build.version(version_no), version_no, "t", records)
        for version_no in (1, 2)
    ]
    documents_df = build.make_dataframe(spark, rows, SNAPSHOT_DOCS_SCHEMA)
    pairs_df = match(documents_df, versions.successive_comparisons(documents_df))
    assert pairs_df.rdd.getNumPartitions() == 9
    assert pairs_df.filter("new.full_field_name = old.full_field_name").count() == 45


def test_mark_lines_avoids_full_line_search_for_schema_end_marker(spark, plan):
    lines_df = spark.range(9).selectExpr(
        "STRING(id) AS dump_kind", "hex(id) AS line_text"
    )
    assert Markers().schema_end not in plan(mark_lines(lines_df))
