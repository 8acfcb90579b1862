"""Tests for catalog exports: schema validation, document serialization and version merging."""

import base64
import gzip
import hashlib
import threading
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftmap.errors import InvalidInputError
from driftmap.operators.export import Scope
from driftmap.plans import catalog, catalog_sql, drift
from driftmap.schemas import INPUT_TABLE_SCHEMAS
from driftmap.scratch import disposable_scratch, new_scratch_path
from tests import builders as build
from tests.awkward import generate_edge_case_tables
from tests.oracle import assert_matches_sql, assert_same_rows
from tests.scans import collect_job_exchanges


def test_validation_reports_missing_table(spark, tmp_path):
    for name in set(INPUT_TABLE_SCHEMAS) - {"sys_types"}:
        pq.write_table(
            build.make_arrow_table([], INPUT_TABLE_SCHEMAS[name]),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(InvalidInputError, match="sys_types"):
        catalog.scan_catalog(spark, str(tmp_path))


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = build.write_data_folder(tmp_path)
    invalid_schema = "database_id BIGINT, version_no INT, constraint_object_id STRING"
    pq.write_table(
        build.make_arrow_table([], invalid_schema),
        tmp_path / "sys_foreign_keys.parquet",
    )
    error_pattern = "sys_foreign_keys.*constraint_object_id is string, not bigint.*foreign_key_name is missing"
    with pytest.raises(InvalidInputError, match=error_pattern):
        catalog.scan_catalog(spark, data_dir)


def test_document_serializes_to_exact_json(spark, tmp_path):
    version = build.version(1)
    owner_key = version | {"major_id": 7, "minor_id": 2}
    data_dir = build.write_data_folder(
        tmp_path,
        sys_tables=[
            build.table(
                version, 7, "a/b", modify_date=datetime(2024, 3, 10, 2, 5, 0, 120999)
            )
        ],
        sys_columns=[
            build.column(
                version,
                7,
                2,
                "🙂",
                system_type_id=9002,
                user_type_id=9002,
                max_length=-1,
            )
        ],
        sys_extended_properties=[
            owner_key | {"property_name": "b", "property_value": '\x1f"\n\\u001F'},
            owner_key | {"property_name": "a", "property_value": None},
        ],
    )
    properties_json = r'[{"property_name":"a"},{"property_name":"b","property_value":"\u001f\"\n\\u001F"}]'
    definition = f"mastera/b🙂2NVarChar(max)NONOUSER_TABLE{properties_json}".encode(
        "utf-16-le"
    )
    digest = (
        base64.b64encode(hashlib.sha256(definition).digest())
        .decode()
        .replace("/", "\\/")
    )
    assert catalog.nest_table_documents(spark, data_dir).first().table_metadata == (
        r'{"schema_name":"master","table_name":"a\/b","Columns":[{"column_name":"🙂","column_order":2,'
        '"data_type":"NVarChar","data_type_with_size":"NVarChar(max)","is_nullable":"NO","is_unique":"NO",'
        '"table_type":"USER_TABLE","referenced_schema_name":null,"referenced_table_name":null,'
        f'"referenced_column_name":null,"foreign_key_name":null,"extended_properties":{properties_json},'
        '"table_created_timestamp":"2024-01-01T12:00:00",'
        '"table_last_updated_timestamp":"2024-03-10T02:05:00.120","last_accessed_timestamp":null,'
        rf'"FullFieldName":"[master].[a\/b].[🙂]","SHA256Hash":"{digest}"}}]}}'
    )


def test_detects_rename_across_version_with_missing_tables(spark, tmp_path):
    data_dir = build.write_data_folder(
        tmp_path,
        sys_tables=[
            build.table(build.version(version_no), 1, "t") for version_no in (0, 2)
        ],
        sys_columns=[
            build.column(build.version(version_no), 1, 1, name)
            for version_no, name in enumerate("abc")
        ],
    )
    renames_df = catalog.renames_by_id(spark, data_dir).select(
        "version_no", "old_name", "new_name"
    )
    assert_same_rows(renames_df, [(2, "a", "c")])


def test_schemas_share_digest_if_and_only_if_identical(spark, fleet_dir):
    groups_df = catalog.identical_schema_groups(spark, fleet_dir)
    assert_matches_sql(
        groups_df.drop("schema_digest"), catalog_sql.SCHEMA_GROUP_MEMBERSHIP, fleet_dir
    )


def test_incremental_merge_matches_full_load_and_is_idempotent(spark, tmp_path):
    columns = generate_edge_case_tables(seed=3)["sys_columns"]
    early_dir = build.write_data_folder(
        tmp_path / "early", sys_columns=[c for c in columns if c["version_no"] < 5]
    )
    late_dir = build.write_data_folder(
        tmp_path / "late", sys_columns=[c for c in columns if c["version_no"] >= 3]
    )
    full_dir = build.write_data_folder(tmp_path / "whole", sys_columns=columns)
    for data_dir, expected_dir in [
        (early_dir, early_dir),
        (late_dir, full_dir),
        (full_dir, full_dir),
    ]:
        merged_df = catalog.current_catalog_merge(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(merged_df, catalog_sql.CURRENT_CATALOG_MERGE, expected_dir)


def test_scope_exact_names_treat_wildcards_as_literals(spark, tmp_path):
    version = build.version(1)
    data_dir = build.write_data_folder(
        tmp_path,
        sys_tables=[
            build.table(version, table_id, name)
            for table_id, name in enumerate(["Order_Line", "orderXline"])
        ],
        sys_columns=[
            build.column(version, table_id, *column)
            for table_id in (0, 1)
            for column in enumerate(["a_b", "aXb"])
        ],
    )
    columns_df = catalog.describe_columns(
        spark, data_dir, Scope(table_names=["order_line"], column_names=["A_B"])
    )
    assert_same_rows(
        columns_df.select("table_name", "column_name"), [("Order_Line", "a_b")]
    )


def test_incremental_run_compares_new_versions_with_adjacent_stored_versions(
    spark, tmp_path
):
    def run_incremental(*versions):
        data_dir = build.write_data_folder(
            tmp_path / str(versions),
            sys_tables=[
                build.table(build.version(version_no), 1, "t")
                for version_no in versions
            ],
            sys_columns=[
                build.column(build.version(version_no), 1, version_no // 3, "c")
                for version_no in versions
            ],
        )
        log_df = drift.catalog_drift_report(
            spark, data_dir, f"{tmp_path}/out", only_new=True
        )
        return log_df.select("version_no", "Action")

    assert_same_rows(run_incremental(1, 2, 4), [(2, "Unchanged"), (4, "Changed")])
    assert_same_rows(run_incremental(1, 3), [(3, "Changed"), (4, "Unchanged")])


def write_wide_tables(data_dir, n_tables, n_columns, versions=(1,), **extra_tables):
    tables = [
        (build.version(version_no), table_id)
        for version_no in versions
        for table_id in range(n_tables)
    ]
    return build.write_data_folder(
        data_dir,
        sys_tables=[
            build.table(version, table_id, f"t{table_id}")
            for version, table_id in tables
        ],
        sys_columns=[
            build.column(*table, n, f"c{n}")
            for table in tables
            for n in range(n_columns)
        ],
        **extra_tables,
    )


def test_schema_dumps_are_gzip_compressed_by_default(spark, tmp_path):
    data_dir = write_wide_tables(tmp_path, 3, 50)

    def extract_dump_bytes(name, **options):
        catalog.schema_metadata_extract(
            spark, data_dir, f"{tmp_path}/{name}", **options
        )
        return b"".join(
            part.read_bytes() for part in sorted((tmp_path / name).rglob("part-*"))
        )

    compressed = extract_dump_bytes("packed")
    uncompressed = extract_dump_bytes("text", uncompressed=True)
    assert (
        gzip.decompress(compressed) == uncompressed and uncompressed.count(b"\n") == 3
    )
    assert len(compressed) < len(uncompressed) / 5


def test_chained_jobs_leave_no_documents_in_scratch_dir(spark, tmp_path):
    data_dir = write_wide_tables(
        tmp_path, 1, 2, (1, 2), sys_indexes=[build.primary_key(build.version(1), 0)]
    )
    with disposable_scratch(spark):
        drift.chained_drift_report(spark, data_dir, f"{tmp_path}/out")
        scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
        scratch_cols = {
            name
            for part in scratch_dir.rglob("part-*.parquet")
            for name in pq.read_schema(part).names
        }
    assert "ChangeType" in scratch_cols and not scratch_cols & {
        "table_metadata",
        "table_hierarchy",
        "column_list",
    }


def test_documents_are_shuffled_only_for_write_and_comparison(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cyclic_keys = [
        build.foreign_key(build.version(version_no), n, n, 1 - n)
        for version_no in (1, 2)
        for n in (0, 1)
    ]
    data_dir = write_wide_tables(
        tmp_path, 2, 2, (1, 2), sys_foreign_key_columns=cyclic_keys
    )
    shuffles = collect_job_exchanges(
        lambda: drift.catalog_drift_report(spark, data_dir)
    )
    assert sum("column_list" in shuffle.schema for shuffle in shuffles) == 2


def test_column_counts_and_load_order_are_computed_concurrently(
    spark, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=20)

    def wrap_with_barrier(func):
        def wrapper(arg):
            barrier.wait()
            return func(arg)

        return wrapper

    for name in ("stage", "load_order"):
        monkeypatch.setattr(drift, name, wrap_with_barrier(getattr(drift, name)))
    data_dir = write_wide_tables(
        tmp_path, 2, 3, sys_indexes=[build.primary_key(build.version(1), 0)]
    )
    ranked_df = drift.attach_load_order(spark, data_dir)
    assert_same_rows(
        ranked_df.select("object_id", "column_count", "hierarchy"),
        [(0, 3, 1), (1, 3, None)],
    )


def test_merge_shuffles_exported_columns_at_most_twice(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = write_wide_tables(tmp_path, 2, 10, versions=range(50))
    shuffles = collect_job_exchanges(
        lambda: catalog.current_catalog_merge(spark, data_dir)
    )
    assert (
        sum(shuffle.rows for shuffle in shuffles if "column_name" in shuffle.schema)
        < 2 * 1000 + 200
    )


def test_orphan_check_does_not_shuffle_valid_columns(spark, tmp_path):
    target_ids = [0, 63, 64, 499, 500, 512, -1, None]
    foreign_keys = [
        build.foreign_key(build.version(1), 1, 0, 1, referenced_column_id=target)
        for target in target_ids
    ]
    data_dir = write_wide_tables(
        tmp_path, 2, 500, sys_foreign_key_columns=foreign_keys * 2
    )
    shuffles = collect_job_exchanges(
        lambda: catalog.catalog_orphan_check(spark, data_dir)
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 200
    counts_df = catalog.catalog_orphan_check(spark, data_dir).select(
        "rule", "row_count"
    )
    assert_same_rows(
        counts_df, [("key_without_name", 8), ("key_without_target_column", 4)]
    )


def test_columns_are_partitioned_by_table_without_coalescing(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    foreign_keys = [build.foreign_key(build.version(1), 1, 0, 1)]
    data_dir = write_wide_tables(tmp_path, 20, 10, sys_foreign_key_columns=foreign_keys)
    documents_df = catalog.nest_table_documents(spark, data_dir)
    shuffles = collect_job_exchanges(lambda: documents_df)
    assert not any(
        "column_id" in shuffle.keys for shuffle in shuffles if shuffle.rows >= 200
    )
    assert documents_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
