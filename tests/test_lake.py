"""Test scanning, comparing and copying Parquet lakes."""

import json
import os
from datetime import datetime
from graphlib import CycleError
from pathlib import Path

import pyarrow as pa
import pytest

from driftmap.errors import InvalidInputError
from driftmap.operators.lake import ForeignKey, LakeModel
from driftmap.plans import lake
from driftmap.sources.lake import scan_lake
from driftmap.sources.tables import read_table
from tests.builders import save_parquet as save
from tests.oracle import assert_same_rows


def test_sample_lake_catalog_matches_spark_schemas(spark, sample_dir):
    declared_keys = {
        "primary_keys": {"orders": ["o_orderkey"], "labels": ["doc_id"]},
        "foreign_keys": [
            {
                "table": "orders",
                "column": "o_custkey",
                "parent": "customer",
                "parent_column": "c_custkey",
            },
            {
                "table": "labels",
                "column": "doc_id",
                "parent": "documents",
                "parent_column": "doc_id",
            },
        ],
    }
    catalog = lake.scan_lake_schemas(
        spark, sample_dir, LakeModel.from_json(json.dumps(declared_keys))
    ).collect()
    expected = [
        (table, name, position, data_type)
        for table in (path.stem for path in Path(sample_dir).glob("*.parquet"))
        for position, (name, data_type) in enumerate(
            read_table(spark, sample_dir, table).dtypes, start=1
        )
    ]
    assert_same_rows([row[:4] for row in catalog], expected)
    keys = {row[:2]: (row.is_unique, row.referenced_table_name) for row in catalog}
    assert keys["orders", "o_orderkey"] == ("YES", "<Primary Key>")
    assert keys["orders", "o_custkey"] == ("NO", "customer")
    assert keys["labels", "doc_id"] == ("YES", "documents")
    assert keys["events", "event_id"] == ("NO", None)


def test_scan_uses_schema_of_latest_file_even_if_empty(spark, tmp_path):
    latest_schema = pa.schema(
        [pa.field("id", pa.int32(), nullable=False), pa.field("note", pa.string())]
    )
    save(tmp_path / "t" / "day=1" / "a.parquet", latest_schema.empty_table())
    save(tmp_path / "t" / "day=2" / "z.parquet", {"id": [1]})
    os.utime(tmp_path / "t" / "day=2" / "z.parquet", (0, 0))
    expected = [
        ("t", "id", 1, "int", "NO"),
        ("t", "note", 2, "string", "YES"),
        ("t", "day", 3, "int", "YES"),
    ]
    assert_same_rows(scan_lake(spark, str(tmp_path)), expected)
    with pytest.raises(InvalidInputError, match="absent"):
        scan_lake(spark, str(tmp_path), ["t", "absent"])


def test_uncommon_parquet_types_match_spark_type_names(spark, tmp_path):
    columns = {
        "small": pa.array([1], pa.uint8()),
        "coded": pa.array(["a"]).dictionary_encode(),
        "nested": [{"a": [1.5]}],
        "legacy": [datetime(2024, 1, 1)],
    }
    save(tmp_path / "arrow.parquet", columns, use_deprecated_int96_timestamps=True)
    spark.sql("SELECT now() AS at, map('a', 1.5) AS pairs").write.parquet(
        f"{tmp_path}/spark.parquet"
    )
    expected = [
        field
        for name in ("arrow", "spark")
        for field in read_table(spark, str(tmp_path), name).dtypes
    ]
    assert_same_rows(
        scan_lake(spark, str(tmp_path)).select("column_name", "data_type"), expected
    )


def test_compares_lakes_by_column_name_position_and_type(spark, tmp_path):
    save(tmp_path / "old" / "t.parquet", {"id": [1], "gone": [1], "moved": [1]})
    save(tmp_path / "new" / "T.parquet", {"ID": [2], "moved": ["a"]})
    save(tmp_path / "new" / "born.parquet", {"id": [1]})
    assert_same_rows(
        lake.compare_lakes(
            spark, f"{tmp_path}/new", f"{tmp_path}/old", f"{tmp_path}/out"
        ),
        [
            ("T", "ID", "Unchanged", None, "Changed"),
            ("t", "gone", "Deleted", None, "Changed"),
            ("T", "moved", "Changed", "[column_order], [data_type]", "Changed"),
            ("born", "id", "Added", None, "Added"),
        ],
    )
    reports = {path.name.split("_")[0] for path in (tmp_path / "out").glob("*_*_*")}
    assert reports == {"ComparisonLog", "Summary", "DetailedSummary"}


def test_copy_cascades_rejections_to_child_tables(spark, tmp_path):
    save(tmp_path / "shop.parquet", {"id": [1, 1]})
    save(tmp_path / "sale.parquet", {"id": [10, 11, 12], "shop": [1, 2, None]})
    save(
        tmp_path / "item.parquet",
        {"sale": [10, 10, 11, 12, 11], "shop": [1, 1, 1, None, 3]},
    )
    relationships = [("item", "sale"), ("item", "shop"), ("sale", "shop")]
    model = LakeModel(
        foreign_keys=[
            ForeignKey(table, parent, parent, "id") for table, parent in relationships
        ]
    )
    counts_df = lake.copy_lake(spark, str(tmp_path), f"{tmp_path}/out", model)
    assert_same_rows(
        counts_df, [("shop", 1, 2, 0), ("sale", 2, 2, 1), ("item", 3, 3, 2)]
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out", "item"), [(10, 1), (10, 1), (12, None)]
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/_rejected", "item"),
        [
            (11, 1, ["item.sale -> sale.id"]),
            (11, 3, ["item.sale -> sale.id", "item.shop -> shop.id"]),
        ],
    )


def test_circular_foreign_keys_raise_cycle_error():
    model = LakeModel(
        foreign_keys=[
            ForeignKey("a", "b_id", "b", "id"),
            ForeignKey("b", "a_id", "a", "id"),
        ]
    )
    with pytest.raises(CycleError):
        model.load_waves()


def test_scan_accepts_extensionless_files_and_rejects_requested_table_without_data_files(
    spark, tmp_path
):
    save(tmp_path / "t" / "000000_0", {"id": [1]})
    save(tmp_path / "t" / "_temporary" / "newer.parquet", {"unfinished": [1]})
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "readme.txt").write_text("no table")
    assert_same_rows(
        lake.scan_lake_schemas(spark, str(tmp_path)).select(
            "table_name", "column_name"
        ),
        [("t", "id")],
    )
    with pytest.raises(InvalidInputError, match="notes"):
        scan_lake(spark, str(tmp_path), ["t", "notes"])


def test_copy_cascades_rejections_within_self_referencing_table(spark, tmp_path):
    save(tmp_path / "in" / "unit.parquet", {"id": [1]})
    staff = {
        "id": [1, 2, 3, 4, 5, 6, 7],
        "boss": [None, 3, 2, 1, 4, 5, 99],
        "unit": [1, 1, 1, 9, 1, 1, 1],
    }
    save(tmp_path / "in" / "staff.parquet", staff)
    foreign_keys = [
        ForeignKey("staff", "boss", "staff", "id"),
        ForeignKey("staff", "unit", "unit", "id"),
    ]
    counts_df = lake.copy_lake(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", LakeModel(foreign_keys=foreign_keys)
    )
    assert_same_rows(counts_df, [("unit", 1, 1, 0), ("staff", 2, 3, 4)])
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out", "staff").select("id"), [(1,), (2,), (3,)]
    )
