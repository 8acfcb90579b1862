"""Test that tables with evolved schemas or partition layouts are read without data loss."""

import os
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from driftmap.operators.lake import LakeModel
from driftmap.plans import lake
from driftmap.sources.lake import Lake
from tests.builders import save_parquet as save
from tests.mounts import get_viewfs_uri, disable_pyarrow_access
from tests.oracle import assert_same_rows

WHOLE = "<Not Applicable>"
BEYOND_DOUBLE = 2**53 + 1


def test_type_widening_preserves_all_values(spark, tmp_path):
    old_data = {
        "ID": pa.array([1], pa.int32()),
        "price": [BEYOND_DOUBLE],
        "at": [date(2024, 1, 31)],
        "post.code": [7],
        "box": [{"width": 1}],
        "gone": ["x"],
    }
    new_data = {
        "id": [BEYOND_DOUBLE],
        "price": [Decimal("0.25")],
        "at": [datetime(2025, 1, 31, 9)],
        "post.code": ["07a"],
        "box": [{"width": 2, "depth": 3}],
    }
    save(old_path := tmp_path / "t" / "shelf=01" / "a.parquet", old_data)
    save(tmp_path / "t" / "shelf=top" / "a.parquet", new_data)
    os.utime(old_path, (1, 1))

    df = Lake(spark, str(tmp_path)).read("t")
    assert df.dtypes == [
        ("id", "bigint"),
        ("price", "decimal(21,2)"),
        ("at", "timestamp_ntz"),
        ("post.code", "string"),
        ("box", "struct<depth:bigint,width:bigint>"),
        ("shelf", "string"),
        ("gone", "string"),
    ]
    assert sorted(df.collect()) == [
        (1, BEYOND_DOUBLE, datetime(2024, 1, 31), "7", (None, 1), "01", "x"),
        (
            BEYOND_DOUBLE,
            Decimal("0.25"),
            datetime(2025, 1, 31, 9),
            "07a",
            (3, 2),
            "top",
            None,
        ),
    ]


@pytest.mark.parametrize(
    "is_direct", [True, False], ids=["footers by tasks", "footers by Spark"]
)
def test_reads_mixed_partition_layouts_without_shuffle(
    spark, tmp_path, monkeypatch, capsys, is_direct
):
    partition_values = {
        "": (None, None),
        "late [1]": (None, None),
        "year=1": (1, None),
        "year=1/again": (1, None),
        "year=2/month=3": (2, 3),
        "year=__HIVE_DEFAULT_PARTITION__/month=4": (None, 4),
        "month=5/year=3": (3, 5),
        "import/year=4": (4, None),
        "year=5/import/month=06": (5, 6),
    }
    for folder in partition_values:
        save(tmp_path / "t" / folder / "a.parquet", {"folder": [folder]})
    (tmp_path / "t" / "README").write_text("no table")
    if not is_direct:
        disable_pyarrow_access(monkeypatch)

    df = (
        Lake(spark, get_viewfs_uri(spark, tmp_path))
        .read("t")
        .select("folder", "year", "month")
    )
    assert_same_rows(
        df, [(folder, *values) for folder, values in partition_values.items()]
    )
    df.filter("year = 2").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "Exchange" not in plan


def test_reconciles_mixed_layout_lake_with_compacted_copy(spark, tmp_path):
    int32_ids = pa.array([1, 2], pa.int32())
    save(
        tmp_path / "old" / "t" / "a.parquet",
        {"id": int32_ids, "v": ["a", "b"], "year": [1, 1]},
    )
    save(tmp_path / "old" / "t" / "year=2" / "a.parquet", {"id": [3], "v": ["c"]})
    save(
        tmp_path / "new" / "t.parquet", {"id": [1, 3], "v": ["a", "C"], "year": [1, 2]}
    )
    save(tmp_path / "old" / "bag" / "a.parquet", {"x": [1]})
    save(tmp_path / "old" / "bag" / "late" / "a.parquet", {"x": [2]})
    save(tmp_path / "new" / "bag.parquet", {"x": [1]})

    model = LakeModel(primary_keys={"t": ["id"]})
    summary_df = lake.lake_data_reconciliation(
        spark, f"{tmp_path}/new", f"{tmp_path}/old", model=model
    )
    expected = [
        ("bag", WHOLE, "Changed", 0, 1, 0, 1),
        ("t", WHOLE, "Changed", 0, 1, 1, 1),
        ("t", "v", "Changed", 0, 1, 1, 1),
        ("t", "year", "Changed", 0, 1, 0, 2),
    ]
    assert_same_rows(summary_df, expected)
