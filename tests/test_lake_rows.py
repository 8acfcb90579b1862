"""Test row-level lake jobs: data reconciliation and key discovery."""

from datetime import datetime
from fractions import Fraction

import pyarrow as pa
import pytest

from driftmap.errors import InvalidInputError
from driftmap.operators.lake import ForeignKey, LakeModel
from driftmap.plans import lake, lake_sql
from driftmap.sources.tables import read_table
from tests.builders import save_parquet as save
from tests.oracle import assert_matches_sql, assert_same_rows, read_report_rows

RUN_TIME = datetime(2025, 1, 1)
STAMP = "20250101_000000"
WHOLE, NAN = "<Not Applicable>", float("nan")
EMPTY_TABLE = pa.schema({"id": pa.int64()}).empty_table()


def test_reconciles_lakes_by_table_and_column(spark, tmp_path):
    save(
        tmp_path / "old" / "t.parquet",
        {"id": [1, 2, 3], "v": ["a", "b", "c"], "at": [1, 1, 1], "y": [7] * 3},
    )
    save(
        tmp_path / "new" / "t" / "y=7" / "a.parquet",
        {"id": [2, 3, 4], "v": ["B", "c", "d"], "at": [2, 2, 2]},
    )
    save(tmp_path / "old" / "bag.parquet", {"x": [NAN, NAN, None, 0.0, 1.0]})
    save(tmp_path / "new" / "bag.parquet", {"x": [NAN, None, -0.0, 2.0, 2.0]})
    save(tmp_path / "old" / "gone.parquet", {"id": [1]})
    save(tmp_path / "new" / "empty.parquet", EMPTY_TABLE)
    model = LakeModel(primary_keys={"t": ["id"], "gone": ["id"]})
    paths = [f"{tmp_path}/{name}" for name in ("new", "old", "out")]

    summary_df = lake.lake_data_reconciliation(
        spark, *paths, RUN_TIME, model, ignore=["t.at", "other.x"]
    )
    expected = [
        ("bag", WHOLE, "Changed", 2, 2, 0, 3),
        ("empty", WHOLE, "Unchanged", 0, 0, 0, 0),
        ("gone", WHOLE, "Deleted", 0, 1, 0, 0),
        ("t", WHOLE, "Changed", 1, 1, 1, 1),
        ("t", "v", "Changed", 1, 1, 1, 1),
        ("t", "y", "Changed", 1, 1, 0, 2),
    ]
    assert_same_rows(summary_df, expected)
    report_rows = read_report_rows(tmp_path / "out" / f"Reconciliation_{STAMP}")
    assert [tuple(row.values()) for row in report_rows] == [
        tuple(map(str, row)) for row in expected
    ]
    keyed_df, unkeyed_df = (
        read_table(spark, f"{tmp_path}/out/Differences_{STAMP}", name)
        for name in ("t", "bag")
    )
    assert_same_rows(
        keyed_df.select("key.id", "action", "old.v", "new.v"),
        [(1, "Deleted", "a", None), (2, "Changed", "b", "B"), (4, "Added", None, "d")],
    )
    assert_same_rows(
        unkeyed_df.select("action", "copies", "old.x", "new.x"),
        [("Deleted", 1, NAN, None), ("Deleted", 1, 1.0, None), ("Added", 2, None, 2.0)],
    )


def test_duplicate_key_raises_with_table_name_and_publishes_no_output(spark, tmp_path):
    for side, ids in [("new", [1, 1]), ("old", [1])]:
        save(tmp_path / side / "stock.parquet", {"id": ids})
    paths = [f"{tmp_path}/{name}" for name in ("new", "old", "out")]
    with pytest.raises(Exception, match="key of stock occurs more than once"):
        lake.lake_data_reconciliation(
            spark, *paths, model=LakeModel(primary_keys={"stock": ["id"]})
        )
    assert not list((tmp_path / "out").glob("[!_]*"))
    with pytest.raises(InvalidInputError, match="Neither lake has stok"):
        lake.lake_data_reconciliation(
            spark, *paths, model=LakeModel(primary_keys={"stok": ["id"]})
        )


def test_sample_lake_key_discovery_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        lake.discover_retail_keys(spark, sample_dir),
        lake_sql.LAKE_KEY_DISCOVERY,
        sample_dir,
    )


def test_discovered_key_model_determines_copy_order(spark, tmp_path):
    long_codes = ["x" * 100 + suffix for suffix in "abcd"]
    save(
        tmp_path / "in" / "shop.parquet",
        {"code": long_codes, "id": pa.array([1, 2, 3, 4], pa.int8())},
    )
    save(
        tmp_path / "in" / "sign.parquet",
        {"code": long_codes, "digits": ["1", "2", "3", None]},
    )
    save(
        tmp_path / "in" / "sale.parquet",
        {"shop": [1, 2, 3, 9, 9, None], "price": [1.0] * 6},
    )
    save(tmp_path / "in" / "empty.parquet", EMPTY_TABLE)
    thresholds = {"min_inclusion": Fraction(3, 4), "min_coverage": Fraction(3, 4)}

    no_foreign_key = (None, None, None, None, None, False)
    assert_same_rows(
        lake.discover_lake_keys(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", RUN_TIME, **thresholds
        ),
        [
            ("empty", "id", 0, 0, 0, False, *no_foreign_key),
            ("sale", "shop", 6, 1, 4, False, "shop", "id", 3, 2, 1, True),
            ("shop", "code", 4, 0, 4, True, "sign", "code", 4, 0, 1, True),
            ("shop", "id", 4, 0, 4, True, *no_foreign_key),
            ("sign", "code", 4, 0, 4, True, "shop", "code", 4, 0, 1, True),
            ("sign", "digits", 4, 1, 3, False, *no_foreign_key),
        ],
    )
    model = LakeModel.from_json(
        (tmp_path / "out" / f"ProposedKeys_{STAMP}" / "model.json").read_text()
    )
    assert model.foreign_keys == [
        ForeignKey("sale", "shop", "shop", "id"),
        ("shop", "code", "sign", "code"),
    ]
    assert model.primary_keys == {"shop": ["id"], "sign": ["code"]}
    assert_same_rows(
        lake.copy_lake(spark, f"{tmp_path}/in", f"{tmp_path}/copy", model),
        [("empty", 1, 0, 0), ("sign", 1, 4, 0), ("shop", 2, 4, 0), ("sale", 3, 4, 2)],
    )
