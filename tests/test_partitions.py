"""Test Spark-compatible partition column inference and schema drift between consecutive partitions."""

import os
from datetime import datetime

import pyarrow as pa
import pytest

from driftmap.errors import InvalidInputError
from driftmap.plans import lake
from driftmap.sources.lake import scan_lake
from tests.builders import save_parquet as save
from tests.mounts import get_viewfs_uri, disable_pyarrow_access
from tests.oracle import assert_same_rows, read_report_rows

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# One pair of values per partition column.
PARTITION_VALUES = [
    ("1", "-02"),
    ("1", "3000000000"),
    ("7", "123456789012345678901"),
    ("1e3", NULL_PARTITION),
    ("1", "2.5"),
    ("3000000000", "2.5"),
    ("NaN", "1d"),
    ("2024-01-31", NULL_PARTITION),
    ("2024-01-31", "2024-02-30"),
    ("2024-01-31", "2024-01-31 09%3A05%3A00"),
    ("2024-01-31", "5"),
    ("true", "a%2Fb"),
    (NULL_PARTITION, NULL_PARTITION),
]


def test_partition_column_names_positions_and_types_match_spark(spark, tmp_path):
    for value_index in (0, 1):
        partition_dirs = [
            f"c{i}={values[value_index]}" for i, values in enumerate(PARTITION_VALUES)
        ]
        save(tmp_path.joinpath("deep", *partition_dirs, "part.parquet"), {"id": [1]})
    save(tmp_path / "flat.parquet", {"id": [1]})
    save(
        tmp_path / "both" / "year=2024" / "a%3Db=1" / "part.parquet",
        {"year": ["2024"], "v": [1.5]},
    )
    spark.range(4).selectExpr("id", "id AS v", "id % 2 AS year").write.parquet(
        f"{tmp_path}/t", None, "year"
    )
    expected = [
        (path.name.removesuffix(".parquet"), name, position, data_type)
        for path in tmp_path.iterdir()
        for position, (name, data_type) in enumerate(
            spark.read.parquet(str(path)).dtypes, start=1
        )
    ]
    assert_same_rows(scan_lake(spark, str(tmp_path)).drop("is_nullable"), expected)


@pytest.mark.parametrize("rival", ["t.parquet", "T/part.parquet"])
def test_scan_rejects_duplicate_table_names(spark, tmp_path, rival):
    for name in ("t/part.parquet", rival):
        save(tmp_path / name, {"id": [1]})
    with pytest.raises(InvalidInputError, match="two tables of one name"):
        scan_lake(spark, str(tmp_path))


def test_compare_lakes_detects_partition_column_changes(spark, tmp_path):
    save(tmp_path / "old" / "t" / "day=20240131" / "a.parquet", {"id": [1]})
    save(
        tmp_path / "new" / "t" / "day=2024-01-31" / "hour=9" / "a.parquet", {"id": [1]}
    )
    drift_df = lake.compare_lakes(spark, f"{tmp_path}/new", f"{tmp_path}/old")
    expected = [
        ("id", "Unchanged", None),
        ("day", "Changed", "[data_type]"),
        ("hour", "Added", None),
    ]
    assert_same_rows(
        drift_df.select("column_name", "action", "changed_columns"), expected
    )


@pytest.mark.parametrize(
    "only_spark", [False, True], ids=["footers by tasks", "footers by Spark"]
)
def test_schema_drift_orders_non_empty_partitions_by_typed_value(
    spark, tmp_path, monkeypatch, only_spark
):
    table_dir = tmp_path / "lake" / "t"
    save(table_dir / f"m={NULL_PARTITION}" / "a.parquet", {"id": [1]})
    save(table_dir / "m=9" / "a.parquet", {"id": [1, 1], "note": ["a", "a"]})
    save(table_dir / "m=09" / "stale.parquet", {"id": ["1"]})
    os.utime(table_dir / "m=09" / "stale.parquet", (0, 0))
    save(
        table_dir / "m=10" / "a.parquet", pa.schema({"other": pa.int8()}).empty_table()
    )
    save(table_dir / "m=11" / "a.parquet", {"id": [1.5]})
    (table_dir / "m=11" / "readme.txt").write_text("no data")
    save(
        tmp_path / "lake" / "plain" / "a.parquet",
        pa.schema({"id": pa.int32()}).empty_table(),
    )
    save(tmp_path / "lake" / "plain" / "b.parquet", {"id": [1]})
    if only_spark:
        disable_pyarrow_access(monkeypatch)

    root_uri = get_viewfs_uri(spark, tmp_path)
    assert_same_rows(
        lake.partition_schema_drift(
            spark, f"{root_uri}/lake", f"{root_uri}/out", datetime(2025, 1, 1)
        ),
        [
            ("plain", "", "id", False, "bigint", None, None, 1),
            ("t", "m=null", "id", False, "bigint", None, None, 1),
            ("t", "m=null", "m", True, "int", None, None, 1),
            ("t", "m=9", "id", False, "bigint", "bigint", "Unchanged", 3),
            ("t", "m=9", "note", False, "string", None, "Added", 3),
            ("t", "m=9", "m", True, "int", "int", "Unchanged", 3),
            ("t", "m=11", "id", False, "double", "bigint", "Changed", 1),
            ("t", "m=11", "note", False, None, "string", "Deleted", 1),
            ("t", "m=11", "m", True, "int", "int", "Unchanged", 1),
        ],
    )
    drift_rows, catalog_rows, mixed_partition_rows = (
        [
            tuple(row.values())
            for row in read_report_rows(tmp_path / "out" / f"{name}_20250101_000000")
        ]
        for name in ("PartitionDrift", "LakeCatalog", "MixedPartitions")
    )
    assert list(dict.fromkeys(row[1] for row in drift_rows)) == [
        "",
        "m=null",
        "m=9",
        "m=11",
    ]
    assert catalog_rows[-1] == ("t", "m", "2", "int", "YES", "true")
    assert {row[4:6] for row in mixed_partition_rows} == {("1", "2")}
    assert [row[:4] for row in mixed_partition_rows] == [
        ("plain", "", "id", "bigint"),
        ("plain", "", "id", "int"),
        ("t", "m=9", "id", "bigint"),
        ("t", "m=9", "id", "string"),
        ("t", "m=9", "note", "string"),
    ]
