"""Test load ordering against hand-computed results for a schema that covers every rule."""

import itertools
import json

import pytest
from driftmap.operators.export import Scope
from driftmap.plans import ordering
from tests import builders as build
from tests.oracle import assert_same_rows

# Table name -> (parents, (section, level, rank)). Every table except "heap" has a primary key.
TABLES = {
    "iso": ([], (-1, None, 1)),
    "ext": ([], (1, None, 2)),
    "root": ([], (1, None, 3)),
    "leaf_root": (["root", "ext"], (2, None, 4)),
    "mid1": (["root"], (3, 1, 5)),
    "self_root": (["self_root"], (3, 1, 5)),
    "mid2": (["mid1"], (3, 2, 6)),
    "mid3": (["mid1", "mid2"], (3, 3, 7)),
    "b_down": (["a_down"], (4, 2, 8)),
    "cyc_b": (["cyc_a"], (4, 3, 9)),
    "cyc_a": (["cyc_b", "cyc_b"], (4, 4, 10)),
    "a_down": (["cyc_b"], (4, 4, 10)),
    "self_only": (["self_only"], (4, 5, 11)),
    "leaf_deep": (["mid3", "root", "self_root"], (999, None, 12)),
    "leaf_cyc": (["b_down"], (999, None, 12)),
    "heap": ([], None),
}
IDS = {name: object_id for object_id, name in enumerate(TABLES)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    version = build.version(1)
    constraint_ids = itertools.count(100)
    schema_overrides = {"ext": "dbo"}
    return build.write_data_folder(
        tmp_path_factory.mktemp("order"),
        sys_tables=[
            build.table(version, IDS[name], name, schema_overrides.get(name, "master"))
            for name in TABLES
        ],
        sys_indexes=[
            build.primary_key(version, IDS[name]) for name in TABLES if name != "heap"
        ],
        sys_foreign_key_columns=[
            build.foreign_key(version, next(constraint_ids), IDS[name], IDS[parent])
            for name, (parents, _) in TABLES.items()
            for parent in parents
        ],
    )


def test_audit_reports_load_order_violations(spark, data_dir):
    assert_same_rows(
        ordering.audit_load_order(spark, data_dir).select(
            "rule", "table_name", "other_object_id"
        ),
        [
            ("missing", "heap", None),
            *[
                ("unlevelled", name, None)
                for name in ("a_down", "b_down", "cyc_a", "cyc_b")
            ],
            ("out_of_order", "b_down", IDS["a_down"]),
            ("out_of_order", "cyc_b", IDS["cyc_a"]),
        ],
    )


def test_defers_one_cycle_edge_and_reports_its_key_count(spark, data_dir):
    (edge,) = ordering.cycle_breaking_edges(spark, data_dir).collect()
    valid_edges = [(IDS["cyc_a"], IDS["cyc_b"], 2), (IDS["cyc_b"], IDS["cyc_a"], 1)]
    assert (edge.child_object_id, edge.parent_object_id, edge.key_count) in valid_edges


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(schema_order=["DBO"]), [("dbo", 1, 1), ("master", None, 15)]),
        (Scope(excluded_schemas=["Master"], schema_order=[]), [("dbo", None, 1)]),
        (Scope(table_patterns=["MID_", "iso"]), [("master", 2, 5)]),
    ],
)
def test_scope_and_schema_order_are_configurable(spark, data_dir, scope, expected):
    priorities_df = ordering.schema_priorities(spark, data_dir, scope)
    assert_same_rows(
        priorities_df.select("schema_name", "schema_priority", "table_count"), expected
    )
