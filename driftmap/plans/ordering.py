"""Foreign key graph jobs for catalog exports: table roles, load order, cycles and impact analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from driftmap.operators import cycles, dependencies
from driftmap.operators import load_order as ordering
from driftmap.operators.catalog_history import find_altered_tables
from driftmap.operators.dependencies import DependencyGraph
from driftmap.operators.dumps import HIERARCHY_DUMP
from driftmap.operators.export import DEFAULT_SCOPE, Scope
from driftmap.operators.graph import EDGE_KEY
from driftmap.operators.versions import successive_comparisons
from driftmap.schemas import TABLE_KEY_COLS, VERSION_KEY_COLS
from driftmap.scratch import stage
from driftmap.sources.dump_files import DumpStore
from driftmap.sources.output import OutputFolder
from driftmap.sources.tables import read_export, read_input

_NAMED_TABLE_COLS = [*TABLE_KEY_COLS, "schema_name", "table_name"]
_ENDPOINT_ID_COLS = {"child": "child_object_id", "parent": "parent_object_id"}


def schema_priorities(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the load priority of each owning or referenced schema per version."""
    return dependencies.get_schema_priorities(
        _read_dependency_graph(spark, data_dir, scope)
    )


def dependency_edges(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate foreign key columns into one edge per child-parent table pair."""
    endpoint_cols = [
        f"{side}_{name}"
        for side in _ENDPOINT_ID_COLS
        for name in dependencies.NAMING_COLUMNS
    ]
    edges = _read_dependency_graph(
        spark, data_dir, scope
    ).named_edges.withColumnsRenamed(_ENDPOINT_ID_COLS)
    return edges.select(
        *VERSION_KEY_COLS, *_ENDPOINT_ID_COLS.values(), *endpoint_cols, "key_count"
    )


def dependency_edge_drift(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the table dependencies added or removed in each version."""
    return dependencies.detect_edge_drift(
        _read_dependency_graph(spark, data_dir, scope)
    )


def table_roles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Classify each table by its role in the foreign key graph."""
    return ordering.classify_table_roles(
        _read_dependency_graph(spark, data_dir, scope)
    ).select(
        *TABLE_KEY_COLS,
        "role",
        "is_self_ref",
        "has_primary_key",
        "parent_count",
        "child_count",
    )


def isolated_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables with a primary key and no inbound or outbound foreign keys; they can load in any order."""
    return _filter_tables(
        _read_dependency_graph(spark, data_dir, scope), col("role") == ordering.ISOLATED
    )


def self_referencing_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables with a self-referencing foreign key, which need row-level load ordering."""
    return _filter_tables(
        _read_dependency_graph(spark, data_dir, scope), col("is_self_ref")
    )


def root_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables that have child tables but no parents."""
    return _filter_tables(
        _read_dependency_graph(spark, data_dir, scope), col("role") == ordering.ROOT
    )


def leaf_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables that have parent tables but no children."""
    is_leaf = col("role").isin(ordering.LEAF, ordering.ROOT_LEAF)
    return _filter_tables(_read_dependency_graph(spark, data_dir, scope), is_leaf)


def root_only_leaves(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return leaf tables that depend only on root tables and can load immediately after them."""
    return _filter_tables(
        _read_dependency_graph(spark, data_dir, scope),
        col("role") == ordering.ROOT_LEAF,
    )


def mid_level_edges(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return edges with a non-root parent, which topological layering must resolve."""
    edges = ordering.get_mid_level_edges(_read_dependency_graph(spark, data_dir, scope))
    return edges.select(*EDGE_KEY).withColumnsRenamed(_ENDPOINT_ID_COLS)


def mid_levels(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each intermediate table's topological level, or null if it is in or downstream of a cycle."""
    middle_tables = ordering.compute_table_placement(
        _read_dependency_graph(spark, data_dir, scope)
    ).filter(col("role") == ordering.MIDDLE)
    return middle_tables.select(*TABLE_KEY_COLS, col("mid_level").alias("table_level"))


def unplaced_tables(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables that cannot be assigned a load position by role or topological level."""
    placements = ordering.compute_table_placement(
        _read_dependency_graph(spark, data_dir, scope)
    )
    return placements.filter("is_unplaced").select(
        *_NAMED_TABLE_COLS, "role", "is_self_ref"
    )


def fallback_levels(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign fallback levels to unplaced tables, such as those in cycles, based on parent table names."""
    placements = stage(
        ordering.compute_table_placement(_read_dependency_graph(spark, data_dir, scope))
    )
    return ordering.assign_fallback_levels(placements).select(
        *TABLE_KEY_COLS,
        "is_self_ref",
        "is_referenced",
        col("fallback_level").alias("table_level"),
    )


def assign_sections(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign each table a load order section and level without computing its rank."""
    return ordering.assign_sections(
        stage(
            ordering.compute_table_placement(
                _read_dependency_graph(spark, data_dir, scope)
            )
        )
    )


def load_order(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank each version's tables parents first, by section, level and schema priority."""
    return ordering.load_order(_read_dependency_graph(spark, data_dir, scope))


def load_order_documents(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Serialize each table's load position to JSON without saving it."""
    return ordering.to_hierarchy_dump_lines(load_order(spark, data_dir, scope))


def table_sequence_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute each version's load order and write it to ``hierarchy_dumps``."""
    documents = stage(load_order_documents(spark, data_dir, scope))
    DumpStore(OutputFolder(spark, output_dir), HIERARCHY_DUMP).replace(
        documents.withColumnRenamed("table_hierarchy", "line_text"),
        read_input(spark, data_dir, "sys_tables"),
    )
    return documents


def audit_load_order(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report tables that are missing from the load order, cannot be layered or rank at or before a parent."""
    return ordering.audit_load_order(_read_dependency_graph(spark, data_dir, scope))


def load_order_drift(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return tables added, removed or moved in the load order between successive versions."""
    graph = _read_dependency_graph(spark, data_dir, scope)
    comparisons = successive_comparisons(graph.export.relation("sys_tables"))
    return ordering.detect_load_order_drift(ordering.load_order(graph), comparisons)


def dependency_cycles(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find groups of tables with circular dependencies (strongly connected components)."""
    return cycles.find_cycle_groups(_read_dependency_graph(spark, data_dir, scope))


def cycle_safe_load_waves(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign tables to parallel load waves in dependency order, treating each cycle group as one unit."""
    return cycles.load_waves(_read_dependency_graph(spark, data_dir, scope))


def cycle_breaking_edges(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Suggest dependencies to disable during a load to make the graph acyclic."""
    graph = _read_dependency_graph(spark, data_dir, scope)
    deferred_edges = cycles.cycle_breaking_edges(graph.edges).join(
        graph.key_counts, EDGE_KEY
    )
    return deferred_edges.withColumnsRenamed(_ENDPOINT_ID_COLS)


def independent_table_groups(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group each version's tables into connected components that can be migrated or loaded independently."""
    return dependencies.find_connected_table_groups(
        _read_dependency_graph(spark, data_dir, scope)
    )


def table_prerequisites(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each table's direct and transitive dependencies, which must be loaded before it."""
    return dependencies.find_upstream_tables(
        _read_dependency_graph(spark, data_dir, scope)
    )


def change_impact(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find each version's altered tables and all downstream tables, which may need retesting."""
    graph = _read_dependency_graph(spark, data_dir, scope)
    return dependencies.find_downstream_tables(
        graph, stage(find_altered_tables(graph.export))
    )


def _read_dependency_graph(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DependencyGraph:
    return DependencyGraph(read_export(spark, data_dir), scope)


def _filter_tables(graph: DependencyGraph, condition: Column) -> DataFrame:
    roles = ordering.classify_table_roles(graph).filter(condition)
    return roles.select(*_NAMED_TABLE_COLS, "parent_count", "child_count")
