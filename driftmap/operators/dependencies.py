"""Build and query the graph of foreign key dependencies between tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, lower, when

from driftmap.functions.changes import ADDED, DELETED
from driftmap.functions.names import format_bracketed_name
from driftmap.operators.export import DEFAULT_SCOPE, CatalogExport, Scope
from driftmap.operators.graph import (
    EDGE_KEY,
    NODE_KEY,
    connected_components,
    parent_to_child_links,
    every_source,
    find_nearest_source,
    child_to_parent_links,
)
from driftmap.operators.pairs import on_one_side_only
from driftmap.operators.relational import join_lookup
from driftmap.operators.versions import assign_sides, successive_comparisons
from driftmap.schemas import TABLE_JOIN_KEYS, TABLE_KEY_COLS, VERSION_KEY_COLS
from driftmap.scratch import stage

NAMING_COLUMNS = ["schema_name", "table_name", "schema_priority"]


@dataclass(frozen=True)
class DependencyGraph:
    """Table dependency graph for every version, where a *child* has a foreign key to its *parent*.

    Both must be in the export. The child must be in scope; the parent may be in any schema.
    """

    export: CatalogExport
    scope: Scope = DEFAULT_SCOPE

    @cached_property
    def tables(self) -> DataFrame:
        """All exported tables with their names, ``schema_priority`` and ``in_scope``."""
        return self.export.tables.withColumn(
            "schema_priority", self.scope.schema_priority()
        ).select(
            *TABLE_KEY_COLS, *NAMING_COLUMNS, self.scope.has_table().alias("in_scope")
        )

    @property
    def key_counts(self) -> DataFrame:
        """The foreign key count for each declared child-parent pair, including dangling references."""
        key_count = count_distinct("constraint_object_id").alias("key_count")
        return self._declared().groupBy(*EDGE_KEY).agg(key_count)

    @property
    def named_edges(self) -> DataFrame:
        """The edges with their ``key_count`` and the names and priorities of both tables."""
        edges = self.key_counts.filter(col("child") != col("parent"))
        for endpoint, tables in [
            ("child", self.tables.filter("in_scope")),
            ("parent", self.tables),
        ]:
            table_names = tables.select(*TABLE_KEY_COLS, *NAMING_COLUMNS).toDF(
                *VERSION_KEY_COLS,
                endpoint,
                *[f"{endpoint}_{n}" for n in NAMING_COLUMNS],
            )
            edges = join_lookup(edges, table_names, [*VERSION_KEY_COLS, endpoint])
        return edges

    @cached_property
    def references(self) -> DataFrame:
        """Distinct child-parent pairs, including self-references, materialized for reuse."""
        references = self._declared().select(*EDGE_KEY).distinct()
        exported_tables = self.export.relation("sys_tables")
        for endpoint, tables in [
            ("child", exported_tables.filter(self.scope.has_table())),
            ("parent", exported_tables),
        ]:
            table_ids = (
                tables.select(*TABLE_KEY_COLS)
                .distinct()
                .toDF(*VERSION_KEY_COLS, endpoint)
            )
            references = join_lookup(
                references, table_ids, [*VERSION_KEY_COLS, endpoint], "left_semi"
            )
        return stage(references.select(*EDGE_KEY))

    @property
    def edges(self) -> DataFrame:
        """``references`` excluding self-references."""
        return self.references.filter(col("child") != col("parent"))

    @property
    def involved_tables(self) -> DataFrame:
        """The tables that are in scope or referenced by an in-scope table."""
        parents = self.references.select(*VERSION_KEY_COLS, "parent", lit(True)).toDF(
            *TABLE_KEY_COLS, "is_parent"
        )
        return (
            self.tables.join(
                parents.dropDuplicates(TABLE_JOIN_KEYS), TABLE_KEY_COLS, "left"
            )
            .filter(col("in_scope") | col("is_parent"))
            .drop("is_parent")
        )

    def _declared(self) -> DataFrame:
        # In the system catalog, a foreign key's "parent object" is the referencing (child) table.
        endpoint_renames = {
            "parent_object_id": "child",
            "referenced_object_id": "parent",
        }
        return self.export.relation("sys_foreign_key_columns").withColumnsRenamed(
            endpoint_renames
        )


def get_schema_priorities(graph: DependencyGraph) -> DataFrame:
    """Return the lowercase name, priority and table count of each owning or referenced schema."""
    return graph.involved_tables.groupBy(
        *VERSION_KEY_COLS, lower("schema_name").alias("schema_name"), "schema_priority"
    ).agg(count("*").alias("table_count"))


def detect_edge_drift(graph: DependencyGraph) -> DataFrame:
    """Return the edges added or removed in each version, matched by lowercase table names."""
    name_cols = [
        lower(
            format_bracketed_name(f"{endpoint}_schema_name", f"{endpoint}_table_name")
        ).alias(f"{endpoint}_table")
        for endpoint in ("child", "parent")
    ]
    comparisons = successive_comparisons(graph.export.relation("sys_tables"))
    return (
        graph.named_edges.select(*VERSION_KEY_COLS, *name_cols)
        .transform(assign_sides, comparisons)
        .transform(on_one_side_only)
        .withColumn("action", when(col("is_new"), ADDED).otherwise(DELETED))
        .select(*VERSION_KEY_COLS, "child_table", "parent_table", "action")
    )


def find_connected_table_groups(graph: DependencyGraph) -> DataFrame:
    """Return each involved table's connected component, identified by the component's lowest object id."""
    components = connected_components(graph.edges).withColumnRenamed(
        "node", "object_id"
    )
    members = graph.involved_tables.join(components, TABLE_KEY_COLS, "left").select(
        *TABLE_KEY_COLS, coalesce("component", "object_id").alias("component")
    )
    groups = members.groupBy(*VERSION_KEY_COLS, "component").agg(
        F.min("object_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, [*VERSION_KEY_COLS, "component"]).drop(
        "component"
    )


def find_upstream_tables(graph: DependencyGraph) -> DataFrame:
    """Return each table's transitive dependencies, excluding itself, with the shortest-path distance."""
    links = child_to_parent_links(graph.edges)
    return (
        every_source(links, links)
        .filter(col("distance") > 0)
        .select(*VERSION_KEY_COLS, "source", "node", "distance")
        .toDF(*TABLE_KEY_COLS, "ancestor_object_id", "distance")
    )


def find_downstream_tables(
    graph: DependencyGraph, source_tables: DataFrame
) -> DataFrame:
    """Return ``source_tables`` and their transitive dependents, each with its nearest source table."""
    return (
        find_nearest_source(
            source_tables.select(*TABLE_KEY_COLS).toDF(*NODE_KEY),
            parent_to_child_links(graph.edges),
        )
        .select(*NODE_KEY, "distance", "source")
        .toDF(*TABLE_KEY_COLS, "distance", "source_object_id")
    )
