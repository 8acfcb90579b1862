"""Compute the parents-first load order, assigning sections by table role and levels by dependency depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    lower,
    struct,
    when,
)

from driftmap.functions.changes import select_flagged_names
from driftmap.functions.json_text import to_dump_json
from driftmap.functions.names import format_bracketed_name
from driftmap.operators.dependencies import DependencyGraph
from driftmap.operators.graph import layers, with_endpoint_values
from driftmap.operators.pairs import latest_per_side
from driftmap.operators.relational import join_lookup, union_all, with_dense_rank
from driftmap.operators.versions import assign_sides
from driftmap.schemas import (
    TABLE_JOIN_KEYS,
    TABLE_KEY_COLS,
    VERSION_KEY_COLS,
    json_member_name,
)
from driftmap.scratch import stage

ISOLATED = "isolated"
ROOT = "root"
ROOT_LEAF = "root_leaf"
MIDDLE = "middle"
LEAF = "leaf"
OTHER = "other"

# Load order section for each role. Tables that topological layering cannot place use the fallback section.
SECTIONS = {ISOLATED: -1, ROOT: 1, ROOT_LEAF: 2, MIDDLE: 3, LEAF: 999}
FALLBACK_SECTION = 4

# Table sort columns, in order of precedence.
POSITION_COLUMNS = ["section_level", "table_level", "schema_priority"]

# Fields of each JSON object in a hierarchy dump, in output order.
HIERARCHY_FIELD_NAMES = [
    "full_table_name",
    "schema_priority",
    "schema_name",
    "table_name",
    "section_level",
    "table_level",
    "hierarchy",
]

_SECTION_COLUMNS = [
    *TABLE_KEY_COLS,
    "schema_name",
    "table_name",
    "schema_priority",
    "section_level",
    "table_level",
]


def get_mid_level_edges(graph: DependencyGraph) -> DataFrame:
    """Return edges with a non-root parent, i.e. one that has its own foreign key (including a self-reference)."""
    referencing_tables = graph.references.select(
        *VERSION_KEY_COLS, col("child").alias("parent")
    ).distinct()
    return join_lookup(
        graph.edges, referencing_tables, [*VERSION_KEY_COLS, "parent"], "left_semi"
    )


def classify_table_roles(graph: DependencyGraph) -> DataFrame:
    """Return each in-scope or parent table with its ``role`` and the counts and flags used to derive it."""
    is_edge = col("child") != col("parent")
    child = col("child").alias("object_id")
    parent = col("parent").alias("object_id")
    true_lit = lit(True)
    role_flags = union_all(
        [
            graph.references.select(
                *VERSION_KEY_COLS, child, is_edge.alias("has_parent")
            ),
            graph.edges.select(*VERSION_KEY_COLS, parent, true_lit.alias("has_child")),
            get_mid_level_edges(graph).select(
                *VERSION_KEY_COLS, child, true_lit.alias("has_middle_parent")
            ),
            graph.export.primary_keys.select(
                *TABLE_KEY_COLS, true_lit.alias("has_primary_key")
            ),
        ]
    )
    counts = role_flags.groupBy(*TABLE_JOIN_KEYS).agg(
        count_if("has_parent").alias("parent_count"),
        count_if("has_child").alias("child_count"),
        bool_or(~col("has_parent")).alias("is_self_ref"),
        bool_or("has_middle_parent").alias("has_middle_parent"),
        bool_or("has_primary_key").alias("has_primary_key"),
    )
    has_parents = col("parent_count") > 0
    has_children = col("child_count") > 0
    role = (
        when(has_children & ~has_parents & ~col("is_self_ref"), ROOT)
        .when(has_children, MIDDLE)
        .when(col("is_self_ref"), OTHER)
        .when(col("has_middle_parent"), LEAF)
        .when(has_parents, ROOT_LEAF)
        .when(col("has_primary_key"), ISOLATED)
        .otherwise(OTHER)
    )
    return (
        graph.tables.join(counts, TABLE_KEY_COLS, "left")
        .fillna(0, ["parent_count", "child_count"])
        .fillna(False)
        .filter(col("in_scope") | has_children)
        .withColumn("role", role)
    )


def compute_table_placement(graph: DependencyGraph) -> DataFrame:
    """Extend ``classify_table_roles`` with the columns that determine each table's load position.

    ``mid_level`` is the topological level of a middle table with no upstream cycle. ``is_unplaced`` flags
    tables that cannot be placed by role or level; their ``last_parent`` is the alphabetically last unplaced
    parent, including self-references. ``section_level`` is null for tables with no keys or relationships.
    """
    levels = layers(get_mid_level_edges(graph)).withColumnRenamed("node", "object_id")
    is_middle = col("role") == MIDDLE
    is_unplaced = col("is_unplaced")
    role_section = coalesce(
        *[when(col("role") == role, section) for role, section in SECTIONS.items()]
    )
    return (
        classify_table_roles(graph)
        .join(levels, TABLE_KEY_COLS, "left")
        .join(_last_unplaced_parents(graph, levels), TABLE_KEY_COLS, "left")
        .withColumns(
            {
                "mid_level": when(is_middle, col("level")),
                "is_unplaced": (col("role") == OTHER)
                | (is_middle & col("level").isNull()),
                "is_referenced": (col("child_count") > 0) | col("is_self_ref"),
            }
        )
        .withColumns(
            {
                "last_parent": when(is_unplaced, col("last_parent")),
                "section_level": when(~is_unplaced, role_section).when(
                    col("is_referenced"), FALLBACK_SECTION
                ),
            }
        )
    )


def assign_fallback_levels(placements: DataFrame) -> DataFrame:
    """Return the unplaced tables with a ``fallback_level`` ranked by ``last_parent``.

    Expects staged output from ``compute_table_placement``. The order is stable but not topological;
    use ``cycles.load_waves`` for a topological order.
    """
    return with_dense_rank(
        placements.filter("is_unplaced"),
        "fallback_level",
        VERSION_KEY_COLS,
        col("last_parent"),
    )


def assign_sections(placements: DataFrame) -> DataFrame:
    """Return the tables that have a section, with their ``table_level`` within that section.

    Expects staged output from ``compute_table_placement``.
    """
    return _with_table_levels(
        _filter_sectioned_tables(placements), assign_fallback_levels(placements)
    ).select(*_SECTION_COLUMNS)


def load_order(graph: DependencyGraph) -> DataFrame:
    """Return the load order as a ``hierarchy`` rank per table. Tables of equal rank can be loaded together."""
    placements = stage(compute_table_placement(graph))
    # Compute both ranks in one sort by appending the unplaced tables again, with only their key and last parent.
    rank_inputs = [
        _filter_sectioned_tables(placements).withColumn("is_fallback", lit(False)),
        placements.filter("is_unplaced").select(
            *TABLE_KEY_COLS, "last_parent", lit(True).alias("is_fallback")
        ),
    ]
    ranked = _with_hierarchy_rank(union_all(rank_inputs), "is_fallback")
    fallback_levels = ranked.filter("is_fallback").withColumnRenamed(
        "hierarchy", "fallback_level"
    )
    return _with_table_levels(
        ranked.filter(~col("is_fallback")), fallback_levels
    ).select(*_SECTION_COLUMNS, "hierarchy")


def to_hierarchy_dump_lines(load_order_df: DataFrame) -> DataFrame:
    """Serialize each table from ``load_order`` as a JSON string in the hierarchy dump format."""
    json_struct = struct(
        *[col(name).alias(json_member_name(name)) for name in HIERARCHY_FIELD_NAMES]
    )
    return load_order_df.withColumn(
        "full_table_name", format_bracketed_name("schema_name", "table_name")
    ).select(
        *TABLE_KEY_COLS,
        "hierarchy",
        to_dump_json(json_struct, keep_nulls=True).alias("table_hierarchy"),
    )


def audit_load_order(graph: DependencyGraph) -> DataFrame:
    """Find tables that are missing from the load order, cannot be layered, or rank no later than a parent."""
    placements = stage(compute_table_placement(graph))
    ranks = stage(
        _with_hierarchy_rank(_filter_sectioned_tables(placements)).select(
            *TABLE_KEY_COLS, "hierarchy"
        )
    )
    table_rules = {
        "missing": col("hierarchy").isNull(),
        "unlevelled": col("is_unplaced") & (col("role") == MIDDLE),
    }
    table_names = placements.select(*TABLE_KEY_COLS, "schema_name", "table_name")
    table_violations = placements.join(ranks, TABLE_KEY_COLS, "left").select(
        *table_names.columns, explode(select_flagged_names(table_rules)).alias("rule")
    )
    edge_violations = (
        with_endpoint_values(
            graph.edges, ranks.withColumnRenamed("object_id", "node"), "hierarchy"
        )
        .filter(col("parent_hierarchy") >= col("child_hierarchy"))
        .select(*VERSION_KEY_COLS, "child", "parent", lit("out_of_order"))
        .toDF(*TABLE_KEY_COLS, "other_object_id", "rule")
        .transform(join_lookup, table_names, TABLE_KEY_COLS)
    )
    return union_all([table_violations, edge_violations]).select(
        *VERSION_KEY_COLS,
        "rule",
        "object_id",
        "other_object_id",
        "schema_name",
        "table_name",
    )


def detect_load_order_drift(
    load_order_df: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Find tables that were added, removed, moved or renumbered in each comparison, matching by object id."""
    position = struct(struct(*POSITION_COLUMNS).alias("place"), "hierarchy")
    movement = (
        when(col("old").isNull(), "entered")
        .when(col("new").isNull(), "left")
        .when(col("new.place") != col("old.place"), "moved")
        .otherwise("renumbered")
    )
    field_paths = {
        "section_level": "place.section_level",
        "table_level": "place.table_level",
        "hierarchy": "hierarchy",
    }
    output_cols = [
        col(f"{side}.{path}").alias(f"{side}_{name}")
        for name, path in field_paths.items()
        for side in ("old", "new")
    ]
    return (
        assign_sides(load_order_df, comparisons)
        .groupBy(*TABLE_KEY_COLS)
        .agg(*latest_per_side(position, col("hierarchy")))
        .filter(~col("new").eqNullSafe(col("old")))
        .select(*TABLE_KEY_COLS, movement.alias("movement"), *output_cols)
    )


def _last_unplaced_parents(graph: DependencyGraph, levels: DataFrame) -> DataFrame:
    """Return each table's alphabetically last parent among self-references and parents with no level."""
    parent_keys = [*VERSION_KEY_COLS, "parent"]
    unlevelled = (
        levels.filter(col("level").isNull()).select(*TABLE_KEY_COLS).toDF(*parent_keys)
    )
    sort_key = struct(
        lower("schema_name").alias("schema"),
        lower("table_name").alias("table"),
        "object_id",
    )
    return (
        join_lookup(graph.edges, unlevelled, parent_keys, "left_semi")
        .unionByName(graph.references.filter(col("child") == col("parent")))
        .transform(
            join_lookup,
            graph.tables.select(*TABLE_KEY_COLS, sort_key).toDF(*parent_keys, "name"),
            parent_keys,
        )
        .withColumnRenamed("child", "object_id")
        .groupBy(*TABLE_JOIN_KEYS)
        .agg(F.max("name").alias("last_parent"))
    )


def _filter_sectioned_tables(placements: DataFrame) -> DataFrame:
    return placements.filter(col("section_level").isNotNull())


def _with_hierarchy_rank(tables: DataFrame, *partition_cols: str) -> DataFrame:
    # last_parent sorts the same way as fallback_level, so the fallback rank need not be computed first.
    order_cols = map(
        col, ["section_level", "mid_level", "last_parent", "schema_priority"]
    )
    return with_dense_rank(
        tables, "hierarchy", [*VERSION_KEY_COLS, *partition_cols], *order_cols
    )


def _with_table_levels(tables: DataFrame, unplaced_tables: DataFrame) -> DataFrame:
    fallback_levels = unplaced_tables.select(*TABLE_KEY_COLS, "fallback_level")
    level = coalesce("mid_level", "fallback_level")
    return tables.join(fallback_levels, TABLE_KEY_COLS, "left").withColumn(
        "table_level", level
    )
