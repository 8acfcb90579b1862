"""Exact Jaccard self-join on word shingles, using relations between sets to avoid redundant work.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017), in five distributed steps:

1. Count shingles across all documents and sort each set by ascending frequency. Prune sets with too few
   shared shingles to match anything, and deduplicate identical sets.
2. Bucket sets by min-hash into *families* of mostly similar sets, partitioned into bounded-size *cells*.
3. Build a posting list per shingle with one block per cell. Skip any block whose earliest position leaves
   too few shingles for a match, so the join generates candidate pairs of cells rather than of sets.
4. For each cell pair, derive every set's matches from those of its anchor (see ``set_cells``).
5. Group linked sets into connected components.

A very large near-duplicate cluster has many cells that all match each other. The first pass therefore
compares only the first cell of each family with other cells, which connects most of the cluster. Sets in
the remaining cells are then regrouped by component and compared only where two components could merge.

Cell assignment determines where two sets are compared, never whether they match. Shingles are identified
by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from driftmap.llm import ngram_tables, set_cells
from driftmap.llm.arrays import (
    argsort_hashes,
    lengths_to_segment_ids,
    runs,
    splitmix64,
    to_binary_array,
    to_list_array,
)
from driftmap.llm.components import connected_components
from driftmap.llm.ngram_tables import ExplodedNgrams, unpack_lookup_counts
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.words import Words, blank_separated_words
from driftmap.operators.relational import join_lookup, join_tiled, union_all

# Target number of sets and shingles per cell; larger families are split into more cells.
CELL_SETS = 1024
SHINGLES_PER_CELL = 1 << 19

# Long posting lists are salted into tiles of this many blocks.
TILE_BLOCKS = 256

_MIN_HASH_SHARE = 0.15
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shared array<long>"
_CELLS_SCHEMA = f"family long, part long, parts long, {set_cells.CELL_SCHEMA}"


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set consists of its distinct
    ``width``-word shingles, or a single shingle of all its words if it is shorter. The threshold is
    inclusive.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in
    its connected component. ``count_links`` adds ``n_links``, the number of documents it directly matches,
    which requires comparing all cells of a near-duplicate cluster pairwise.

    Text that is null or has no words yields an empty set and no links. Rows with a null id are dropped.
    Rows sharing an id are treated as one document, using the largest set. Text is never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = _build_shingle_sets(
        documents.filter(col("doc_id").isNotNull()), exact_threshold, width
    )
    largest_set = F.max(struct("n_shingles", "digest")).alias("set")
    doc_sets = sets.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    unique_sets = settle(_deduplicate_sets(sets, doc_sets))

    partial_stats = [
        unique_sets.select("set_id", "digest", (col("copies") - 1).alias("n_links"))
    ]
    if count_links:
        cells = _build_cells(sets, _placed(unique_sets), exact_threshold)
        links = _compute_links(
            exact_threshold,
            _intra_cell_comparisons(cells),
            _cross_cell_comparisons(cells, searches=lit(True)),
        )
        partial_stats += [links.drop("leader"), _find_component_roots(links)]
    else:
        partial_stats.append(_cluster_sets(sets, unique_sets, exact_threshold))
    set_stats = (
        union_all(partial_stats)
        .groupBy("set_id")
        .agg(F.max("digest"), F.sum("n_links"), F.min("leader"))
        .toDF("set_id", "digest", "n_links", "leader")
    )

    # Many documents cannot match and have a null digest. Give each a unique join key to avoid skew.
    salted_docs = doc_sets.withColumn(
        "digest", coalesce("digest", encode("doc_id", "UTF-8"))
    )
    return join_lookup(salted_docs, set_stats, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("leader", "set_id", "doc_id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep all rows with the smallest id in their component or a null id, preserving all columns."""
    components = jaccard_components(documents, threshold, width)
    duplicates = components.filter(col("component_id") != col("doc_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _build_shingle_sets(
    documents: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute each row's set size and, if it can match, ``digest``. Only some rows per digest store shingles."""
    blocks, n_words = ngram_tables.build_word_blocks(documents, blank_separated_words)
    num_shards = num_partitions_for(n_words, ngram_tables.SHARD_NGRAMS)
    exploded = ExplodedNgrams(
        blocks, lambda words: _extract_shingles(words, width)[0], num_shards
    )
    shingle_counts = settle(exploded.join(exploded.count_table(min_count=2)))
    sets = ngram_tables.apply_per_block(
        blocks,
        shingle_counts,
        partial(_build_frequency_ordered_sets, threshold, width),
        _SETS_SCHEMA,
    )
    # Min-hash the slice just after the prefix. Rarer shingles come from edits and would split a
    # near-duplicate cluster; more frequent ones come from boilerplate and would merge unrelated sets.
    suffix_length = greatest(floor(col("n_shingles") * float(threshold)), lit(1))
    min_hash = array_min(
        F.slice("shared", -suffix_length, ceil(col("n_shingles") * _MIN_HASH_SHARE))
    )
    return settle(
        sets.withColumns({"row": monotonically_increasing_id(), "family": min_hash})
    )


def _extract_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs as two arrays, sorted by hash."""
    doc_idx = lengths_to_segment_ids(words.counts)
    ends = np.flatnonzero(
        words.places() >= np.minimum(words.counts, width)[doc_idx] - 1
    )
    hashes = words.ngrams(width)
    ends = ends[argsort_hashes(hashes[ends])]
    hashes, doc_idx = hashes[ends], doc_idx[ends]
    starts, _ = runs(hashes, doc_idx)
    return hashes[starts], doc_idx[starts]


def _build_frequency_ordered_sets(
    threshold: Fraction, width: int, doc_ids: pa.Array, words: Words, answers: pa.Table
) -> pa.Table:
    """Build a block's sets, rarest shingle first. Shingles unique to a document are counted but not stored."""
    shingles, doc_idx = _extract_shingles(words, width)
    frequencies = np.repeat(unpack_lookup_counts(answers), runs(shingles)[1])
    sizes = np.bincount(doc_idx, minlength=len(doc_ids))
    n_shared = np.bincount(doc_idx[frequencies > 0], minlength=len(doc_ids))
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    shingle_idx = np.flatnonzero(can_match[doc_idx])
    digests = np.zeros((len(doc_ids), 2), np.uint64)
    np.add.at(
        digests[:, 0], doc_idx[shingle_idx], shingles[shingle_idx].view(np.uint64)
    )
    np.add.at(
        digests[:, 1],
        doc_idx[shingle_idx],
        splitmix64(shingles[shingle_idx].view(np.uint64)),
    )
    is_first_occurrence = np.zeros(len(doc_ids), bool)
    is_first_occurrence[np.unique(digests, axis=0, return_index=True)[1]] = True

    shingle_idx = shingle_idx[
        is_first_occurrence[doc_idx[shingle_idx]] & (frequencies[shingle_idx] > 0)
    ]
    shingle_idx = shingle_idx[
        np.lexsort((frequencies[shingle_idx], doc_idx[shingle_idx]))
    ]
    matchable_idx = pa.array(np.arange(len(doc_ids)), mask=~can_match)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": to_binary_array(digests, np.full(len(doc_ids), 16)).take(
                matchable_idx
            ),
            "shared": to_list_array(
                shingles[shingle_idx],
                np.bincount(doc_idx[shingle_idx], minlength=len(doc_ids)),
            ),
        }
    )


def _deduplicate_sets(sets: DataFrame, doc_sets: DataFrame) -> DataFrame:
    """Return each digest's smallest id (``set_id``), document count (``copies``) and a ``row`` with its shingles."""
    matchable_docs = doc_sets.filter(col("digest").isNotNull())
    shingle_rows = sets.filter(col("family").isNotNull()).select(
        "digest", "row", "family"
    )
    return (
        matchable_docs.unionByName(shingle_rows, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("doc_id").alias("copies"),
            *(F.min(name).alias(name) for name in ("row", "family", "n_shingles")),
        )
        .filter(col("copies") > 0)
    )


def _placed(members: DataFrame) -> DataFrame:
    """Hash-partition families into cells, adding the cell count (``parts``) and each set's cell index (``part``)."""
    load_factor = greatest(
        count("*") / CELL_SETS, F.sum("n_shingles") / SHINGLES_PER_CELL
    )
    oversized_families = (
        members.groupBy("family")
        .agg(ceil(load_factor).alias("parts"))
        .filter(col("parts") > 1)
    )
    return (
        join_lookup(members, oversized_families, ["family"], "left")
        .fillna(1, "parts")
        .withColumn("part", pmod(xxhash64("set_id"), "parts"))
    )


def _cluster_sets(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the component roots over all links without comparing every cell pair in a large cluster."""
    assignments = _placed(members)
    cells = _build_cells(sets, assignments, threshold)
    roots = _find_component_roots(
        _compute_links(
            threshold,
            _intra_cell_comparisons(cells),
            _cross_cell_comparisons(cells, searches=col("part") == 0),
        )
    )
    remaining_sets = assignments.filter(col("part") > 0).join(roots, "set_id", "left")
    regrouped = settle(
        remaining_sets.withColumn("family", coalesce("leader", "set_id")).select(
            *members.columns
        )
    )
    if regrouped.isEmpty():
        return roots
    cells = _build_cells(sets, _placed(regrouped), threshold)
    links = _compute_links(
        threshold,
        _cross_cell_comparisons(cells, searches=col("family") != col("largest_family")),
    )
    return (
        roots if links.isEmpty() else _find_component_roots(union_all([links, roots]))
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``set_id`` to the smallest id in its connected component (``leader``)."""
    edges = links.filter(col("leader") < col("set_id")).withColumnRenamed(
        "set_id", "node"
    )
    return connected_components(edges).toDF("set_id", "leader")


def _build_cells(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build one row per ``cell``, with its ``sets`` and index ``blocks``."""
    member = struct("set_id", "copies", "n_shingles", "shared")
    return settle(
        assignments.join(
            sets.filter(col("family").isNotNull()).select("row", "shared"), "row"
        )
        .groupBy("family", "part", "parts")
        .agg(collect_list(member).alias("members"))
        .mapInArrow(partial(set_cells.build_cells, threshold), _CELLS_SCHEMA)
        .withColumn("cell", monotonically_increasing_id())
    )


def _compute_links(threshold: Fraction, *comparisons: DataFrame) -> DataFrame:
    """Run the cell comparisons and return the links as ``set_cells.LINK_SCHEMA`` rows."""
    compare = partial(set_cells.link_cells, threshold)
    return settle(union_all(comparisons).mapInArrow(compare, set_cells.LINK_SCHEMA))


def _intra_cell_comparisons(cells: DataFrame) -> DataFrame:
    """Return a self-comparison for each cell with more than one set."""
    return cells.select(col("sets").alias("left")).filter(size("left.set_ids") > 1)


def _cross_cell_comparisons(cells: DataFrame, searches: Column) -> DataFrame:
    """Return a comparison for each candidate cell pair where at least one cell satisfies ``searches``."""
    cell_sets = cells.select("cell", col("sets").alias("left"))
    pairs = join_lookup(_candidate_cells(cells, searches), cell_sets, ["cell"])
    return join_lookup(pairs, cell_sets.toDF("other", "right"), ["other"]).select(
        "left", "right"
    )


def _candidate_cells(cells: DataFrame, searches: Column) -> DataFrame:
    """Find (``cell``, ``other``) pairs whose blocks share a posting list and satisfy each other's size bound."""
    cell_cols = ["cell", "family", "part", "parts"]
    entries = arrays_zip(*set_cells.IndexBlocks._fields)
    blocks = cells.select(*cell_cols, "blocks.*").select(*cell_cols, inline(entries))
    # In a matching pair, the block with the smaller set must have a size bound (``reach``) of at least its own
    # size. Only these prefix blocks need to be probed, and most posting lists for common passages have none.
    is_prefix_block = col("reach") >= col("smallest")
    posting_lists = (
        blocks.groupBy("shingle")
        .agg(
            count("*") > 1,
            bool_or(is_prefix_block),
            F.max(struct("parts", "family"))["family"],
        )
        .toDF("shingle", "is_shared", "has_early", "largest_family")
        .filter("is_shared AND has_early")
    )
    candidate_blocks = settle(
        join_lookup(blocks, posting_lists, ["shingle"]).withColumn("searches", searches)
    )

    # Blocks flagged ``searches`` join with all prefix blocks in their posting list; others only with flagged ones.
    join_key = explode(when(col("searches"), lit([True, False])).otherwise(lit([True])))
    block = struct("smallest", "cell", "reach")
    probes = candidate_blocks.select("shingle", "searches", block.alias("probe"))
    prefix_blocks = candidate_blocks.filter(is_prefix_block).select(
        "shingle", join_key.alias("searches"), block.alias("early")
    )
    return (
        join_tiled(probes, prefix_blocks, ["shingle", "searches"], TILE_BLOCKS)
        .filter(
            "early < probe AND probe.smallest <= early.reach AND early.smallest <= probe.reach"
        )
        .select(least("probe.cell", "early.cell"), greatest("probe.cell", "early.cell"))
        .toDF("cell", "other")
        .distinct()
    )
