"""Exact top-k inner product search, using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards. Within a shard, each component is quantized to a small integer,
its *impact*, and vectors with the same impact in a dimension form one posting *segment*. A search adds
segments to its score accumulators in descending order of impact (Anh and Moffat, 2006).

The error of a partial score is bounded by the query norm times the norm of the vector's residual (its
unprocessed components plus quantization error). Only the initial segments are scored for all vectors.
After that, vectors pruned by this bound have no accumulator and their postings are skipped. A query
terminates early once only a few candidates remain, and those are rescored exactly, so impact quantization
never affects the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from driftmap.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
    segment_sums,
)
from driftmap.llm.staging import num_partitions_for, settle

# Target number of vector components per index shard and per query block.
SHARD_COMPONENTS = 1 << 19

# Impacts range from -MAX_IMPACT to MAX_IMPACT.
MAX_IMPACT = 32

# Prune candidates when the processed segments reach each of these fractions of a shard's total squared impact.
PRUNING_FRACTIONS = (0.99, 0.999, 1.0)

# Terminate early when at most this fraction of a shard remains, as rescoring is then cheaper than scanning.
RESCORED_SHARE = 0.02

_ACCUMULATORS = 1 << 20
_CANDIDATES_PER_RANK = 6
_INT64_INFO = np.iinfo(np.int64)


class _Shard(NamedTuple):
    """One row of the index. ``vectors`` holds the exact components, padded to a common length."""

    vec_ids: np.ndarray
    vectors: np.ndarray
    segment_impacts: np.ndarray
    segment_dimensions: np.ndarray
    segment_sizes: np.ndarray
    postings: np.ndarray


_INDEX_SCHEMA = (
    "shard long, vec_ids array<long>, vectors array<long>, segment_impacts array<byte>, "
    "segment_dimensions array<int>, segment_sizes array<int>, postings array<int>"
)


class _PostingsTier(NamedTuple):
    """Postings between two pruning passes, grouped by vector. ``slack`` bounds each vector's remaining error."""

    offsets: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    slack: np.ndarray


class _SearchLayout(NamedTuple):
    """Query-independent search layout of a shard, scaled to impact units.

    ``opening`` has one row per vector: its impacts from the initial segments, followed by its error bound.
    """

    vectors: np.ndarray
    opening: np.ndarray
    later: list[_PostingsTier]


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Duplicate ids
    are deduplicated by keeping the greatest vector. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(transform(components, lambda x: floor(x * scale))).alias("vector"))
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Index integer vectors with unique ids. The result has one row per shard and can be saved as a table."""
    sharded, _ = _assign_hash_buckets(vectors, "shard")
    return settle(sharded.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return the top ``k`` indexed vectors by inner product for each query, or all if there are fewer.

    ``queries`` must have a unique ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, shorter vectors are zero-padded, and
    scores are clamped to the int64 range. The result is empty if either input is empty.

    Nothing is broadcast: each (query block, shard) pair is processed as a bounded-size task.
    """
    query_blocks, num_blocks = _assign_hash_buckets(queries, "block")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    hits = (
        index.withColumn("block", _explode_bucket_ids(num_blocks))
        .groupBy("shard", "block")
        .cogroup(
            query_blocks.withColumn("shard", _explode_bucket_ids(num_shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, skip_own_id),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_hash_buckets(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    num_vectors, num_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    num_buckets = num_partitions_for(num_vectors * (num_dims or 1), SHARD_COMPONENTS)
    return (
        vectors.select(
            "vec_id", "vector", pmod(xxhash64("vec_id"), num_buckets).alias(name)
        ),
        num_buckets,
    )


def _explode_bucket_ids(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _to_matrix(column: pa.ChunkedArray, num_dims: int | None = None) -> np.ndarray:
    """Convert a list column to a matrix with one row per vector, zero-padded or truncated to ``num_dims``."""
    values, lengths = from_list_array(column)
    matrix = np.zeros((len(lengths), max(lengths.max(), num_dims or 1)), np.int64)
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = values
    return matrix[:, :num_dims]


def _impact_step(vectors: np.ndarray) -> float:
    return max(1.0, np.abs(vectors.astype(float)).max() / MAX_IMPACT)


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"])
    quantized = np.rint(vectors.T / _impact_step(vectors)).astype(np.int8)
    dimensions, postings = np.nonzero(quantized)
    impacts = quantized[dimensions, postings]
    order = np.lexsort((impacts, -np.abs(impacts)))
    starts, sizes = runs(impacts[order], dimensions[order])
    first_idx = order[starts]
    int32_arrays = (
        values.astype(np.int32)
        for values in (dimensions[first_idx], sizes, postings[order])
    )
    shard = _Shard(
        rows["vec_id"].to_numpy().astype(np.int64),
        vectors.ravel(),
        impacts[first_idx],
        *int32_arrays,
    )
    columns = {name: [values] for name, values in shard._asdict().items()}
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shard(
    index_row: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(index_row) and len(block):
        shard = _Shard(
            *(index_row[name][0].values.to_numpy() for name in _Shard._fields)
        )
        shard = shard._replace(vectors=shard.vectors.reshape(len(shard.vec_ids), -1))
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"], shard.vectors.shape[1])
        # Request one extra result in case the query's own vector is in the top k.
        candidates_per_query = _find_top_k_candidates(
            _build_search_layout(shard), queries, k + skip_own_id
        )
        for query_id, query, candidates in zip(
            query_ids, queries, candidates_per_query
        ):
            if skip_own_id:
                candidates = candidates[shard.vec_ids[candidates] != query_id]
            scores = _exact_scores(shard.vectors[candidates], query)
            top_idx = np.argsort(~scores, kind="stable")[:k]
            hits.append(
                [
                    np.full(len(top_idx), query_id),
                    shard.vec_ids[candidates[top_idx]],
                    scores[top_idx],
                ]
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _build_search_layout(shard: _Shard) -> _SearchLayout:
    """Split the segments, already sorted by descending impact, into tiers at ``PRUNING_FRACTIONS``."""
    vectors = shard.vectors / _impact_step(shard.vectors)
    num_vectors, num_dims = vectors.shape
    # Allow for the worst-case rounding error of a float32 dot product.
    tolerance = 4 * (num_dims + 2) * np.finfo(np.float32).eps * _l2_norms(vectors).max()
    impacts = np.repeat(shard.segment_impacts, shard.segment_sizes)
    dimensions = np.repeat(shard.segment_dimensions, shard.segment_sizes)
    cum_squares = lengths_to_offsets(
        shard.segment_sizes * shard.segment_impacts.astype(np.int64) ** 2
    )
    tier_ends = lengths_to_offsets(shard.segment_sizes)[
        np.searchsorted(cum_squares, cum_squares[-1] * np.array(PRUNING_FRACTIONS))
    ]

    initial_tier = np.zeros((num_vectors, num_dims + 1), np.float32)
    initial_tier[shard.postings[: tier_ends[0]], dimensions[: tier_ends[0]]] = impacts[
        : tier_ends[0]
    ]
    residuals = vectors - initial_tier[:, :-1]
    initial_tier[:, -1] = _l2_norms(residuals) + tolerance
    later_tiers = []
    for start, end in pairwise(tier_ends):
        idx = start + np.argsort(shard.postings[start:end])
        residuals[shard.postings[idx], dimensions[idx]] -= impacts[idx]
        offsets = lengths_to_offsets(
            np.bincount(shard.postings[idx], minlength=num_vectors)
        )
        later_tiers.append(
            _PostingsTier(
                offsets, dimensions[idx], impacts[idx], _l2_norms(residuals) + tolerance
            )
        )
    return _SearchLayout(vectors, initial_tier, later_tiers)


def _find_top_k_candidates(
    layout: _SearchLayout, queries: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield, for each query, the shard row indices that cannot be pruned from its top ``k``."""
    num_batches = len(queries) * len(layout.vectors) // _ACCUMULATORS + 1
    for batch in np.array_split(queries.astype(float), min(num_batches, len(queries))):
        weights = batch / np.maximum(_l2_norms(batch), 1)[:, None]
        # All queries share the initial segments, so one matrix product scores them and adds the error bounds.
        upper_bounds = (
            np.c_[weights, np.ones(len(batch))].astype(np.float32) @ layout.opening.T
        )
        for query_weights, query_bounds, threshold in zip(
            weights,
            upper_bounds,
            _top_k_lower_bounds(layout.vectors, weights, upper_bounds, k),
        ):
            candidates = np.flatnonzero(query_bounds >= np.float32(threshold))
            accumulators = (
                query_bounds[candidates].astype(float) - layout.opening[candidates, -1]
            )
            for tier in layout.later:
                if len(candidates) <= k + RESCORED_SHARE * len(query_bounds):
                    break
                accumulators += _gains(tier, candidates, query_weights)
                error_bounds = tier.slack[candidates]
                threshold = max(
                    threshold, np.partition(accumulators - error_bounds, -k)[-k]
                )
                keep_mask = accumulators + error_bounds >= threshold
                candidates = candidates[keep_mask]
                accumulators = accumulators[keep_mask]
            yield candidates


def _top_k_lower_bounds(
    vectors: np.ndarray, weights: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Lower-bound each query's k-th best score by scoring the row with the highest upper bound in each group."""
    if len(vectors) <= k:
        return np.full(len(weights), -np.inf)
    num_groups = min(len(vectors), _CANDIDATES_PER_RANK * k + 1)
    group_size = len(vectors) // num_groups
    best_rows = upper_bounds[:, : num_groups * group_size].reshape(
        -1, num_groups, group_size
    ).argmax(axis=2) + group_size * np.arange(num_groups)
    scores = [np.einsum("qd,qd->q", weights, vectors[rows]) for rows in best_rows.T]
    return np.partition(scores, -k, axis=0)[-k]


def _gains(
    stretch: _PostingsTier, members: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a tier's score contribution for each candidate in ``members``, reading only their postings."""
    starts = stretch.offsets[members]
    lengths = stretch.offsets[members + 1] - starts
    idx = ranges(starts, lengths)
    return segment_sums(
        weights[stretch.dimensions[idx]] * stretch.impacts[idx], lengths
    )


def _l2_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("vd,vd->v", rows, rows))


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max(
        initial=0
    ) < _INT64_INFO.max / 2:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
