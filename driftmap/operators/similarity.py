"""Near-duplicate detection using Jaccard set similarity, without an all-pairs comparison.

Identical sets are deduplicated before pairing, so a group of exact duplicates costs one comparison and
is only expanded in the result. Thresholds are fractions, so comparisons at the boundary are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from driftmap.functions.digests import group_digest
from driftmap.operators.relational import join_lookup, join_tiled, union_all
from driftmap.scratch import stage

# Sets up to this size are indexed by pairs of rare tokens, larger ones by single tokens.
PAIRED_PREFIX_MAX_SIZE = 32

# MinHash values per LSH band, and the maximum false negative rate for a pair exactly at the threshold.
BAND_ROWS = 5
MAX_FALSE_NEGATIVE_RATE = 1e-4


def exact_similarity_join(
    items_df: DataFrame,
    group_cols: Sequence[str],
    threshold: Fraction,
    others: DataFrame | None = None,
) -> DataFrame:
    """Return exactly the pairs within each group whose ``tokens`` arrays meet the similarity threshold.

    Input rows contain the group columns, an ``item`` ID and distinct non-null ``tokens``, such as a
    table's column names. Items are joined to ``others`` if given, otherwise self-joined with the lower
    ID first. Returns the group columns, ``item``, ``other_item``, ``shared`` and ``similarity``.

    Uses prefix filtering: with tokens sorted by ascending frequency, two similar sets must overlap
    within a short prefix (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    _validate_threshold(threshold)
    input_dfs = [items_df] if others is None else [items_df, others]
    tagged_dfs = [
        df.select(*group_cols, "item", "tokens", lit(index).alias("side"))
        for index, df in enumerate(input_dfs)
    ]
    members_df = stage(
        union_all(tagged_dfs)
        .filter(F.size("tokens") > 0)
        .withColumn("set_id", unhex(sha2(to_json(sort_array("tokens")), 256)))
    )
    # Keep token and signature rows narrow: use a numeric set ID and include the group only in the hash.
    set_metadata = {
        "set_no": monotonically_increasing_id(),
        "size": F.size("tokens").cast("bigint"),
    }
    sets_df = stage(
        members_df.drop("item")
        .dropDuplicates(["set_id", *group_cols, "side"])
        .withColumns(set_metadata)
    )
    is_left = col("side") == 0
    is_right = col("side") == len(input_dfs) - 1

    signatures_df = _prefix_signatures(
        stage(_sort_tokens_by_frequency(sets_df, group_cols)), threshold
    )
    probes_df = stage(_filter_duplicate_keys(signatures_df, "signature").drop("count"))
    candidates_df = (
        join_tiled(
            probes_df.filter(is_left),
            _with_other_prefix(probes_df.filter(is_right), ["signature"]),
            ["signature"],
        )
        .filter(_is_similar(least("best_overlap", "other_best_overlap"), threshold))
        .filter(lit(others is not None) | (col("set_no") < col("other_set_no")))
        .select("set_no", "other_set_no")
        .distinct()
    )
    matches_df = (
        candidates_df.transform(join_lookup, sets_df.filter(is_left), ["set_no"])
        .transform(
            join_lookup,
            _with_other_prefix(sets_df.filter(is_right), group_cols),
            [*group_cols, "other_set_no"],
        )
        .withColumn(
            "shared", F.size(array_intersect("tokens", "other_tokens")).cast("bigint")
        )
    )
    if others is None:
        self_match_cols = {
            "other_set_id": col("set_id"),
            "other_size": col("size"),
            "shared": col("size"),
        }
        matches_df = union_all([matches_df, sets_df.withColumns(self_match_cols)])
    pairs_df = _expand_to_item_pairs(
        matches_df,
        members_df.filter(is_left),
        members_df.filter(is_right),
        group_cols,
        threshold,
    )
    return (
        pairs_df.drop("is_copy")
        if others is not None
        else _canonicalize_pairs(pairs_df, group_cols)
    )


def minhash_similarity_join(tokens_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of items with similar token sets, given one row per ``item`` and ``token``.

    Sets are never collected into a single row. MinHash LSH generates candidates with a false negative
    rate below ``MAX_FALSE_NEGATIVE_RATE`` (zero for identical sets), then each candidate's overlap is
    counted exactly. Returns ``item``, ``other_item`` (the higher ID), ``shared`` and ``similarity``.
    """
    _validate_threshold(threshold)
    tokens_df = stage(tokens_df.select("item", "token").distinct())
    digests_df = tokens_df.groupBy("item").agg(
        group_digest(tokens_df.select("token").schema).alias("digest"),
        count("*").alias("size"),
    )
    set_ids_df = digests_df.groupBy("digest").agg(F.min("item").alias("set_id"))
    members_df = stage(join_lookup(digests_df, set_ids_df, ["digest"]).drop("digest"))
    sets_df = members_df.filter(col("item") == col("set_id")).select("set_id", "size")
    set_tokens_df = join_lookup(tokens_df.toDF("set_id", "token"), sets_df, ["set_id"])

    bands_df = stage(_minhash_bands(set_tokens_df, threshold))
    candidates_df = (
        join_tiled(bands_df, _with_other_prefix(bands_df, ["signature"]), ["signature"])
        .filter(col("set_id") < col("other_set_id"))
        .filter(_is_similar(least("size", "other_size"), threshold))
        .select("set_id", "other_set_id", "other_size")
        .distinct()
        .transform(stage)
    )
    overlaps_df = (
        join_tiled(set_tokens_df, candidates_df, ["set_id"])
        .transform(
            join_lookup,
            tokens_df.toDF("other_set_id", "token"),
            ["other_set_id", "token"],
            "left_semi",
        )
        .groupBy("set_id", "size", "other_set_id", "other_size")
        .agg(count("*").alias("shared"))
    )
    self_matches_df = sets_df.select("set_id", "size", "set_id", "size", "size").toDF(
        *overlaps_df.columns
    )
    pairs_df = _expand_to_item_pairs(
        overlaps_df.unionByName(self_matches_df), members_df, members_df, [], threshold
    )
    return _canonicalize_pairs(pairs_df, [])


def _validate_threshold(threshold: Fraction) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )


def _with_other_prefix(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def _is_similar(intersection_size: Column, threshold: Fraction) -> Column:
    union_size = col("size") + col("other_size") - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the row ``count`` for that key."""
    return join_lookup(df, df.groupBy(key).count().filter(col("count") > 1), [key])


def _sort_tokens_by_frequency(
    sets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Hash each set's tokens with its group and sort them by the number of sets containing them.

    Tokens unique to one set become null, since they cannot match. Hash collisions only add candidates.
    """
    set_cols = ["set_no", "side", "size"]
    tokens_df = sets_df.withColumn("token", explode("tokens"))
    hashed_df = tokens_df.select(
        *set_cols, xxhash64(*group_cols, "token").alias("token")
    )
    null_padding = array_repeat(
        lit(None).cast("bigint"), (col("size") - count("*")).cast("int")
    )
    shared_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    return (
        _filter_duplicate_keys(hashed_df, "token")
        .groupBy(*set_cols)
        .agg(concat(null_padding, shared_tokens).alias("tokens"))
    )


def _prefix_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix signatures with an upper bound on overlap. Similar sets share at least one.

    A set has at most ``max_unmatched`` tokens that a similar set lacks, so their first common token is
    within its first ``max_unmatched + 1`` tokens and their second within its first ``max_unmatched + 2``.
    Even rare names recur in a large group, so small sets use two-token signatures, which produce far
    fewer false positives. The smaller set of a pair determines which signature type matches it.
    """
    size, tokens = col("size"), col("tokens")
    max_unmatched = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    first_pos = col("first")
    second_pos = col("second")
    prefixes_df = sets_df.withColumn(
        "first", explode(sequence(lit(0), max_unmatched.cast("int")))
    )
    prefixes_df = prefixes_df.filter(get(tokens, first_pos).isNotNull())

    # Two sets with a single common token can only meet the threshold if neither exceeds this size.
    single_overlap_max_size = math.floor(1 / threshold)
    single_token_df = prefixes_df.filter(
        (size > PAIRED_PREFIX_MAX_SIZE) | (size <= single_overlap_max_size)
    ).withColumns(
        {"signature": xxhash64(tokens[first_pos]), "best_overlap": size - first_pos}
    )
    token_pair_df = (
        prefixes_df.filter(size <= math.floor(PAIRED_PREFIX_MAX_SIZE / threshold))
        .withColumn(
            "second", explode(sequence(first_pos + 1, max_unmatched.cast("int") + 1))
        )
        .filter(second_pos < size)
        .withColumns(
            {
                "signature": xxhash64(get(tokens, first_pos), get(tokens, second_pos)),
                "best_overlap": size - second_pos + 1,
            }
        )
    )
    output_cols = ["side", "set_no", "size", "signature", "best_overlap"]
    return single_token_df.select(*output_cols).unionByName(
        token_pair_df.select(*output_cols)
    )


def _minhash_bands(set_tokens_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute one ``signature`` per set and LSH band. Minima are partially aggregated before the shuffle."""
    band_miss_prob = 1 - float(threshold) ** BAND_ROWS
    num_bands = (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, band_miss_prob))
        if band_miss_prob > 0
        else 1
    )
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "hashed")) for seed in range(BAND_ROWS)
    ]
    return (
        set_tokens_df.select("set_id", "size", xxhash64("token").alias("hashed"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(xxhash64("band", *min_hashes).alias("signature"))
        .drop("band")
    )


def _expand_to_item_pairs(
    matches_df: DataFrame,
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Filter pairs of deduplicated sets by the threshold and expand them into item pairs."""
    intersection_size = col("shared")
    similar_df = matches_df.filter(_is_similar(intersection_size, threshold)).select(
        *group_cols,
        "set_id",
        "other_set_id",
        "shared",
        (
            intersection_size / (col("size") + col("other_size") - intersection_size)
        ).alias("similarity"),
    )
    left_df, right_df = (
        df.select(*group_cols, "set_id", "item") for df in (left_df, right_df)
    )
    return (
        similar_df.transform(join_tiled, left_df, [*group_cols, "set_id"])
        .transform(
            join_tiled,
            _with_other_prefix(right_df, group_cols),
            [*group_cols, "other_set_id"],
        )
        .withColumn("is_copy", col("set_id") == col("other_set_id"))
        .select(*group_cols, "item", "other_item", "shared", "similarity", "is_copy")
    )


def _canonicalize_pairs(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each unordered pair once, lower ID first. Exact duplicates arrive in both orders."""
    return pairs_df.filter(~col("is_copy") | (col("item") < col("other_item"))).select(
        *group_cols,
        least("item", "other_item").alias("item"),
        greatest("item", "other_item").alias("other_item"),
        "shared",
        "similarity",
    )
