"""A Bloom filter built from column expressions, used to drop wide rows before hashing or shuffling them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

# Two bytes per key gives a false positive rate of about 0.5%.
BYTES_PER_KEY = 2
MAX_BYTES = 32 << 20

_WORD_BYTES = 8
_PAGE_WORDS = 4096

# A hash's upper 32 bits select a 64-bit word. The six bits at each of these offsets select a bit in that word.
HASH_BIT_OFFSETS = (8, 14, 20, 26)


class BloomFilter:
    """A Bloom filter over ``count`` 64-bit hashes, supplied as the single-column ``hashes_df``.

    Every task gets a copy, so the filter size is capped at ``max_bytes``. Exceeding its capacity raises
    the false positive rate, which slows the caller down but must not affect its results.
    """

    def __init__(self, hashes_df: DataFrame, count: int, max_bytes: int = MAX_BYTES):
        self._size = max(1, min(count * BYTES_PER_KEY + 1024, max_bytes) // _WORD_BYTES)
        self._is_empty = not count
        key_hash, index = col("hashed"), col("index")
        masks_df = hashes_df.toDF("hashed").select(
            self._index(key_hash).alias("index"),
            _build_bit_mask(key_hash).alias("bits"),
        )
        zero_words_df = hashes_df.sparkSession.range(
            self._size, numPartitions=1
        ).select("id", lit(0))
        self.words = (
            masks_df.union(zero_words_df)
            .groupBy(index)
            .agg(bit_or("bits").alias("bits"))
            .groupBy(floor(index / _PAGE_WORDS).alias("page"))
            .agg(_collect_bits_in_order("index").alias("bits"))
            .agg(flatten(_collect_bits_in_order("page")).alias("words"))
        )

    def might_contain(self, key_hash: Column) -> Column:
        """Test membership with no false negatives. An empty filter lets Spark skip the scan."""
        if self._is_empty:
            return lit(False)
        return get(self.words.scalar(), self._index(key_hash)).bitwiseAND(
            _build_bit_mask(key_hash)
        ) == _build_bit_mask(key_hash)

    def _index(self, key_hash: Column) -> Column:
        return (shiftrightunsigned(key_hash, 32) % self._size).cast("int")


def _build_bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _collect_bits_in_order(order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, "bits")))["bits"]
