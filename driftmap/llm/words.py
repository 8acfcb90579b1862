"""Tokenize batches of text and compute 64-bit hashes of words and n-grams.

Each batch is first split on whitespace and dictionary-encoded. Expensive steps, such as Unicode
normalisation and hashing, then run once per distinct token instead of once per occurrence.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from driftmap.llm.arrays import (
    lengths_to_offsets,
    ranges,
    splitmix64,
    slice_by_size,
    segment_sums,
)

# Maximum bytes of text a task tokenizes at once. Working memory is roughly 20 times this.
CHUNK_BYTES = 6 << 20

_UNSPACED_CHAR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class Words(NamedTuple):
    """Dictionary-encoded word hashes (``vocabulary[codes]``) for a batch, with word ``counts`` per text."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, concatenated in text order."""
        return self.vocabulary[self.codes]

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return ranges(0, self.counts)

    def ngrams(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words ending at each word, truncated at the start of its text."""
        return ngram_hashes(self.hashes(), self.places(), width)


def clean_text(name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and cleaned ``text`` to avoid name collisions with an operator's columns."""
    return documents_df.select(col("doc_id").cast("long"), clean_text())


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of up to roughly ``CHUNK_BYTES``, without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of ``text`` in each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def blank_separated_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace and lowercase ASCII letters."""
    return _tokenize(
        texts, lambda tokens: pc.ascii_split_whitespace(pc.ascii_lower(tokens))
    )


def split_words_with_spellings(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize like ``blank_separated_words`` and also return the string for each vocabulary entry."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocab_bytes = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    counts = segment_sums(is_word, tokens.value_lengths().to_numpy())
    return (
        Words(hashes.view(np.int64), words.indices.to_numpy(), counts),
        words.dictionary,
    )


def folded_words(texts: pa.Array) -> Words:
    """Tokenize into NFKC-normalised, case-folded sequences of letters and digits.

    Chinese and Japanese are written without spaces, so each of their characters is treated as a word.
    """

    def normalize_and_split(tokens: pa.Array) -> pa.ListArray:
        lines = unicodedata.normalize(
            "NFKC", "\n".join(tokens.to_numpy(zero_copy_only=False))
        ).casefold()
        spaced = pc.replace_substring_regex(
            pa.array([lines]), _UNSPACED_CHAR_PATTERN, r" \1 "
        )
        return pc.split_pattern_regex(
            pc.split_pattern(spaced, "\n").flatten(), _NON_WORD_PATTERN
        )

    return _tokenize(texts, normalize_and_split)


def ngram_hashes(symbols: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` symbols ending at each symbol, truncated where ``positions`` is 0."""
    symbols = symbols.view(np.uint64)
    hashes = splitmix64(symbols)
    for lag in range(1, width):
        np.copyto(
            hashes[lag:],
            splitmix64(hashes[lag:] + symbols[:-lag]),
            where=positions[lag:] >= lag,
        )
    return hashes.view(np.int64)


def _tokenize(texts: pa.Array, split_fn: Callable[[pa.Array], pa.ListArray]) -> Words:
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_parts = split_fn(encoded_tokens.dictionary)
    is_word = pc.binary_length(token_parts.flatten()).to_numpy() > 0
    words = token_parts.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_bytes = words.dictionary.to_numpy(zero_copy_only=False)

    words_per_distinct_token = segment_sums(
        is_word, token_parts.value_lengths().to_numpy()
    )
    token_codes = encoded_tokens.indices.to_numpy()
    words_per_token = words_per_distinct_token[token_codes]
    return Words(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        ).view(np.int64),
        words.indices.to_numpy()[
            ranges(
                lengths_to_offsets(words_per_distinct_token)[token_codes],
                words_per_token,
            )
        ],
        segment_sums(words_per_token, tokens.value_lengths().to_numpy()),
    )
