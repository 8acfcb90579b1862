"""Tokenize documents and split the token ids into segments of bounded length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from driftmap.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
    to_binary_array,
)
from driftmap.llm.words import select_id_and_text, rebatch_by_text_size

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_SEGMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's runtime or stack usage grows too fast on whitespace or non-whitespace runs of this length.
_LONG_RUN_THRESHOLD = 4096

# In UTF-8, whitespace starts with a byte up to 0x20 (space) or with one of these four lead bytes.
_IS_NON_WHITESPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Tokenizer:
    """A tokenizer loaded once from a ``tokenizers`` JSON file and broadcast, so executors do not need the file.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. Special token strings
    are encoded as ordinary text. Plain byte-level BPE runs on tiktoken, which produces the same ids
    several times faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        config = json.loads(config_json)
        self.size = tokenizers.Tokenizer.from_str(config_json).get_vocab_size()
        self.special_ids = [
            token["id"] for token in config["added_tokens"] if token["special"]
        ]
        self._shared = spark.sparkContext.broadcast(
            (config_json, _get_mergeable_ranks(config))
        )

    def pieces(
        self,
        batches: Iterable[pa.RecordBatch],
        max_length: int,
        eos_id: int,
        dtype: str,
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize (``doc_id``, ``text``) batches within a task, yielding ``TOKEN_SEGMENT_SCHEMA`` batches in order."""
        encoder = _Encoder(*self._shared.value)
        for batch in rebatch_by_text_size(batches):
            ids, token_counts = encoder.encode_all(batch["text"])
            ids = np.insert(ids.astype(dtype), np.cumsum(token_counts), eos_id)
            doc_lengths = token_counts + 1
            n_segments = -(-doc_lengths // max_length)
            doc_indices = lengths_to_segment_ids(n_segments)
            segment_indices = ranges(0, n_segments)
            stops = (
                doc_lengths[doc_indices]
                - (n_segments[doc_indices] - 1 - segment_indices) * max_length
            )
            starts = np.maximum(stops - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": segment_indices.astype(np.int32),
                    "start": starts,
                    "length": stops - starts,
                    "ids": to_binary_array(ids, (stops - starts) * ids.itemsize),
                }
            )


class _Encoder:
    """Per-task text encoder. ``ranks`` is the result of ``_get_mergeable_ranks``."""

    def __init__(self, config_json: str, ranks: dict[bytes, int] | None):
        self._definition = config_json
        self._general = None
        self._fast = None
        if ranks:
            self._fast = tiktoken.Encoding(
                "byte-level",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._fast:
            encoded = [self._encode(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array(list(map(len, encoded)))

        # Encode each distinct word once, batching words that cannot merge with a neighbour into one call.
        words, words_per_text = _split_at_word_boundaries(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        byte_lengths = pc.binary_length(words.dictionary).to_numpy()
        prefixes = np.frombuffer(unique_words.astype("S2"), np.uint8).reshape(-1, 2)
        batchable = _is_word_boundary(*prefixes.T) & (
            byte_lengths < _LONG_RUN_THRESHOLD // 2
        )
        batched_ids = self._encode(b"".join(unique_words[batchable]).decode())
        unbatched_ids = [
            self._encode(word.decode()) for word in unique_words[~batchable]
        ]
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batched_ids]),
            lengths_to_offsets(byte_lengths[batchable]),
        )
        token_counts = np.append(
            np.diff(offsets), np.fromiter(map(len, unbatched_ids), np.int64)
        )
        encoded_positions = (
            np.where(
                batchable, np.cumsum(batchable), batchable.sum() + np.cumsum(~batchable)
            )
            - 1
        )
        word_indices = encoded_positions[words.indices.to_numpy()]
        ids = np.concatenate([batched_ids, *unbatched_ids])[
            ranges(
                lengths_to_offsets(token_counts)[word_indices],
                token_counts[word_indices],
            )
        ]
        return ids, segment_sums(token_counts[word_indices], words_per_text)

    def _encode(self, text: str) -> np.ndarray:
        if self._fast and not _has_long_run(text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        self._general = self._general or tokenizers.Tokenizer.from_str(self._definition)
        self._general.encode_special_tokens = True
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def tokenize_documents(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row, append ``eos_id``, and split the result into segments.

    Only documents longer than ``max_length`` are split, and only the first segment may be shorter. Returns
    ``doc_id``, ``piece`` (zero-based segment index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces only ``eos_id``. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    return select_id_and_text(documents_df).mapInArrow(
        lambda batches: tokenizer.pieces(batches, max_length, eos_id, "<u4"),
        TOKEN_SEGMENT_SCHEMA,
    )


def _is_word_boundary(first_byte: np.ndarray, second_byte: np.ndarray) -> np.ndarray:
    """Return whether each byte pair is a space followed by non-whitespace, which always starts a new token."""
    return (first_byte == ord(" ")) & _IS_NON_WHITESPACE_LEAD_BYTE[second_byte]


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts by ``_is_word_boundary`` and return the dictionary-encoded word bytes and word count per text."""
    data = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.append(_is_word_boundary(data, np.roll(data, -1)), True)
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.diff(word_offsets)).dictionary_encode(), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _has_long_run(text: str) -> bool:
    stops = range(_LONG_RUN_THRESHOLD, len(text) + 1, _LONG_RUN_THRESHOLD)
    return any(
        len(text[stop - _LONG_RUN_THRESHOLD : stop].split(maxsplit=1)) < 2
        for stop in stops
    )


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if the tokenizer is a plain byte-level BPE that merges in id order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(config[name] for name in ("normalizer", "truncation", "padding"))
        or not all(token["special"] for token in config["added_tokens"])
        or not pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
    ):
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)):
        return None
    # Printable bytes map to their own code points; the rest map, in order, to code points starting at 256.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)))
    )
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*alphabet, *merged_tokens]
    }
