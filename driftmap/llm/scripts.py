"""Tokenize texts into words with their Unicode scripts and character offsets."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from driftmap.llm.arrays import lengths_to_offsets, to_binary_array

# Supported Unicode scripts. Letters from any other script are grouped under ``OTHER_SCRIPT``.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Syriac Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Cherokee "
    "Khmer Mongolian Hiragana Katakana Han"
).split()

# Character class IDs: these three, followed by one per entry in ``SCRIPTS``.
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
N_CLASSES = OTHER_SCRIPT + 1 + len(SCRIPTS)


class ScriptWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The vocabulary consists of ``letters`` (lowercase code points, with a space before and after each
    word), ``lengths`` (excluding that padding) and ``scripts``. ``counts`` holds the number of words per
    text. Each word occurrence has a vocabulary index in ``codes`` and character offsets into its text in
    ``starts`` (inclusive) and ``ends`` (exclusive).
    """

    letters: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(all_chars), NO_LETTER, np.uint8)
    patterns = [
        r"\p{M}+",
        r"\p{L}+",
        *(rf"[\p{{{script}}}&&\p{{L}}]+" for script in SCRIPTS),
    ]
    for class_id, pattern in enumerate(patterns, MARK):
        for match in regex.finditer(pattern, all_chars, regex.VERSION1):
            classes[match.start() : match.end()] = class_id
    return classes


def split_words_by_script(texts: pa.Array, class_lookup: np.ndarray) -> ScriptWords:
    """Split texts into runs of same-script letters, including their combining marks."""
    code_points = _code_points(" " + " ".join(texts.to_pylist()))
    class_ids = class_lookup[code_points]
    in_word = class_ids != NO_LETTER
    is_script_boundary = (class_ids[1:] != class_ids[:-1]) & (
        np.minimum(class_ids[1:], class_ids[:-1]) > MARK
    )
    run_starts = np.flatnonzero(
        np.append(True, (in_word[1:] != in_word[:-1]) | is_script_boundary)
    )
    run_lengths = np.diff(run_starts, append=len(code_points))
    is_word = np.maximum.reduceat(class_ids, run_starts) > MARK
    words = (
        to_binary_array(code_points, run_lengths * code_points.itemsize)
        .filter(is_word)
        .dictionary_encode()
    )

    space = " ".encode("utf-32-le")
    padded_vocabulary = b"".join(
        space + word + space for word in words.dictionary.to_numpy(zero_copy_only=False)
    )
    letters = _code_points(padded_vocabulary.decode("utf-32-le").lower())
    left_pads, right_pads = np.flatnonzero(letters == ord(" ")).reshape(-1, 2).T

    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    counts = np.diff(np.searchsorted(run_starts[is_word], text_starts))
    starts = run_starts[is_word] - np.repeat(text_starts[:-1], counts)
    scripts = np.maximum.reduceat(class_lookup[letters], left_pads)
    codes = words.indices.to_numpy()
    return ScriptWords(
        letters,
        right_pads - left_pads - 1,
        scripts,
        counts,
        codes,
        starts,
        starts + run_lengths[is_word],
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
