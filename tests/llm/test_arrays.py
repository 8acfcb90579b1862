"""Tests for the array utilities and word splitters used within tasks."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from driftmap.llm import arrays
from driftmap.llm.words import blank_separated_words, folded_words

LONGS = st.integers(-(2**63), 2**63 - 1)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(LONGS | st.integers(-4, 4)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.int64)
    assert (
        arrays.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


@no_deadline
@given(st.lists(st.lists(LONGS | st.integers(0, 300), min_size=1), min_size=1))
def test_integer_packing_round_trips_with_mixed_widths(groups):
    packed = [
        arrays.pack_integers(np.array(group), np.array([len(group)]))
        for group in groups
    ]
    unpacked = arrays.unpack_integers(
        pa.chunked_array(packed), np.array(list(map(len, groups)))
    )
    assert unpacked.tolist() == sum(groups, [])


@no_deadline
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_slices_cover_all_rows_and_fit_limit_excluding_last_row(sizes, limit):
    batches = [
        sizes[row_slice]
        for row_slice in arrays.slice_by_size(np.array(sizes, np.int64), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) <= limit for batch in batches)


@no_deadline
@given(st.lists(st.text("aAÉé. \t\n\r\x0b\x0c\x1c\x85\xa0\x00"), min_size=1))
def test_whitespace_splitting_and_lowercasing_are_ascii_only(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    actual = blank_separated_words(pa.array(texts))
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.hashes().view(np.uint64).tolist() == list(
        map(xxhash.xxh3_64_intdigest, sum(expected, []))
    )


def test_folded_words_ignore_case_width_and_punctuation():
    actual = folded_words(
        pa.array(["Straße, ＣＡＦÉ—東京!", "", "...", "STRASSE café 東 京"])
    )
    assert actual.counts.tolist() == [4, 0, 0, 4]
    assert actual.hashes()[:4].tolist() == actual.hashes()[4:].tolist()
    assert folded_words(pa.array([""])).counts.tolist() == [0]
