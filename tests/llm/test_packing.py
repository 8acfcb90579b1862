"""Test bin-packing plans against exhaustive search, and packed documents against their original token IDs."""

import functools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from driftmap.errors import InvalidInputError
from driftmap.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from driftmap.llm.packing import assemble_sequences, pack_pieces
from driftmap.llm.tokens import Tokenizer, tokenize_documents
from tests import builders as build
from tests.llm import corpus
from tests.oracle import assert_same_rows

CAPACITY = 40
PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, length BIGINT, rank STRING, bucket STRING, offset STRING"
)
no_deadline = settings(deadline=None, database=None, max_examples=300)


@functools.cache
def fewest_bins(lengths: tuple, room: int = 0) -> int:
    def count_bins_if_placed_next(index, length):
        remaining = lengths[:index] + lengths[index + 1 :]
        if length <= room:
            return fewest_bins(remaining, room - length)
        return 1 + fewest_bins(remaining, CAPACITY - length)

    return min(
        (count_bins_if_placed_next(*item) for item in enumerate(lengths)), default=0
    )


def get_bin_loads(patterns):
    return sorted(
        sum(Counter(contents).elements())
        for contents, n_bins in patterns
        for _ in range(n_bins)
    )


def assert_contiguous(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )


@no_deadline
@given(st.lists(st.integers(1, CAPACITY) | st.integers(9, 19), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remainder = reduce_by_dominance(Counter(lengths), CAPACITY)
    remaining_lengths = tuple(sorted(Counter(remainder).elements()))
    assert len(get_bin_loads(fixed)) + fewest_bins(remaining_lengths) == fewest_bins(
        tuple(sorted(lengths))
    )


@no_deadline
@given(st.lists(st.integers(1, CAPACITY) | st.integers(3, 6), max_size=80))
def test_histogram_packing_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), CAPACITY)) == sorted(
        loads
    )


def test_dominance_reduction_packs_pairs_and_triples():
    fixed, remainder = reduce_by_dominance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert [sorted(contents) for contents, _ in fixed] == [[99], [6, 94]] and len(
        remainder
    ) == 11
    assert reduce_by_dominance({45: 7, 28: 7, 26: 7}, 100) == (
        [({45: 1, 28: 1, 26: 1}, 7)],
        {},
    )


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for contents, n_bins in plan:
        assert sum(length * count for length, count in contents.items()) <= 2048
        packed_counts.update(
            {length: count * n_bins for length, count in contents.items()}
        )
    assert packed_counts == histogram and len(plan) < 10_000
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(map(np.prod, histogram.items())) / 2048
    )


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, plain_tokenizer
):
    rng = random.Random(11)
    texts = [" ".join(corpus.words(rng, rng.randrange(40))) for _ in range(60)]
    texts += [
        "".join(
            chr(rng.randrange(1, 0xD800)) + rng.choice(" 's\n1") for _ in range(2000)
        )
    ]
    texts += [
        None,
        "",
        "a <|endoftext|> b",
        " a" * 63,
        " a" * 64,
        "x" * 20_000 + " " * 20_000,
    ]
    packed_df = pack_pieces(
        tokenize_documents(
            corpus.documents(spark, list(enumerate(texts))), tokenizer, 64
        ),
        64,
    )
    rows = sorted(packed_df.collect())
    assert_contiguous(rows, 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {
        doc_id: [*plain_tokenizer(text), 0] for doc_id, text in enumerate(texts)
    }


def test_tokenization_matches_reference_at_whitespace_and_text_boundaries(
    spark, tokenizer, plain_tokenizer
):
    rng = random.Random(14)
    parts = [*"   \n\t\x1c\x85\xa0\u2003\u3000\x00.1é€あ", "'s", "a", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    pieces = sorted(
        tokenize_documents(
            corpus.documents(spark, list(enumerate(texts))), tokenizer
        ).collect()
    )
    assert [np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in pieces] == list(
        map(plain_tokenizer, texts)
    )
    assert tokenize_documents(
        corpus.documents(spark, [(1, None)]), tokenizer
    ).first().ids == bytes(4)


def test_salting_skewed_length_does_not_change_result(spark):
    rows = [
        (n, 0, 7 if n % 3 else 1 + n % CAPACITY, "extra", "extra", "stale")
        for n in range(300)
    ]
    rows += [
        rows[0],
        (None, None, 5, None, None, None),
        (1, 1, None, *"abc"),
        (1, 2, 0, *"abc"),
    ]
    packed = pack_pieces(
        build.make_dataframe(spark, rows, PIECES_SCHEMA), CAPACITY
    ).collect()
    assert_same_rows([row[:5] for row in packed], [row[:5] for row in rows])
    assert_contiguous([row for row in packed if row.length], CAPACITY)
    assert [(row.sequence_id, row.offset) for row in packed if not row.length] == [
        (None, None)
    ] * 2
    assert_same_rows(
        pack_pieces(
            build.make_dataframe(spark, rows[::-1], PIECES_SCHEMA).repartition(3),
            CAPACITY,
        ),
        packed,
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(InvalidInputError, match="longer than 40"):
        pack_pieces(
            build.make_dataframe(spark, [(1, 0, 41, *"abc")], PIECES_SCHEMA), CAPACITY
        )


def test_supports_other_tokenizer_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (piece,) = tokenize_documents(
        corpus.documents(spark, [(1, "Some  Words")]), Tokenizer(spark, path)
    ).collect()
    expected = (
        tokenizers.Tokenizer.from_file(path)
        .encode("Some  Words", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 0]
