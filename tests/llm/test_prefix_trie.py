"""Test the prefix trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftmap.llm import jobs, jobs_sql
from driftmap.llm.member_digests import with_terminal_ids_digest
from driftmap.llm.parentheses import BalancedParentheses
from driftmap.llm.prefix_trie import build_trie
from tests.builders import make_dataframe
from tests.llm.corpus import documents
from tests.oracle import assert_matches_sql, assert_same_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def build_reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    words_saved = Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, n_words = ids_by_prefix[node], (
            len(node[-1][1].encode().split()) if node else 0
        )
        leaf_counts[node] += not child_counts[node]
        words_saved[node] += (len(ids) - 1) * n_words
        terminal_ids = ",".join(
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        totals = len(ids), child_counts[node], leaf_counts[node], words_saved[node]
        yield ids[0], len(node), parent_id, *totals, n_words, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
        leaf_counts[node[:-1]] += leaf_counts[node]
        words_saved[node[:-1]] += words_saved[node]


@given(
    st.lists(st.tuples(st.integers(1, 70), st.integers(1, 70)), min_size=1, max_size=40)
)
def test_navigation_matches_stack_based_traversal(runs):
    text = ""
    for n_open, n_close in runs:
        text += "(" * n_open
        text += ")" * min(n_close, text.count("(") - text.count(")"))
    text += ")" * (text.count("(") - text.count(")"))
    stack, close_by_open, depths = [], {}, []
    for position, char in enumerate(text):
        if char == "(":
            depths.append(len(stack))
            stack.append(position)
        else:
            close_by_open[stack.pop()] = position

    tree = BalancedParentheses(
        np.packbits([char == "(" for char in text], bitorder="little")
    )
    open_positions = tree.opens()
    assert dict(zip(open_positions, tree.find_close(open_positions))) == close_by_open
    assert tree.excess_before(open_positions).tolist() == depths
    assert tree.rank_leaf(open_positions).tolist() == [
        text[:position].count("()") for position in open_positions
    ]


@pytest.mark.parametrize(
    "shard_turns, piece_turns", [(1 << 17, 4096), (1, 4096), (25, 3), (9, 1)]
)
def test_trie_is_independent_of_sharding(spark, configure, shard_turns, piece_turns):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    sample_turns = [
        ("user", "hello there"),
        ("bot", "hello there"),
        (None, None),
        ("", ""),
        ("a", "b c"),
        ("ab", " c"),
    ]
    conversations = {
        conv_id: rng.choices(sample_turns, [8, 2, 1, 1, 1, 1], k=rng.randrange(9))
        for conv_id in range(-20, 150)
    }
    conversations |= {
        conv_id: [sample_turns[0], ("bot", "x y\tz\x0b")]
        for conv_id in range(990, 1040)
    }
    conversations |= {
        conv_id: [("user", "long " * 100_000 + str(conv_id % 2))]
        for conv_id in (201, 202, 203)
    }
    rows = [
        (conv_id, 10 * index - 25 if index else None, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids_df = make_dataframe(spark, list(zip(conversations)), "conv_id BIGINT")
    trie = build_trie(
        documents(spark, rows, TURNS_SCHEMA), ids_df, shard_turns, piece_turns
    )
    assert_same_rows(
        with_terminal_ids_digest(trie), build_reference_trie(conversations)
    )


def test_orders_tied_turns_deterministically_and_keeps_duplicates(spark):
    rows = [
        (1, 0, "u", "a"),
        (1, 0, "u", "b"),
        (2, 7, "u", "b"),
        (2, 7, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    trie = build_trie(documents(spark, [*rows, *[(3, 0, "u", "c")] * 2], TURNS_SCHEMA))
    expected = {
        1: [("u", "a"), ("u", "b")],
        2: [("u", "a"), ("u", "b")],
        3: [("u", "c")] * 2,
    }
    assert_same_rows(with_terminal_ids_digest(trie), build_reference_trie(expected))


def test_empty_input_produces_empty_trie(spark):
    assert with_terminal_ids_digest(
        build_trie(documents(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.conversation_trie(spark, sample_dir),
        jobs_sql.CONVERSATION_TRIE,
        sample_dir,
    )
