"""Tests for training shards of token IDs, verified by reading the files directly."""

import random
from pathlib import Path

import numpy as np
import pytest

from driftmap.errors import InvalidInputError
from driftmap.llm.feistel import FeistelPermutation
from driftmap.llm.training_order import read_sequences, write_training_order
from tests.llm import corpus

RNG = random.Random(7)
ROWS = [
    (doc_id, " ".join(corpus.words(RNG, RNG.randrange(30)))) for doc_id in range(40)
]
ROWS = [
    (None, "no id"),
    *ROWS,
    ROWS[-1],
    (41, None),
    (42, ""),
    (43, "a long text 🙂 " * 300),
]
END, LENGTH, PER_SHARD = 50256, 16, 25


def write(docs_df, tokenizer, folder, key="first"):
    manifest_df = write_training_order(
        docs_df, tokenizer, str(folder), key, LENGTH, PER_SHARD, passes=2
    )
    return sorted(manifest_df.collect())


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "odd name 100%"
    return folder, write(corpus.documents(spark, ROWS), tokenizer, folder)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) and list(permutation.backward(slots)) == list(
        indices
    )
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_different_keys_produce_uncorrelated_orders():
    indices = np.arange(5000)
    orders = [
        indices,
        *(FeistelPermutation(5000, key).forward(indices) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05


def test_shards_contain_every_token_once_in_permuted_order(written, plain_tokenizer):
    folder, manifest = written
    stream = [token for _, text in ROWS for token in [*plain_tokenizer(text), END]]
    slots = np.concatenate(
        [np.fromfile(folder / row.file, "<u2") for row in manifest]
    ).reshape(-1, LENGTH)
    restored = slots[
        FeistelPermutation(len(slots), "first").forward(np.arange(len(slots)))
    ]
    assert restored.ravel().tolist() == stream + [END] * (-len(stream) % LENGTH)
    assert [row.first_slot for row in manifest] == list(range(0, len(slots), PER_SHARD))
    assert {row.n_tokens for row in manifest} == {len(stream)}


def test_read_resumes_mid_shard(spark, written):
    folder, manifest = written
    resumed = sorted(read_sequences(spark, str(folder), from_slot=37).collect())
    all_bytes = b"".join((folder / row.file).read_bytes() for row in manifest)
    assert (
        resumed[0].slot == 37
        and b"".join(row.ids for row in resumed) == all_bytes[37 * LENGTH * 2 :]
    )


def test_output_is_independent_of_row_order_and_partitioning(
    spark, tokenizer, written, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_manifest = write(
        corpus.documents(spark, ROWS[::-1]).repartition(3), tokenizer, tmp_path
    )
    assert [row.sha256 for row in rerun_manifest] == [row.sha256 for row in written[1]]


def test_output_is_committed_once_even_for_empty_input(spark, tokenizer, tmp_path):
    with pytest.raises(InvalidInputError, match="never finished"):
        read_sequences(spark, str(tmp_path))
    assert write(corpus.documents(spark, []), tokenizer, tmp_path) == []
    assert read_sequences(spark, str(tmp_path)).count() == 0
    assert [path.name for path in Path(tmp_path).iterdir()] == ["manifest.jsonl"]
    with pytest.raises(InvalidInputError, match="already holds"):
        write(corpus.documents(spark, ROWS), tokenizer, tmp_path)
