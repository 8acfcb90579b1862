"""Tests for the LLM jobs and their CLI, using the sample tables."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from driftmap import cli
from driftmap.llm import jobs
from driftmap.llm.__main__ import get_commands
from tests.mounts import get_viewfs_uri
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def test_contamination_flags_only_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    items = [
        text.casefold()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_license_scan_identifies_every_notice(spark, sample_dir, texts):
    license_by_phrase = {
        "gnu general public license version 3": "GPL-3.0-only",
        "all rights reserved": "All-Rights-Reserved",
        "mit license": "MIT",
        "cc by nc 4 0": "CC-BY-NC-4.0",
        "apache license version 2 0": "Apache-2.0",
    }
    detected = {
        row.doc_id: set(row.licenses)
        for row in jobs.license_scan(spark, sample_dir).collect()
    }
    for doc_id, text in texts.items():
        normalized = re.sub(r"\W+", " ", text.lower())
        assert detected[doc_id] == {
            name for phrase, name in license_by_phrase.items() if phrase in normalized
        }
        assert bool(detected[doc_id]) == bool(
            re.search("licens|rights reserved", normalized)
        )


def test_cli_requires_secret_for_pii_surrogates(spark, sample_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["pii_surrogates", sample_dir], get_commands())
    assert "spark.driftmap.surrogate.secret" in capsys.readouterr().err


def test_packing_preserves_token_ids_and_is_near_optimal(
    spark, sample_dir, texts, plain_tokenizer
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*plain_tokenizer(text), 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    packed = jobs.best_fit_packing(spark, sample_dir).collect()
    loads = defaultdict(int)
    assert_same_rows([row[:5] for row in packed], expected)
    for row in packed:
        loads[row.sequence_id] += row.length
    assert (
        max(loads.values()) <= 2048
        and len(loads) <= 1.01 * sum(loads.values()) / 2048 + 1
    )


def test_slot_offsets_and_checksums_match_shard_files(spark, sample_dir, tmp_path):
    slots = jobs.training_shards(spark, sample_dir, str(tmp_path)).collect()
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*.bin")}
    assert (
        sorted(row.sequence for row in slots)
        == sorted(row.slot for row in slots)
        == list(range(len(slots)))
    )
    for row in slots:
        assert (
            zlib.crc32(files[row.file][row.byte_offset : row.byte_offset + 2 * 2048])
            == row.ids_crc32
        )


def test_cli_writes_warc_archive_and_listing(spark, sample_dir, tmp_path):
    root = get_viewfs_uri(spark, tmp_path)
    cli.main(
        [
            "warc_archive",
            sample_dir,
            "--output-dir",
            f"{root}/warc",
            "--save-to",
            f"{root}/list",
        ],
        get_commands(),
    )
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        payload = page["html"].encode()
        expected.append(
            (
                page["page_id"],
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
        )
    assert_same_rows(
        [row[:3] for row in spark.read.parquet(f"{tmp_path}/list").collect()], expected
    )
    assert (tmp_path / "warc" / "manifest.jsonl").exists()
