"""Tests for WARC output, read back with the library and as raw gzip. The corrupt data is synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re

import pytest

from driftmap.llm.warc import read_warc, write_warc
from driftmap.llm.warc_records import read_pages
from tests.llm import corpus
from tests.oracle import assert_same_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RNG = random.Random(10)
ROWS = [
    (n, f"https://example.org/{RNG.randrange(40)}", RNG.randbytes(300).hex())
    for n in range(150)
]
ROWS += [
    (n, "https://example.org/hot", "<p>the same page</p>") for n in range(200, 280)
]
ROWS += [
    (-1, None, None),
    (300, "https://example.org/ü", ""),
    (301, "https://example.org/a", "é🙂\r\n\r\nWARC/1.1\r\n\x00"),
    (302, "https://example.org/b", RNG.randbytes(1 << 20).hex()),
    (None, "https://example.org/c", ROWS[0][2]),
]
FILE_BYTES = 8000


def write(pages_df, folder, **options):
    return sorted(
        write_warc(
            pages_df, str(folder), file_bytes=FILE_BYTES, min_ranges=40, **options
        ).collect()
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    return folder, write(
        corpus.documents(spark, ROWS + ROWS[:5] + ROWS[228:230], PAGES_SCHEMA), folder
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, written):
    expected = []
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in ROWS
            if (text or "") == (html or "") and other_id is not None
        )
        record_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                url,
                *record_fields,
                len(payload),
                digest,
                payload if canonical_id == page_id else None,
            )
        )
    assert_same_rows(read_warc(spark, str(written[0])).drop("file"), expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(written):
    folder, manifest = written
    assert {path.name for path in folder.iterdir()} == {
        "manifest.jsonl",
        *(row.file for row in manifest),
    }
    assert len({row.file.split("-")[1] for row in manifest}) in range(2, len(manifest))
    urls = []
    for row in manifest:
        data = (folder / row.file).read_bytes()
        assert hashlib.sha256(data).hexdigest() == row.sha256
        assert len(data) <= FILE_BYTES or row.n_pages == 1
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        urls += re.findall(rb"\r\nWARC-Target-URI: (http\S+)", gzip.decompress(data))
    assert urls == sorted(urls) and sum(row.n_pages for row in manifest) == len(ROWS)


def test_output_is_independent_of_row_order_and_partitioning(spark, written, tmp_path):
    rerun_manifest = write(
        corpus.documents(spark, ROWS[::-1], PAGES_SCHEMA).repartition(5), tmp_path
    )
    assert [row.sha256 for row in rerun_manifest] == [row.sha256 for row in written[1]]


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, "a b\r\nWARC-Type: x", "tiny"),
        (2, "", "tiny"),
        (3, "c", "large"),
        (4, "d", "large"),
    ]
    write(corpus.documents(spark, rows, PAGES_SCHEMA), tmp_path, min_revisit_bytes=5)
    (tmp_path / "pages-of-a-lost-task.warc.gz").write_bytes(b"not listed")
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("url", "refers_to"),
        [("a%20b%0D%0AWARC-Type:%20x", None), (None, None), ("c", 4), ("d", None)],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write(corpus.documents(spark, [], PAGES_SCHEMA), tmp_path) == []
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_rejects_modified_and_truncated_records(written):
    folder, manifest = written
    data = gzip.decompress((folder / manifest[0].file).read_bytes())
    for corrupt_data in (data.replace(b"200 OK", b"404 NO"), data[:-9]):
        with pytest.raises(OSError):
            list(read_pages(io.BytesIO(corrupt_data)))
