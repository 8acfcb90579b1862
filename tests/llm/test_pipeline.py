"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from driftmap.files import list_directory
from driftmap.llm import jobs
from driftmap.llm.staging import settle
from driftmap.scratch import get_shared_folder
from driftmap.session import settings
from driftmap.sources.tables import read_table
from tests import builders as build

DOCUMENTS_SCHEMA = """
    doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_entities STRING, score STRING"""
RNG = random.Random(12)


def generate_text(n_words):
    return " ".join(
        "".join(RNG.choices("ka lo mi nu pe ra si".split(), k=3))
        for _ in range(n_words)
    )


def write_data_folder(folder, texts, item):
    rows = [
        (doc_id, text, "aa", None, len(text or ""), "extra", "extra")
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        build.make_arrow_table(
            build.rows_to_dicts(rows, DOCUMENTS_SCHEMA), DOCUMENTS_SCHEMA
        ),
        folder / "documents.parquet",
    )
    benchmark_table = build.make_arrow_table(
        [{"item_id": 1, "text": item}], "item_id BIGINT, text STRING"
    )
    pq.write_table(benchmark_table, folder / "benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_text(30)
    original = generate_text(200)
    texts = {
        1: original,
        2: generate_text(3000),
        3: None,
        4: "",
        5: "12345",
        6: original,
        7: f"{original} {generate_text(3)}",
    }
    # The email address is fictional.
    texts |= {
        8: f"{generate_text(50)} {benchmark_item} {generate_text(50)}",
        9: f"{generate_text(40)} Mr. Li at someone@example.org",
    }
    data_dir = write_data_folder(tmp_path, texts, benchmark_item)

    docs_df, ids_by_stage = read_table(spark, data_dir, "documents"), []
    input_dtypes = docs_df.dtypes
    for _, apply_stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        cleaned = {row.doc_id: row for row in docs_df.collect()}
        docs_df = settle(apply_stage(spark, docs_df, data_dir))
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})

    assert ids_by_stage == [
        {1, 2, 6, 7, 8, 9},
        {1, 2, 8, 9},
        {1, 2, 9},
        {1, 2, 9},
        {1, 2, 9},
    ]
    assert [cleaned[doc_id].text == texts[doc_id] for doc_id in (1, 2, 9)] == [
        True,
        True,
        False,
    ]
    assert "someone@" not in cleaned[9].text and cleaned[9].n_chars == len(
        cleaned[9].text
    )
    assert {(row.n_entities, row.score) for row in cleaned.values()} == {
        ("extra", "extra")
    }


def test_pipeline_handles_empty_corpus_and_deletes_intermediate_output(spark, tmp_path):
    initial_entries = set(list_directory(spark, get_shared_folder(spark)))
    packed_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, {}, generate_text(30))
    )
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
    (new_entry,) = (
        set(list_directory(spark, get_shared_folder(spark))) - initial_entries
    )
    assert new_entry in packed_df.inputFiles()[0]


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.PIPELINE_STAGES), [6, 8, 8, 8, None]))
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, n_rows):
    duplicate_text = generate_text(20)
    tied_text = generate_text(9)
    texts = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, generate_text(20)),
        (4, generate_text(100_000)),
    ]
    texts += [(5, tied_text), (6, tied_text[::-1])]
    rows = [
        (doc_id, text, "aa" if doc_id == 4 else None, None, None, None, "extra")
        for doc_id, text in texts
    ]
    docs_df = build.make_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs_df, write_data_folder(tmp_path, {}, generate_text(30))
    )
    if n_rows:
        assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, n_rows)
    else:
        assert result_df.filter("piece = 0").count() == len(rows)


def test_unlabelled_corpus_is_kept_with_warning_or_filtered_by_saved_model(
    spark, tmp_path, caplog
):
    data_dir = write_data_folder(tmp_path, {1: generate_text(200)}, "")
    jobs.language_model(spark, data_dir).write.parquet(f"{tmp_path}/model")
    docs_df = build.make_dataframe(
        spark, [(1, generate_text(20)), (2, "ελληνικά"), (3, "123")], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.filter_by_language(spark, docs_df, data_dir).count() == 2
    assert "No row has a lang" in caplog.text
    with settings(spark, {corpus_pipeline.LANGUAGE_MODEL_SETTING: f"{tmp_path}/model"}):
        assert [
            row.doc_id
            for row in corpus_pipeline.filter_by_language(
                spark, docs_df, data_dir
            ).collect()
        ] == [1]
