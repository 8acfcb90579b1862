"""Jobs that run each operator on its full input table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``embeddings`` (``vec_id``,
``embedding``), ``pages`` (``page_id``, ``url``, ``html``), ``benchmark`` (``item_id``, ``text``) and
``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from driftmap.llm import (
    backoff,
    decontamination,
    impact_search,
    jaccard,
    language,
    training_order,
    warc,
)
from driftmap.llm.collocations import score_collocations, top_collocations
from driftmap.llm.copies import content_digest, find_exact_duplicates
from driftmap.llm.licenses import scan_licenses
from driftmap.llm.member_digests import with_terminal_ids_digest
from driftmap.llm.packing import pack_pieces
from driftmap.llm.phrases import find_frequent_phrases
from driftmap.llm.prefix_trie import build_trie
from driftmap.llm.staging import settle
from driftmap.llm.surrogates import replace_entities, get_session_secret
from driftmap.llm.tokens import Tokenizer, tokenize_documents
from driftmap.llm.words import clean_text
from driftmap.scratch import new_scratch_path
from driftmap.sources.tables import read_table

SEQUENCE_LENGTH = 2048


def lm_scoring(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with a Stupid Backoff n-gram model built from all other documents."""
    return backoff.score_documents(
        read_table(spark, data_dir, "documents"), order=order
    )


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each id divisible by ``query_every``."""
    vectors = settle(
        impact_search.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return impact_search.search(impact_search.build_index(vectors), queries, k)


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), threshold, width, count_links
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, given_names_path: str | None = None
) -> DataFrame:
    """Replace PII and secrets in each document's text with synthetic values.

    ``given_names_path`` is an optional Parquet table of additional given names (``name``, ``gender``).
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    given_names = spark.read.parquet(given_names_path) if given_names_path else None
    return replace_entities(
        documents, get_session_secret(spark), given_names=given_names
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark test item."""
    items = decontamination.split_questions_and_answers(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"), items
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_key: str = "epoch-0",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled shards of token ids, then read them back and return one row per slot."""
    output_path = output_dir or new_scratch_path(spark)
    tokenizer = Tokenizer(spark, tokenizer_path)
    documents = read_table(spark, data_dir, "documents")
    manifest = training_order.write_training_order(
        documents, tokenizer, output_path, order_key, SEQUENCE_LENGTH
    )
    n_sequences = manifest.agg(F.sum("n_sequences")).first()[0] or 0
    return (
        training_order.read_sequences(spark, output_path)
        .select("slot", "file", "byte_offset", crc32("ids").alias("ids_crc32"))
        .transform(settle)
        .withColumn(
            "sequence",
            training_order.sequence_in_slot(col("slot"), n_sequences, order_key),
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third of the documents (``held_out``) from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def language_model(
    spark: SparkSession, data_dir: str, rows_per_language: int = 5000
) -> DataFrame:
    """Train a language ID model on labelled documents, as a table that can be saved for unlabelled corpora."""
    return language.count_features(
        read_table(spark, data_dir, "documents"), rows_per_language
    )


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files with deduplicated payloads, then read back the record metadata."""
    output_path = output_dir or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), output_path)
    records = warc.read_warc(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Bin-pack all documents into as few training sequences as possible and return each chunk's placement."""
    documents = read_table(spark, data_dir, "documents")
    chunks = tokenize_documents(
        documents, Tokenizer(spark, tokenizer_path), SEQUENCE_LENGTH
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by lift, the ratio of observed to expected co-occurrence."""
    phrases = find_frequent_phrases(
        read_table(spark, data_dir, "documents"), min_count, max_words
    )
    return top_collocations(score_collocations(phrases).drop("cut"), top)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the id to keep among its exact duplicates."""
    digest = content_digest(clean_text()).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, data_dir, "documents"), digest)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix with the number of words saved by prefix sharing."""
    return with_terminal_ids_digest(
        build_trie(read_table(spark, data_dir, "conversations"))
    )
