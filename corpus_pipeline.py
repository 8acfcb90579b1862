"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including any extra ones.
Each stage handles texts of any length without truncation and returns empty output for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from driftmap.llm.decontamination import drop_contaminated, split_questions_and_answers
from driftmap.llm.jaccard import drop_near_duplicates
from driftmap.llm.jobs import SEQUENCE_LENGTH
from driftmap.llm.language import (
    filter_by_language_score,
    load_language_model,
    train_language_model,
)
from driftmap.llm.packing import pack_pieces
from driftmap.llm.staging import settle
from driftmap.llm.surrogates import replace_entities, get_session_secret
from driftmap.llm.tokens import Tokenizer, tokenize_documents
from driftmap.scratch import disposable_scratch, new_scratch_path
from driftmap.sources.tables import read_table

# Config key for the path of a model table saved by the ``language_model`` job.
LANGUAGE_MODEL_SETTING = "spark.driftmap.language.model"


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly written in one known language.

    Uses the saved model at ``LANGUAGE_MODEL_SETTING`` if set, otherwise trains one on the rows that have
    a ``lang``. Texts that are null, empty, without letters or evenly split between two languages are
    dropped. Duplicate rows and rows without a label or id are scored on their text like any other row.
    If the model has no languages, logs a warning and drops only texts without letters.
    """
    model_path = spark.conf.get(LANGUAGE_MODEL_SETTING, None)
    model = (
        load_language_model(spark.read.parquet(model_path))
        if model_path
        else train_language_model(docs)
    )
    if model.languages:
        return filter_by_language_score(docs, model)
    message = "No row has a lang and %s names no model, so no document is dropped for its language."
    logging.getLogger("driftmap").warning(message, LANGUAGE_MODEL_SETTING)
    return docs.filter(col("text").rlike(r"\p{L}"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates.

    Null and empty texts never count as duplicates, and rows with a null id are kept. Rows that share an
    id are treated as one document and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a test item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows that share an id,
    including a null id, are kept or dropped together.
    """
    return drop_contaminated(
        docs, split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute ``n_chars``.

    No rows are dropped, and duplicate rows get the same surrogates. A null text keeps its ``n_chars``.
    """
    pseudonymized_df = replace_entities(docs, get_session_secret(spark), count_as=None)
    return pseudonymized_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a sequence and offset, and add a checksum of its token ids.

    A null or empty text produces one single-token piece. Duplicate rows are packed separately, null ids
    are passed through, and ties in length are broken by id.
    """
    pieces_df = tokenize_documents(docs, Tokenizer(spark), SEQUENCE_LENGTH)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


PIPELINE_STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet.

    Intermediate tables contain PII and the mappings that reverse its surrogates. Each stage's scratch tables
    are therefore deleted when it ends, and only the final output is retained, whether the run succeeds or fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    result_path = new_scratch_path(spark)
    with disposable_scratch(spark):
        paths = [*(new_scratch_path(spark) for _ in PIPELINE_STAGES[1:]), result_path]
        for (_, apply_stage), path in zip(PIPELINE_STAGES, paths):
            with disposable_scratch(spark):
                docs = settle(apply_stage(spark, docs, sf_dir), path)
    return docs
