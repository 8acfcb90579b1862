"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import builders as build

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "block shard count row item length position score names kind value size result rank digest".split()


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns that expose name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        build.make_dataframe(spark, rows, schema).coalesce(2).withColumns(extra_columns)
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited
