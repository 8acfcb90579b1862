"""Pseudonymize PII and secrets with surrogate values, using only built-in Spark functions.

All mentions of an entity get the same surrogate across documents, regardless of formatting or case, and
distinct entities get distinct surrogates. Without the secret key, a surrogate reveals only the format of
the original value. The key's digest appears in query plans, so Spark logs are as sensitive as the key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from driftmap.llm.entities import classify_mention, build_mention_pattern
from driftmap.llm.people import (
    GENDERS,
    given_names_by_title,
    distinct_name_words,
    extract_person_names,
    extract_candidate_names,
)
from driftmap.llm.staging import settle
from driftmap.llm.surrogate_values import (
    generate_surrogate,
    canonicalize_entity,
    format_surrogate,
    passes_luhn_check,
)
from driftmap.operators.relational import join_lookup, union_all

# Retries relax the format, so only a corpus containing half of all IPv4 addresses can reach this limit.
MAX_ATTEMPTS = 64

# Spark redacts config values from its logs when the key contains "secret".
SECRET_KEY_CONF = "spark.driftmap.surrogate.secret"


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret key from the session config. If it is unset, warn and return an empty string."""
    secret_key = spark.conf.get(SECRET_KEY_CONF, "")
    if not secret_key:
        message = "%s is not set, so anyone can test a guess of a real value against its surrogate."
        logging.getLogger("driftmap").warning(message, SECRET_KEY_CONF)
    return secret_key


def replace_entities(
    documents_df: DataFrame,
    secret_key: str,
    count_as: str | None = "n_entities",
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Replace entities in ``documents_df`` (``doc_id``, ``text``) with surrogates and count replacements per row.

    Covers email, IP and MAC addresses; phone, bank account, payment card and social security numbers;
    labelled secrets of any length, well-known tokens, private keys and passwords in URLs; and person names,
    including other occurrences of their words in the same text. Initials and name particles are preserved.
    A 16-digit number is a card unless it is labelled as an order or similar and fails the Luhn check.

    Names are detected by a title, a known given or family name, or context words like "Dear" and "said".
    An optional ``given_names`` lookup table (``name``, ``gender``) of any size extends the built-in list.
    A given name keeps its known gender or the one implied by a title anywhere in the corpus, with female
    taking precedence on conflict.

    Texts without entities, including null and empty ones, are unchanged, and long texts are not truncated.
    All rows are preserved, including duplicates and rows with null ids. All columns are preserved, except
    that an existing ``count_as`` column is overwritten. Empty input produces empty output.
    """
    text_key = struct(col("doc_id").alias("id"), xxhash64("text").alias("hash")).alias(
        "text_key"
    )
    texts_df = documents_df.select(
        text_key, "text", extract_person_names(col("text")).alias("people")
    )
    if given_names is not None:
        given_names = given_names.select(
            lower("name").alias("identity"), lower("gender").alias("gender")
        )
        texts_df = _with_known_person_names(texts_df, given_names)
    matches = regexp_extract_all("text", build_mention_pattern(col("names")), 0).alias(
        "mentions"
    )
    with_names_df = texts_df.withColumn("names", distinct_name_words(col("people")))
    # Materialize before filtering so that predicate pushdown does not evaluate the regexes twice.
    matches_df = settle(
        with_names_df.select("text_key", "people", "names", matches)
    ).filter(size("mentions") > 0)
    mentions_df = settle(
        _with_genders(_classify_mentions(matches_df), matches_df, given_names)
    )
    kind, value = col("kind"), col("value")
    surrogates_df = assign_surrogates(
        mentions_df.filter(kind.isNotNull()).select("kind", "identity"), secret_key
    )

    new_value = when(
        kind.isNotNull(), format_surrogate(kind, col("surrogate"), value)
    ).otherwise(value)
    replacement = struct("place", concat("lead", new_value).alias("text"))
    replacements_df = (
        join_lookup(mentions_df, surrogates_df, ["kind", "identity"], "left")
        .groupBy("text_key")
        .agg(
            sort_array(collect_list(replacement))["text"].alias("replacements"),
            count(kind).alias("count"),
        )
        .join(
            matches_df.select("text_key", "names").dropDuplicates(["text_key"]),
            "text_key",
        )
    )
    unmatched_spans = split("row.text", build_mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(
            unmatched_spans,
            "replacements",
            lambda span, repl: concat_ws("", span, repl),
        ),
        "",
    )
    text = when(col("replacements").isNotNull(), rewritten).otherwise(col("row.text"))
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(count_as, coalesce("count", lit(0)).cast("int"))
    keyed_df = documents_df.select(struct("*").alias("row"), text_key)
    return (
        join_lookup(keyed_df, replacements_df, ["text_key"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``identity``) pair, retrying on collisions.

    A candidate collides if it equals a real value in the corpus, is already assigned, or is also generated
    for an identity that sorts earlier. Given names are permuted among themselves, so their surrogates may
    be another person's real name.
    """
    pending_df = settle(entities_df.select("kind", "identity").distinct())
    real_values_df = pending_df.filter(col("kind") != "given_name").toDF(
        "kind", "surrogate"
    )
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = generate_surrogate(
            col("kind"), col("identity"), secret_key, attempt
        )
        candidates_df = settle(pending_df.withColumn("surrogate", candidate))
        reserved_df = union_all([real_values_df, *assigned_dfs]).select(
            "kind", "surrogate"
        )
        deduplicated_df = candidates_df.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        assigned_dfs.append(
            settle(
                deduplicated_df.join(reserved_df, ["kind", "surrogate"], "left_anti")
            )
        )
        pending_df = settle(
            pending_df.join(assigned_dfs[-1], ["kind", "identity"], "left_anti")
        )
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts."
    )


def _with_known_person_names(texts_df: DataFrame, given_names: DataFrame) -> DataFrame:
    candidates_df = texts_df.select(
        "text_key", explode(extract_candidate_names(col("text"))).alias("person")
    )
    candidates_df = candidates_df.withColumn(
        "identity", lower(substring_index("person", " ", 1))
    )
    known_names_df = join_lookup(candidates_df, given_names, ["identity"], "left_semi")
    known_names_df = settle(
        known_names_df.groupBy("text_key").agg(collect_set("person").alias("listed"))
    )
    people = concat("people", coalesce("listed", array()))
    return join_lookup(texts_df, known_names_df, ["text_key"], "left").withColumn(
        "people", people
    )


def _classify_mentions(matches_df: DataFrame) -> DataFrame:
    """Return each mention's ``lead``, ``value``, ``identity`` and ``kind`` (null if not sensitive)."""
    kind, value = col("kind"), col("value")
    return (
        matches_df.select("text_key", posexplode("mentions").alias("place", "mention"))
        .distinct()
        .select("*", inline(array(classify_mention(col("mention")))))
        .withColumn("value", substr("mention", length("lead") + 1))
        .withColumn(
            "kind",
            when(kind != "reference", kind).when(passes_luhn_check(value), "card"),
        )
        .select(
            "text_key",
            "place",
            "kind",
            "lead",
            "value",
            canonicalize_entity(kind, value).alias("identity"),
        )
    )


def _with_genders(
    mentions_df: DataFrame, matches_df: DataFrame, given_names: DataFrame | None
) -> DataFrame:
    """Reclassify a family name as a given name corpus-wide if any title or the lookup table supplies a gender."""
    titled_dfs = (
        matches_df.select(
            explode(given_names_by_title(gender, col("people"))), lit(gender)
        )
        for gender in GENDERS
    )
    evidence_dfs = [df.toDF("identity", "gender") for df in titled_dfs]
    if given_names is not None:
        evidence_dfs.append(given_names.filter(col("gender").isin(*GENDERS)))
    genders_df = settle(
        union_all(evidence_dfs).groupBy("identity").agg(F.min("gender").alias("gender"))
    )
    new_kind = when(col("kind") == "family_name", concat("gender", lit("_name")))
    return join_lookup(mentions_df, genders_df, ["identity"], "left").withColumn(
        "kind", coalesce(new_kind, "kind")
    )
