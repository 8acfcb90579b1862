"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using Spark built-in functions.

Each text is split into sentences, which are normalised and mapped to known sentence identifiers.
Ordered rules then map identifier sequences to licences. The scan is a single projection with no
shuffle, and a text with no legal keywords costs only one regex search.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    struct,
    transform,
    when,
)

from driftmap.llm.license_rules import (
    CATEGORIES,
    CUES,
    INCIDENTAL_MENTIONS,
    LEGAL_CUES,
    REWRITE_RULES,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    UNRATED,
    LicenseRule,
)

# A single line break does not end a sentence, since notices are usually wrapped and commented out.
_SENTENCE_END = r"\.(?<!\bv\.)[^\p{L}\p{N}\s]{0,8}+(?:\s|$)|\n[^\p{L}\p{N}\n]*+\n"

# Regex replacements that normalise a lowercased sentence for pattern matching.
_NORMALISATIONS = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"(?:(?<=gpl)| )v(?:er)? ?(?=\d)", " version "),
    (r"^ | $", ""),
    *REWRITE_RULES,
)
_ANY_SENTENCE = rf"(?<!\S)(?:{'|'.join(SENTENCE_PATTERNS.values())})(?!\S)"

# Captures each licence (group 1) in the expression following an SPDX tag.
_SPDX_NAME = r"(?:(?i:SPDX-License-Identifier):|\G(?!\A)(?: WITH [\w.-]+)?\)* (?:AND|OR))[ \t(]*(\w[\w.-]*\w\+?)"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect licences declared anywhere in the text of each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``licenses`` (distinct, in order of appearance), ``license`` and ``category``
    (for the most restrictive licence, last by name on a tie) and the matched ``sentence_ids``.
    "All rights reserved" directly before a licence is treated as part of its notice. All names joined by
    "and" or "or" are included, so a choice of licences is rated by the most restrictive. Negated grants
    and incidental mentions in a licence's full text are excluded. Unrecognised SPDX identifiers are
    listed verbatim and categorised as ``unrated``.

    Texts that declare no licence, including null and empty texts, get empty ``licenses`` and a null
    ``license`` and ``category``. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    identifiers = col("sentence_ids")
    matched_licenses = array_union(
        _apply_license_rules(identifiers), _extract_spdx_names(col("text"))
    )
    licenses = when(size(identifiers) > 0, matched_licenses).otherwise(identifiers)
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in LICENSE_RULES}
    rank_map = from_json(lit(json.dumps(ranks)), "map<string, int>")

    def with_rank(name: Column) -> Column:
        rank = coalesce(rank_map[name], lit(CATEGORIES.index(UNRATED)))
        return struct(rank.alias("rank"), name.alias("name"))

    return (
        documents.select(
            "doc_id", "text", sentence_ids(col("text")).alias("sentence_ids")
        )
        .withColumn("licenses", licenses)
        .withColumn("strictest", array_max(transform("licenses", with_rank)))
        .select(
            "doc_id",
            "licenses",
            col("strictest.name").alias("license"),
            get(lit(list(CATEGORIES)), col("strictest.rank")).alias("category"),
            "sentence_ids",
        )
    )


def sentence_ids(text: Column) -> Column:
    """Return the identifiers of a text's licence sentences, in order. One sentence can match several."""
    sentences = F.filter(
        split(lower(text), _SENTENCE_END), lambda sentence: sentence.rlike(CUES)
    )
    identifiers = flatten(
        transform(transform(sentences, _normalise_sentence), _classify_sentence)
    )
    return when(lower(text).rlike(CUES), identifiers).otherwise(
        array().cast("array<string>")
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _classify_sentence(sentence: Column) -> Column:
    def get_identifier(phrase: Column) -> Column:
        candidates = (
            when(phrase.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        )
        return coalesce(*candidates)

    is_unknown = sentence.rlike(LEGAL_CUES) & ~sentence.rlike(_ANY_SENTENCE)
    phrases = regexp_extract_all(sentence, lit(_ANY_SENTENCE), 0)
    return when(is_unknown, array(lit(UNKNOWN))).otherwise(
        transform(phrases, get_identifier)
    )


def _apply_license_rules(identifiers: Column) -> Column:
    """Apply the rules in order, replacing matches with ``<license>``, and return the distinct licences."""
    exclusions = [
        [rf"(?<! title) (?:{mention})\b", "", context]
        for context, mention in INCIDENTAL_MENTIONS.items()
    ]
    steps = lit(
        [
            *exclusions,
            *(
                [_build_rule_pattern(rule), f" <{rule.license}>", ""]
                for rule in LICENSE_RULES
            ),
        ]
    )

    def apply_step(acc: Column, step: Column) -> Column:
        return when(
            rlike(acc, step[2]), regexp_replace(acc, step[0], step[1])
        ).otherwise(acc)

    rewritten = aggregate(
        steps, concat(lit(" "), array_join(identifiers, " ")), apply_step
    )
    return array_distinct(regexp_extract_all(rewritten, lit("<(.+?)>"), 1))


def _extract_spdx_names(text: Column) -> Column:
    """Extract licence names from SPDX tags, normalising known names to their canonical spelling."""
    canonical_names = {
        spelling.lower(): name
        for name in (rule.license for rule in LICENSE_RULES)
        for spelling in (name, name.removesuffix("-only").replace("-or-later", "+"))
    }
    name_map = from_json(lit(json.dumps(canonical_names)), "map<string, string>")
    names = regexp_extract_all(text, lit(_SPDX_NAME), 1)
    return transform(names, lambda name: coalesce(name_map[lower(name)], name))


def _build_rule_pattern(rule: LicenseRule) -> str:
    tokens = (
        token.partition("?") for token in ["all_rights?", *rule.sentences.split()]
    )
    return "".join(
        rf"(?:(?: {UNKNOWN}){{0,2}} {name}\b){quantifier}"
        for name, quantifier, _ in tokens
    )
