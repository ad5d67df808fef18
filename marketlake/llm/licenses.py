"""Licence detection by sentence matching (German et al., 2010).

Each text is split into sentences, which are normalised and mapped to the ids of the licence
sentence patterns they match. The id sequence is then matched against an ordered list of rules.
All processing is per row, uses only built-in functions and requires no shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import empty_if_null
from marketlake.llm.license_rules import (
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    LICENSING_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    Rule,
)

DENIED, UNKNOWN = "denied", "unknown"

# Placeholder for non-licence sentences and those consumed by a rule. Rules cannot match across it.
_OTHER = "_"
# Sentence boundary: punctuation plus whitespace (except in abbreviations or labels) or a blank line.
_SENTENCE_END = (
    r"[.!?;:](?<!\b(v|ver|inc|ltd)\.|(identifier|licen[sc]e):)\s|\n[ \t\r#*/]*\n"
)


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return each row's `doc_id`, detected `licenses`, strictest `terms` and `sentence_ids`.

    `licenses` is deduplicated and sorted. `sentence_ids` lists the evidence in document order,
    with `denied` for a negated grant and `unknown` for unrecognised licensing language. If no
    licence matches, `terms` is `unknown` when there is evidence, which is worth reviewing, and
    `none` otherwise.

    Null or empty texts have no licences, and long texts are not truncated. Null and duplicate ids
    pass through, other columns are ignored, and empty input returns no rows.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))

    def normalise_sentence(sentence: Column) -> Column:
        words = F.regexp_replace(
            F.replace(sentence, F.lit("licenc"), F.lit("licens")), r"\W+", " "
        )
        return F.when(has_keyword(sentence), F.trim(words))

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        )
        fallback = F.when(sentence.rlike(LICENSING_PATTERN), UNKNOWN).otherwise(_OTHER)
        # Append the fallback id, then strip it if any pattern matched.
        ids = F.regexp_replace(F.concat_ws(" ", *matches, fallback), " [^ ]+$", "")
        null_case = F.when(sentence.isNull(), _OTHER)
        return null_case.when(sentence.rlike(NEGATION_PATTERN), DENIED).otherwise(ids)

    text = F.col("text")
    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}\p{L}")
    )
    identifiers = F.transform(
        F.transform(sentences, normalise_sentence), classify_sentence
    )
    sequence = F.when(has_keyword(text), F.array_join(identifiers, " ")).otherwise(
        _OTHER
    )
    evidence = F.array_remove(F.split("sequence", " "), _OTHER)
    has_evidence = F.size("sentence_ids") > 0
    matched_rules = F.coalesce(
        F.when(has_evidence, _match_rules(F.col("sequence"), rules)), F.array()
    )
    strictest = F.get(F.lit(list(TERMS)), F.array_max("found.strictness"))
    return (
        documents.select("doc_id", F.lower(empty_if_null("text")).alias("text"))
        .select("doc_id", sequence.alias("sequence"))
        .withColumn("sentence_ids", evidence)
        .withColumn("found", matched_rules)
        .select(
            "doc_id",
            F.array_sort(F.array_distinct("found.license")).alias("licenses"),
            F.coalesce(strictest, F.when(has_evidence, UNKNOWN), F.lit("none")).alias(
                "terms"
            ),
            "sentence_ids",
        )
    )


def _build_rule_pattern(rule: Rule) -> str:
    """Build a regex that matches the rule in a sequence of space-prefixed sentence ids."""
    return "".join(
        f"(?: {re.escape(name.removesuffix('?'))}(?![^ ])){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )


def _match_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order and return those that match. Each match consumes its sentences."""
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(TERMS.index(rule.terms)).alias("strictness"),
                F.lit(_build_rule_pattern(rule)).alias("pattern"),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], F.lit(f" {_OTHER}")).alias(
                "rest"
            ),
            F.concat(state["found"], F.array(rule)).alias("found"),
        )
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]), next_state
        ).otherwise(state)

    empty_matches = F.slice(rule_array, 1, 0)
    initial_state = F.struct(
        F.concat(F.lit(" "), sequence).alias("rest"), empty_matches.alias("found")
    )
    return F.aggregate(
        rule_array, initial_state, apply_rule, lambda state: state["found"]
    )
