"""Recognize licences by sentences and rules, in built-in expressions only.

The method is that of German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010). A text's legal sentences are normalized and mapped to the names of known sentences. The
sequence of names is then matched against ordered rules.

Most texts are ruled out by searching for a few words. Those are derived from the sentences in use, so that changes
no result.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.clues import extract_required_literals
from spinledger.llm.columns import (
    nested_literal,
    let,
    sanitize_utf8,
    with_struct_fields,
)
from spinledger.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SYNONYMS,
    LicenseRule,
)

UNKNOWN_LICENSE = "unknown"

# A sentence ends at a stop before white space, except in "v. 2.0", at a line with nothing but comment marks,
# or before a line like "License: MIT".
_SENTENCE_END_PATTERN = (
    r"""[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*+(?:\n|(?="?licen[cs]e"? ?[:=]))"""
)
_NON_WORD_PATTERN = r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++"


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    sentences: dict[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add what each whole text says about its licence.

    - ``licenses``: all that were recognized, in the order of the rules. ``license`` is the first, or null.
    - ``license_category``: the most demanding category among them, or null.
    - ``license_sentences``: the names of the legal sentences in the text's order, as evidence. ``unknown`` stands
      for legal wording that is not in ``sentences``; it breaks a sequence, as it may change the terms.

    Null and empty texts have no licence. Rows are scanned one by one, repeated ones too, and nothing is shuffled.
    A notice is found anywhere in a text of any length. Input columns of these four names are replaced and all others
    stay, also in an empty table.
    """
    # A word of a normalized sentence is either in the text, or has been put there by a synonym.
    respelled = [pattern for pattern, spelling in SYNONYMS if spelling.strip()]
    has_clue = partial(
        _contains_any,
        extract_required_literals([*sentences.values(), *respelled, *LICENSE_KEYWORDS]),
    )

    def names(lowered: Column) -> Column:
        hopeful = F.split(
            F.when(has_clue(lowered), lowered).otherwise(""), _SENTENCE_END_PATTERN
        )
        return F.flatten(
            F.transform(
                F.filter(hopeful, has_clue), partial(_match_known_sentences, sentences)
            )
        )

    return with_struct_fields(
        documents,
        let(let(F.lower(sanitize_utf8(text)), names), partial(_apply_rules, rules)),
    )


def _contains_any(words: Sequence[str], lowered: Column) -> Column:
    return F.exists(
        nested_literal(list(words), "array<string>"),
        lambda word: lowered.contains(word),
    )


def _normalize_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, _NON_WORD_PATTERN, " "))
    return reduce(
        lambda text, synonym: F.regexp_replace(text, *synonym), SYNONYMS, words
    )


def _match_known_sentences(known: dict[str, str], sentence: Column) -> Column:
    """The known sentences within one, from left to right. Clauses of a list often lack a stop between them."""

    def places(words: Column) -> Column:
        return F.array(
            *[
                F.regexp_instr(words, F.lit(rf"\b(?:{pattern})(?!\S)"))
                for pattern in known.values()
            ]
        )

    found = F.zip_with(
        let(_normalize_sentence(sentence), places),
        nested_literal(list(known), "array<string>"),
        lambda at, name: F.when(at > 0, F.struct(at.alias("at"), name.alias("name"))),
    )
    ordered = F.sort_array(F.array_compact(found))["name"]
    is_legal = _contains_any(LICENSE_KEYWORDS, sentence)
    return let(
        ordered,
        lambda names: F.when(
            (F.size(names) == 0) & is_legal, F.lit([UNKNOWN_LICENSE])
        ).otherwise(names),
    )


def _apply_rules(rules: Sequence[LicenseRule], names: Column) -> Column:
    """Go along the sequence, and let the first rule that fits at each place use up its sentences."""
    outcomes = nested_literal(
        [
            {
                "license": rule.license,
                "demand": rule.category and CATEGORIES.index(rule.category),
            }
            for rule in rules
        ],
        "array<struct<license: string, demand: int>>",
    )
    patterns = list(map(_pattern, rules))

    def rule_no(run: Column) -> Column:
        return F.coalesce(
            *[
                F.when(run.rlike(f"^{pattern}$"), no)
                for no, pattern in enumerate(patterns)
            ]
        )

    def report(matched: Column) -> Column:
        return F.struct(
            F.get(matched["license"], 0).alias("license"),
            F.array_distinct(matched["license"]).alias("licenses"),
            F.get(F.lit(list(CATEGORIES)), F.array_min(matched["demand"])).alias(
                "license_category"
            ),
            names.alias("license_sentences"),
        )

    sequence = F.concat(F.lit("<"), F.array_join(names, "><"), F.lit(">"))
    runs = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit("|".join(patterns)), 0)
    )
    matched = F.transform(
        F.sort_array(F.transform(runs, rule_no)), lambda no: outcomes[no]
    )
    return let(
        F.filter(matched, lambda outcome: outcome["license"].isNotNull()), report
    )


def _pattern(rule: LicenseRule) -> str:
    """A rule as a regular expression over a sequence written like ``<copyright><reserved>``."""
    steps = []
    for step in rule.sentences.split():
        choices = "|".join(map(re.escape, step.rstrip("?*").split("|")))
        steps.append(f"(?:<(?:{choices})>)" + {"?": "?", "*": "*+"}.get(step[-1], ""))
    return "".join(steps)
