"""Match text against a table of regular expressions without a join.

The patterns are combined into one expression, so rows are neither shuffled nor duplicated, and each
pattern is compiled once per task. At most ``PATTERNS_PER_PASS`` patterns are collected at a time;
larger rule tables require additional passes over the rows.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, reduce
from itertools import count
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize

PATTERNS_PER_PASS = 256

# POSIX classes and word boundaries from other regex dialects, which Java rejects or silently misinterprets.
UNSUPPORTED_REGEX_SYNTAX = ("[[:", r"\y", r"\m", r"\M")


def is_valid_regex(pattern: Column) -> Column:
    """Check that the pattern compiles as a Java regex and contains no unsupported syntax."""
    compiles = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()
    syntax_checks = [~pattern.contains(syntax) for syntax in UNSUPPORTED_REGEX_SYNTAX]
    return reduce(and_, syntax_checks, pattern.isNotNull() & compiles)


def telltale_words(pattern: str) -> list[str]:
    """Extract literal substrings such that every match contains at least one of them.

    Return an empty list if the pattern is too complex to analyze.
    """
    if "(?" in pattern:
        return []
    # Mask non-literal syntax with a dot: escapes, character classes, groups and quantified items.
    masked = re.sub(r"\\[bBdDsSwW\W]|\[[^][\\]+\]", ".", pattern)
    if re.search(r"[][\\]", masked):
        return []
    for _ in range(masked.count("(")):
        masked = re.sub(r"\([^()]*\)", ".", masked)
    masked = re.sub(r"[^|]?(?:[?*+]|\{[\d,]*\})+", ".", masked)
    literals = [
        max(re.split(r"[.^$]", branch), key=len) for branch in masked.split("|")
    ]
    return literals if all(literals) and "{" not in masked else []


def with_first_match(
    rows: DataFrame,
    text: str,
    rules: DataFrame,
    pattern: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the first valid rule, by ``order``, whose pattern matches the text."""

    def pick_first_match(conditions: list[Column], rule_array: Column) -> Column:
        match_index = F.when(conditions[0], 0)
        for i, condition in enumerate(conditions[1:], 1):
            match_index = match_index.when(condition, i)
        return F.ifnull(F.col(name), F.get(rule_array, match_index))

    return _apply_rules(
        rows.withColumn(name, F.lit(None).cast(rules.schema)),
        text,
        rules,
        pattern,
        order,
        name,
        pick_first_match,
    )


def with_all_matches(
    rows: DataFrame,
    text: str,
    rules: DataFrame,
    pattern: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add an array column ``name`` with all valid rules whose pattern matches the text, sorted by ``order``."""

    def append_matches(conditions: list[Column], rule_array: Column) -> Column:
        match_indices = F.array_compact(
            F.array(*[F.when(condition, i) for i, condition in enumerate(conditions)])
        )
        return F.concat(
            name, F.transform(match_indices, lambda index: F.get(rule_array, index))
        )

    empty_array = F.array().cast(ArrayType(rules.schema.toNullable()))
    return _apply_rules(
        rows.withColumn(name, empty_array),
        text,
        rules,
        pattern,
        order,
        name,
        append_matches,
    )


def with_first_matches(
    rows: DataFrame,
    text: str,
    rule_tables: Mapping[str, DataFrame],
    pattern: str,
    order: Sequence[str],
) -> DataFrame:
    """Like ``with_first_match``, but for several rule tables in one pass, adding a column named after each.

    Patterns are deduplicated across rules and tables, so each is evaluated once and maps to its first rule per table.
    """
    sort_keys = [
        key
        for column in order
        for key in (F.isnull(column).alias(f"no_{column}"), F.col(column))
    ]
    ranked_df = union_by_name(
        rules.select(
            pattern, F.struct(*sort_keys, F.struct("*").alias("rule")).alias(name)
        )
        for name, rules in rule_tables.items()
    )
    patterns_df = ranked_df.groupBy(pattern).agg(
        *[F.min(name).alias(name) for name in rule_tables]
    )
    evaluated_df = with_all_matches(
        rows, text, patterns_df, pattern, [pattern], "_hits"
    )
    # The generator blocks predicate pushdown, which would re-evaluate the patterns for each filter.
    hits_df = evaluated_df.withColumn("_hits", F.explode(F.array("_hits")))
    return hits_df.withColumns(
        {name: F.array_min(F.col("_hits")[name])["rule"] for name in rule_tables}
    ).drop("_hits")


def _apply_rules(
    rows: DataFrame,
    text: str,
    rules: DataFrame,
    pattern: str,
    order: Sequence[str],
    name: str,
    update_fn: Callable[[list[Column], Column], Column],
) -> DataFrame:
    sorted_df = rules.where(is_valid_regex(F.col(pattern))).orderBy(
        *[F.asc_nulls_last(column) for column in order]
    )
    for offset in count(0, PATTERNS_PER_PASS):
        batch: list[Row] = sorted_df.offset(offset).take(PATTERNS_PER_PASS)
        if batch:
            rule_array = F.from_json(
                F.lit(json.dumps([rule.asDict(True) for rule in batch])),
                ArrayType(rules.schema),
            )
            conditions = [_found(text, rule[pattern]) for rule in batch]
            rows = (materialize(rows) if offset else rows).withColumn(
                name, update_fn(conditions, rule_array)
            )
        if len(batch) < PATTERNS_PER_PASS:
            return rows


@lru_cache(maxsize=4 * PATTERNS_PER_PASS)
def _found(text: str, pattern: str) -> Column:
    """Check whether a column matches the pattern, using a much cheaper substring search to rule out most rows."""
    column = F.col(text)
    literals = telltale_words(pattern)
    return (
        reduce(or_, map(column.contains, literals)) & column.rlike(pattern)
        if literals
        else column.rlike(pattern)
    )
