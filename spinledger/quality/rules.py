"""Diagnostics for maintaining the categorization rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import total
from spinledger.functions.text import only_words
from spinledger.models.categories import (
    POLICIES,
    REVIEW_LABEL,
    RULE_ORDER,
    LabelPolicy,
    resolve_label,
    with_override,
)
from spinledger.operators.patterns import with_all_matches, with_first_matches
from spinledger.runtime.scratch import materialize


def summary(
    rule_book: DataFrame, category_catalog: DataFrame, category_overrides: DataFrame
) -> DataFrame:
    """Return each distinct rule with counts of the catalog entries and overrides that share its label."""
    labels = category_catalog.selectExpr(
        "descricao AS ds_categoria", "true AS in_catalog"
    ).union(category_overrides.selectExpr("texto_busca", "false"))
    label_counts = labels.groupBy("ds_categoria").agg(
        F.expr("count_if(in_catalog) AS catalog_keys"),
        F.expr("count_if(NOT in_catalog) AS overrides"),
    )
    count_cols = ["catalog_keys", "overrides"]
    return (
        rule_book.join(label_counts, "ds_categoria", "left")
        .fillna(0, count_cols)
        .select(*rule_book.columns, *count_cols)
    )


def coverage(
    ledger: DataFrame, rule_book: DataFrame, category_overrides: DataFrame
) -> DataFrame:
    """Count each rule's matches and first matches (``wins``). It is dead if it never matches, shadowed if never first."""
    patterns = rule_book.select("rule_no", "ds_regex")
    ledger_with_matches = with_all_matches(
        ledger, "texto_busca", patterns, "ds_regex", ["rule_no"], "hits"
    )
    match_counts = (
        with_override(ledger_with_matches, category_overrides)
        .select(
            "override", F.posexplode_outer("hits.rule_no").alias("place", "rule_no")
        )
        .groupBy("rule_no")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count_if(place = 0) AS wins"),
            F.expr("count_if(place = 0 AND override IS NOT NULL) AS overridden"),
        )
    )
    count_cols = ["matches", "wins", "overridden"]
    state = (
        F.when(~F.col("usable"), "unusable")
        .when(F.col("matches") == 0, "dead")
        .when(F.col("wins") == 0, "shadowed")
        .otherwise("active")
    )
    rule_stats = rule_book.join(match_counts, "rule_no", "left").fillna(0, count_cols)
    return rule_stats.select("rule_no", *RULE_ORDER, *count_cols, state.alias("state"))


def change_preview(
    ledger: DataFrame,
    category_rules: DataFrame,
    category_overrides: DataFrame,
    *,
    proposed: DataFrame,
    policies: Mapping[str, LabelPolicy] = POLICIES,
) -> DataFrame:
    """Return the transactions whose final label would change under the ``proposed`` rules, grouped by fingerprint.

    Overrides and special cases apply to both rule sets. Only rows whose rule label changes are joined to the overrides.
    """
    rule_sets = {
        "old": category_rules.select(*RULE_ORDER),
        "new": proposed.select(*RULE_ORDER),
    }
    ledger_with_matches = with_first_matches(
        ledger, "texto_busca", rule_sets, "ds_regex", RULE_ORDER
    )
    changed_rows = materialize(
        ledger_with_matches.where("old.ds_categoria IS DISTINCT FROM new.ds_categoria")
    )

    def build_label_column(rule_col: str) -> Column:
        source_labels = [
            F.when(F.col("source") == name, resolve_label(policy, rule_col))
            for name, policy in policies.items()
        ]
        return F.coalesce(*source_labels).alias(f"{rule_col}_label")

    return (
        with_override(changed_rows, category_overrides)
        .groupBy("source", "cd_transacao", *map(build_label_column, rule_sets))
        .agg(F.count("*").alias("transactions"), total("vl_transacao").alias("amount"))
        .where("old_label != new_label")
    )


def review_queue(
    transactions: DataFrame, *, review_label: str = REVIEW_LABEL
) -> DataFrame:
    """Group the transactions awaiting review by source and normalized description. Large groups suggest new rules."""
    return (
        transactions.where(F.col("label") == review_label)
        .groupBy("source", only_words(F.col("texto_busca"), "a-z").alias("wording"))
        .agg(
            F.count("*").alias("transactions"),
            total("vl_transacao").alias("amount"),
            F.min("dt_transacao").alias("first_date"),
            F.max("dt_transacao").alias("last_date"),
            F.min("cd_transacao").alias("example"),
        )
    )


def candidates(
    transactions: DataFrame, *, min_overrides: int = 3, min_agreement: float = 0.8
) -> DataFrame:
    """Suggest a rule for each word whose transactions are consistently overridden with the same label.

    Only transactions that match no rule are considered. Per word, ``overrides`` counts those given the suggested label,
    ``agreement`` is their share of all overridden ones, and ``unlabelled`` counts those the rule would newly label.
    """
    words = F.array_distinct(
        F.regexp_extract_all("texto_busca", F.lit(r"\b[a-z]{3,}\b"), 0)
    )
    override_filter = "FILTER (WHERE override IS NOT NULL)"
    return (
        transactions.select(
            "override", F.explode(F.when(F.isnull("rule"), words)).alias("word")
        )
        .groupBy("word", "override")
        .count()
        .groupBy("word")
        .agg(
            F.expr(
                f"min_by(override, struct(-count, override)) {override_filter} AS ds_categoria"
            ),
            F.expr(f"max(count) {override_filter} AS overrides"),
            F.expr(
                f"max(count) {override_filter} / sum(count) {override_filter} AS agreement"
            ),
            F.expr("sum(if(override IS NULL, count, 0)) AS unlabelled"),
        )
        .where(
            (F.col("overrides") >= min_overrides)
            & (F.col("agreement") >= min_agreement)
        )
        .select(F.format_string(r"\b%s\b", "word").alias("ds_regex"), "*")
        .drop("word")
    )
