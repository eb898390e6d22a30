"""Audit the manual overrides. An override whose fingerprint matches no transaction silently stops applying."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.models import categories
from spinledger.operators.lookups import lookup, salted_lookup


def audit(ledger: DataFrame, category_overrides: DataFrame) -> DataFrame:
    """Return a single row with counts of distinct ledger fingerprints and of total, matched and orphaned overrides."""
    ledger_keys = ledger.selectExpr(
        "cd_transacao", "true AS live", "false AS overridden"
    )
    all_keys = ledger_keys.union(
        category_overrides.selectExpr("cd_transacao", "false", "true")
    )
    return (
        all_keys.groupBy("cd_transacao")
        .agg(
            F.bool_or("live").alias("live"), F.bool_or("overridden").alias("overridden")
        )
        .selectExpr(
            "count_if(live) AS live_fingerprints",
            "count_if(overridden) AS overrides",
            "count_if(overridden AND live) AS matched",
            "count_if(overridden AND NOT live) AS orphaned",
        )
    )


def orphans(ledger: DataFrame, category_overrides: DataFrame) -> DataFrame:
    """Return the overrides that match no transaction, with their labels."""
    # Filter the ledger first to avoid shuffling fingerprints that have no override.
    matched_keys = (
        _get_overridden_rows(ledger, category_overrides)
        .select("cd_transacao")
        .distinct()
    )
    return category_overrides.join(
        matched_keys, "cd_transacao", "left_anti"
    ).withColumnRenamed("texto_busca", "label")


def matched(
    account_ledger: DataFrame,
    card_ledger: DataFrame,
    category_rules: DataFrame,
    category_overrides: DataFrame,
    category_catalog: DataFrame,
) -> DataFrame:
    """For each matched override, count its transactions and those for which it is redundant or overruled."""
    rule_tables = (category_rules, category_overrides)
    overridden_transactions = categories.transactions(
        categories.account_transactions(
            _get_overridden_rows(account_ledger, category_overrides), *rule_tables
        ),
        categories.card_transactions(
            _get_overridden_rows(card_ledger, category_overrides), *rule_tables
        ),
    )
    override_stats = overridden_transactions.groupBy("cd_transacao", "override").agg(
        F.expr("count(*) AS transactions"),
        F.expr("count_if(override = rule.ds_categoria) AS same_as_rule"),
        F.expr("count_if(override != label) AS overruled"),
    )
    catalog_labels = category_catalog.selectExpr(
        "descricao AS label", "true AS in_catalog"
    ).distinct()
    return lookup(
        override_stats.withColumnRenamed("override", "label"), catalog_labels, ["label"]
    ).fillna({"in_catalog": False})


def _get_overridden_rows(ledger: DataFrame, category_overrides: DataFrame) -> DataFrame:
    return salted_lookup(
        ledger, category_overrides.select("cd_transacao"), ["cd_transacao"], how="inner"
    )
