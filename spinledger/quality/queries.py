"""Query entry points that run data quality checks and audits against a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.models.dimensions import PAYMENT_METHOD_COLUMNS
from spinledger.models.tables import Tables
from spinledger.operators.patterns import is_valid_regex
from spinledger.quality import (
    arrivals,
    balances,
    gold,
    landed,
    overrides,
    reconciliation,
    rules,
)
from spinledger.runtime.findings import report_findings
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.schemas import TABLES, get_layer_tables

# The default change to preview when no rules are proposed: remove one label's rules and add two new rules.
RETIRED_LABEL = "Vigilância"
ADDED_RULES = (
    (4, "lote diario", "Repasse de Cartões"),
    (50, "oficina|eletromecanica", "Manutenção de Máquinas"),
)


def raw_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's load status and the next run's mode (foundation or incremental)."""
    return landed.status(Tables.open(spark, data_dir).layer("raw"))


def raw_content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw record's content hash and identify duplicates of earlier records."""
    return landed.compute_content_hashes(Tables.open(spark, data_dir).layer("raw"))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each payload key occurs in each feed."""
    return landed.profile_schema_drift(Tables.open(spark, data_dir).layer("raw"))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable numbers and dates in the raw layer that would fail a strict load."""
    return landed.find_unparseable_values(Tables.open(spark, data_dir).layer("raw"))


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card bills that were ingested again under a different file name."""
    return Tables.open(spark, data_dir).apply(landed.duplicate_bills)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and null values that would fail a strict gold load."""
    tables = Tables.open(spark, data_dir)
    tables.keep(
        "silver_sales",
        "status",
        "coderro",
        "erro",
        "cupom",
        "voucher",
        "nomecategoriavoucher",
    )
    return union_by_name(
        gold.find_constraint_violations(name, tables[name])
        for name in get_layer_tables("gold")
        if TABLES[name].constrained
    )


def ambiguous_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that share a lookup key and cause join fan-out in the fact tables."""
    tables = Tables.open(spark, data_dir).keep(
        "silver_sales", "data", "cupom", *PAYMENT_METHOD_COLUMNS
    )
    return tables.apply(gold.ambiguous_lookups)


def reconcile_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver and gold row counts and amounts per source and month, counting dropped and duplicated rows."""
    return reconciliation.reconcile_totals(Tables.open(spark, data_dir))


def misloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that are missing from or duplicated in the fact tables."""
    return reconciliation.find_misloaded_rows(Tables.open(spark, data_dir))


def statement_balance_gaps(
    spark: SparkSession, data_dir: str, within_days: int = 31
) -> DataFrame:
    """Find gaps in the running balance of the bank 1 statements, which suggest missing lines."""
    return Tables.open(spark, data_dir).apply(
        balances.balance_gaps, within_days=within_days
    )


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manual overrides that still match a transaction, and report orphaned ones with their labels."""
    tables = Tables.open(spark, data_dir).keep("ledger", "cd_transacao")
    report_findings("orphan_overrides", tables.apply(overrides.orphans))
    return tables.apply(overrides.audit)


def orphan_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual overrides that match no transaction."""
    return Tables.open(spark, data_dir).apply(overrides.orphans)


def matched_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each matched override, count its transactions and those for which it is redundant or overruled."""
    return Tables.open(spark, data_dir).apply(overrides.matched)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and how often it is the highest-priority match."""
    return Tables.open(spark, data_dir).apply(rules.coverage)


def preview_rule_change(
    spark: SparkSession, data_dir: str, proposed: DataFrame | None = None
) -> DataFrame:
    """Preview the transactions and amounts that the proposed rules would relabel, and report new invalid patterns."""
    tables = Tables.open(spark, data_dir)
    current_rules = tables["category_rules"]
    if proposed is None:
        added_rules = create_literal_df(
            spark, ADDED_RULES, TABLES["category_rules"].columns
        )
        proposed = current_rules.where(
            ~current_rules["ds_categoria"].eqNullSafe(RETIRED_LABEL)
        ).unionByName(added_rules)
    invalid_rules = proposed.where(~is_valid_regex(proposed["ds_regex"])).select(
        *current_rules.columns
    )
    report_findings("unusable_proposals", invalid_rules.subtract(current_rules))
    return tables.apply(rules.change_preview, proposed=proposed)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions awaiting manual review by normalized description."""
    return Tables.open(spark, data_dir).apply(rules.review_queue)


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules to replace repeated manual overrides."""
    return Tables.open(spark, data_dir).apply(rules.candidates)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far behind the high-water mark each source's records arrive, to help size its lookback window."""
    return Tables.open(spark, data_dir).apply(arrivals.late_arrivals)


def sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sales columns are corrected after ingestion, how often and with what delay."""
    return Tables.open(spark, data_dir).apply(arrivals.sale_corrections)
