"""Queries for the silver and gold tables and their views, run against a data directory or a warehouse.

On a data directory, a silver or gold query loads its table into a working copy, as a refresh does: the table
is timestamped, validated and fully overwritten, and ``strict`` fails the load on unparseable values or constraint
violations. The stored rows are returned without their load timestamp. An existing warehouse is never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spinledger.models import sales
from spinledger.models.categories import with_rule
from spinledger.models.tables import Tables
from spinledger.plans.refresh import raise_on_failure, refresh
from spinledger.schemas import LOAD_TIME_COLUMN, SALE_RECORDS, SALES_LOAD_TIME_COLUMN
from spinledger.storage.warehouse import Warehouse


def silver_bank1(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return typed, trimmed and deduplicated bank 1 statement lines."""
    return _load_table(spark, data_dir, "silver_bank1", strict)


def silver_bank3(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return typed bank 3 statement lines, deduplicated across both source formats."""
    return _load_table(spark, data_dir, "silver_bank3", strict)


def silver_cards(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return typed card bill records."""
    return _load_table(spark, data_dir, "silver_cards", strict)


def silver_settlements(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest version of each card settlement."""
    return _load_table(spark, data_dir, "silver_settlements", strict)


def silver_stores(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest version of each store."""
    return _load_table(spark, data_dir, "silver_stores", strict)


def silver_machines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the distinct machine records."""
    return _load_table(spark, data_dir, "silver_machines", strict)


def silver_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one snapshot per customer account."""
    return _load_table(spark, data_dir, "silver_customers", strict)


def silver_sales(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return every ingested version of each sale, flattened and in local time."""
    return _load_table(spark, data_dir, "silver_sales", strict)


def silver_cycles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per machine cycle in each sale's first version."""
    return _load_table(spark, data_dir, "silver_cycles", strict)


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both banks' entries in a common schema, with amount, debit flag and normalized search text."""
    return _read_view(spark, data_dir, "account_ledger").drop(
        "canonical_text", "cd_transacao"
    )


def account_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account transaction's fingerprint, the key used for manual overrides."""
    ledger_df = _read_view(spark, data_dir, "account_ledger")
    return ledger_df.select(
        "ds_banco", "dt_transacao", "vl_transacao", "canonical_text", "cd_transacao"
    )


def card_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card purchases with their instalment numbers and fingerprint."""
    return _read_view(spark, data_dir, "card_ledger").drop("ds_banco")


def first_matching_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching rule for each account and card transaction, before overrides."""
    tables = Tables.open(spark, data_dir)
    return with_rule(tables["ledger"], tables["category_rules"]).selectExpr(
        "source",
        "cd_transacao",
        "texto_busca",
        "rule.nr_prioridade",
        "rule.ds_regex",
        "rule.ds_categoria AS label",
    )


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale with its version count."""
    return Tables.open(spark, data_dir).apply(sales.current_sales, count_versions=True)


def settlement_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each settlement instalment."""
    return _read_view(spark, data_dir, "settlement_status_history")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer accounts grouped by shared tax ids, emails and phone numbers."""
    return _read_view(spark, data_dir, "customer_identity_groups")


def dim_banks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the bank dimension, limited to banks with statement lines."""
    return _load_table(spark, data_dir, "dim_banks", strict)


def dim_stores(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the store dimension."""
    return _load_table(spark, data_dir, "dim_stores", strict)


def dim_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the customer dimension, keyed by tax id."""
    return _load_table(spark, data_dir, "dim_customers", strict)


def dim_machines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the machine dimension, including historical machine names."""
    return _load_table(spark, data_dir, "dim_machines", strict)


def dim_payment_methods(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the payment method dimension, with surrogate keys in order of first use."""
    return _load_table(spark, data_dir, "dim_payment_methods", strict)


def dim_failures(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the failure dimension: the error codes and messages of failed sales."""
    return _load_table(spark, data_dir, "dim_failures", strict)


def dim_vouchers(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the voucher dimension, limited to vouchers that were used."""
    return _load_table(spark, data_dir, "dim_vouchers", strict)


def dim_coupons(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the coupon dimension, with surrogate keys in alphabetical order of code."""
    return _load_table(spark, data_dir, "dim_coupons", strict)


def fact_account(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return checking account transactions, fingerprinted and categorized."""
    return _load_table(spark, data_dir, "fact_account", strict)


def fact_card(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return card purchases, fingerprinted and categorized."""
    return _load_table(spark, data_dir, "fact_card", strict)


def fact_sales(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return sales with their dimension keys and card settlement."""
    # Two dimensions also derive from sales, so store silver_sales first and parse once for all three tables.
    return _load_table(spark, data_dir, "fact_sales", strict, first=["silver_sales"])


def fact_cycles(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return machine cycles with their sale, store, machine, payment method and customer."""
    return _load_table(
        spark, data_dir, "fact_cycles", strict, first=[SALE_RECORDS, "silver_machines"]
    )


def _read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables.open(spark, data_dir)[name]


def _load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    strict: bool,
    first: Sequence[str] = (),
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        warehouse = Warehouse.working_copy(spark, data_dir)
        raise_on_failure(refresh(warehouse, only=[*first, name], strict=strict))
    return Tables(warehouse.stored)[name].drop(LOAD_TIME_COLUMN, SALES_LOAD_TIME_COLUMN)
