"""Query entry points that run reports against a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.models.tables import Tables
from spinledger.reports import cards, finance, payments, stores


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum inflows and outflows per month, bank and category."""
    return Tables.open(spark, data_dir).apply(finance.monthly_cash_flow)


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly account and card spending at every level of the category hierarchy."""
    return Tables.open(spark, data_dir).apply(finance.spending_rollup)


def cost_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly machine operating cost per cycle sold."""
    return Tables.open(spark, data_dir).apply(finance.cost_per_cycle)


def operating_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue minus card fees and operating costs, amortizing eligible purchases over a year."""
    return Tables.open(spark, data_dir).apply(finance.operating_result)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount quantiles per category, to help set review thresholds."""
    return Tables.open(spark, data_dir).apply(finance.amount_quantiles)


def match_internal_transfers(
    spark: SparkSession,
    data_dir: str,
    label: str = payments.TRANSFER_LABEL,
    within_days: int = 4,
) -> DataFrame:
    """Match transfer debits to credits between the two banks, retaining unmatched transactions."""
    return Tables.open(spark, data_dir).apply(
        payments.internal_transfers, label=label, within_days=within_days
    )


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 6
) -> DataFrame:
    """Find recurring monthly payments, with their median monthly total and number of missed months."""
    return Tables.open(spark, data_dir).apply(
        payments.recurring_payments, min_months=min_months
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile card sales with the acquirer's settlements, including unmatched records on either side."""
    return Tables.open(spark, data_dir).apply(cards.settlement_reconciliation)


def payout_deposit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the acquirer's payouts with checking account deposits by day."""
    return Tables.open(spark, data_dir).apply(cards.payout_deposit_check)


def card_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective card fee rate and median days to payout per month, brand and product."""
    return Tables.open(spark, data_dir).apply(cards.card_fee_rates)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each company's pending card receivables into aging buckets by due date."""
    return Tables.open(spark, data_dir).apply(cards.receivables_aging)


def instalment_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project unbilled card instalments per cardholder, card and month."""
    return Tables.open(spark, data_dir).apply(cards.instalment_commitments)


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily sales, failures and revenue, with a seven-day rolling window."""
    return Tables.open(spark, data_dir).apply(stores.daily_revenue)


def machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each machine's utilization and failure frequency."""
    return Tables.open(spark, data_dir).apply(stores.machine_utilization)


def machine_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's longest idle period while its store was still making sales, and flag suspected outages."""
    return Tables.open(spark, data_dir).apply(stores.machine_outages)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's three busiest hours of the week."""
    return Tables.open(spark, data_dir).apply(stores.peak_hours)


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed sales that the customer successfully retried soon after, per error code and payment type."""
    return Tables.open(spark, data_dir).apply(stores.failure_recovery)
