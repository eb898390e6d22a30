"""Refresh all reports in one job so that shared views are computed only once."""

from collections.abc import Mapping

from spinledger.errors import LoadError
from spinledger.models.tables import Model, Tables
from spinledger.reports import cards, customers, finance, payments, stores
from spinledger.runtime.scratch import scratch_scope
from spinledger.runtime.session import map_concurrently
from spinledger.storage.warehouse import Warehouse

REPORTS: dict[str, Model] = {
    "monthly_cash_flow": finance.monthly_cash_flow,
    "spending_rollup": finance.spending_rollup,
    "cost_per_cycle": finance.cost_per_cycle,
    "operating_result": finance.operating_result,
    "approx_amount_quantiles": finance.amount_quantiles,
    "match_internal_transfers": payments.internal_transfers,
    "recurring_payments": payments.recurring_payments,
    "settlement_reconciliation": cards.settlement_reconciliation,
    "payout_deposit_check": cards.payout_deposit_check,
    "card_fee_rates": cards.card_fee_rates,
    "receivables_aging": cards.receivables_aging,
    "instalment_commitments": cards.instalment_commitments,
    "store_daily_revenue": stores.daily_revenue,
    "machine_utilization": stores.machine_utilization,
    "machine_outages": stores.machine_outages,
    "peak_hours": stores.peak_hours,
    "failure_recovery": stores.failure_recovery,
    "coupon_usage": customers.coupon_usage,
    "customer_cohorts": customers.cohorts,
    "customer_rfm": customers.rfm_scores,
    "customer_visits": customers.visits,
    "approx_active_customers": customers.active_customers,
}

# Most reports read these views, and each view requires a scan of a raw table's JSON.
SHARED_VIEWS = ("current_sales", "current_instalments")


def refresh_reports(
    warehouse: Warehouse, reports: Mapping[str, Model] = REPORTS
) -> dict[str, int]:
    """Rebuild each report table from the current warehouse data and return the row counts.

    A failed report keeps its existing data and does not block the others. Its error is raised at the end.
    """
    tables = Tables(warehouse.stored)

    def write_report(name: str) -> int:
        try:
            return warehouse.result("reports", name).replace(
                tables.apply(reports[name])
            )
        except Exception as error:
            raise LoadError(name, error) from error

    with scratch_scope(warehouse.spark):
        map_concurrently(warehouse.spark, tables.keep, SHARED_VIEWS)
        return dict(
            zip(
                reports,
                map_concurrently(warehouse.spark, write_report, reports),
                strict=True,
            )
        )
