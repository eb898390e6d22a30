"""Reports on card acquirer receivables and payouts, and on upcoming charges to the company's own cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents, total
from spinledger.functions.times import truncate_to_day, truncate_to_month
from spinledger.models.sales import SUCCESS_CONDITION
from spinledger.models.settlements import PAID_CONDITION, PENDING_CONDITION
from spinledger.operators.lookups import find_hot_keys, lookup
from spinledger.operators.running import with_running_total
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize
from spinledger.runtime.session import map_concurrently

PAYOUT_LABEL = "Repasse de Cartões"

# An instalment count above this limit means the description was parsed incorrectly.
MAX_INSTALMENTS = 99


def settlement_reconciliation(
    current_sales: DataFrame, current_instalments: DataFrame
) -> DataFrame:
    """Compare each successful card sale with its settlement, and include settlements with no matching sale."""
    card_sales = current_sales.where(f"{SUCCESS_CONDITION} AND stoneid IS NOT NULL")
    join_inputs = [
        card_sales.selectExpr("stoneid", "idvenda", "idlavanderia", "valor AS sold"),
        current_instalments.groupBy("stoneid").agg(
            F.count("*").alias("instalments"), cents(F.sum("gross")).alias("settled")
        ),
    ]
    sales, settlements = map_concurrently(
        current_sales.sparkSession, materialize, join_inputs
    )
    # A full outer join cannot split a hot key, so union a left join and an anti join instead.
    sales_with_settlements = lookup(
        sales,
        settlements,
        ["stoneid"],
        spread_by=["idvenda"],
        hot=find_hot_keys(sales, "stoneid"),
    )
    unmatched_settlements = settlements.join(
        sales.select("stoneid").distinct(), "stoneid", "left_anti"
    )
    outcome = (
        F.when(F.isnull("instalments"), "no_settlement")
        .when(F.isnull("idvenda"), "no_sale")
        .when(F.col("settled") == F.col("sold"), "matched")
        .otherwise("amount_differs")
    )
    return union_by_name([sales_with_settlements, unmatched_settlements]).select(
        "stoneid",
        "idvenda",
        "idlavanderia",
        "instalments",
        "sold",
        "settled",
        cents(F.col("settled") - F.col("sold")).alias("difference"),
        outcome.alias("outcome"),
    )


def payout_deposit_check(
    current_instalments: DataFrame,
    account_transactions: DataFrame,
    *,
    payout_label: str = PAYOUT_LABEL,
) -> DataFrame:
    """Reconcile the acquirer's reported payouts with checking account deposits by day."""
    payouts = current_instalments.where(PAID_CONDITION).selectExpr(
        "datavencimento AS day", "net"
    )
    deposits = account_transactions.where(
        ~F.col("fl_debito") & (F.col("label") == payout_label)
    )
    daily_totals = materialize(
        union_by_name(
            [payouts, deposits.selectExpr("dt_transacao AS day", "vl_transacao")]
        )
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(total("net").alias("paid_out"), total("vl_transacao").alias("deposited"))
        .withColumn("difference", cents(F.col("deposited") - F.col("paid_out")))
    )
    running_totals = with_running_total(
        daily_totals, [], "day", F.year("day"), running_difference=F.col("difference")
    )
    return running_totals.withColumn("running_difference", cents("running_difference"))


def card_fee_rates(current_instalments: DataFrame) -> DataFrame:
    """Compute the effective fee rate and median days to payout per month, brand and product."""
    paid_instalments = current_instalments.where(
        f"{PAID_CONDITION} AND gross > 0"
    ).dropna(subset=["net", "datavenda", "datavencimento"])
    group_cols = ["month", "bandeira", "produto"]
    # Compute the exact median from a histogram of whole days, whose size is bounded by the date range.
    wait_histogram = (
        paid_instalments.withColumns(
            {
                "month": truncate_to_month("datavenda"),
                "wait": F.datediff("datavencimento", truncate_to_day("datavenda")),
            }
        )
        .groupBy(*group_cols, "wait")
        .agg(
            F.count("*").alias("n"),
            total("gross").alias("charged"),
            total("net").alias("received"),
        )
    )
    return (
        wait_histogram.groupBy(*group_cols)
        .agg(
            F.sum("n").alias("instalments"),
            total("charged").alias("gross"),
            total(F.col("charged") - F.col("received")).alias("fees"),
            F.percentile("wait", 0.5, F.col("n")).alias("median_wait"),
        )
        .selectExpr(
            *group_cols,
            "instalments",
            "gross",
            "fees",
            "double(fees) / double(gross) AS fee_rate",
            "median_wait",
        )
    )


def receivables_aging(
    current_instalments: DataFrame, raw_bank2: DataFrame
) -> DataFrame:
    """Group each company's pending receivables into aging buckets as of the latest load date."""
    as_of_date = raw_bank2.agg(F.max("timestampextraction").cast("date")).scalar()
    days_until_due = F.datediff("datavencimento", "as_of")
    bucket = (
        F.when(days_until_due < -30, "overdue_over_30")
        .when(days_until_due < 0, "overdue")
        .when(days_until_due <= 7, "due_in_7")
        .when(days_until_due <= 30, "due_in_30")
        .when(days_until_due > 30, "later")
        .otherwise("undated")
    )
    return (
        current_instalments.where(PENDING_CONDITION)
        .withColumn("as_of", as_of_date)
        .groupBy("documento", bucket.alias("bucket"), "as_of")
        .agg(F.count("*").alias("instalments"), total("net").alias("net"))
    )


def instalment_commitments(card_ledger: DataFrame) -> DataFrame:
    """Project the instalments remaining after each purchase's latest billed one, per cardholder, card and month."""
    billed_instalments = card_ledger.dropna(subset=["dt_fatura", "vl_transacao"]).where(
        f"fl_parcelado AND nr_parcela BETWEEN 1 AND nr_totalparcelas AND nr_totalparcelas <= {MAX_INSTALMENTS}"
    )
    card_keys = ["ds_portador", "nr_cartao"]
    purchase_keys = ["cd_transacao", *card_keys, "nr_totalparcelas"]
    return (
        latest_per_key(
            billed_instalments,
            purchase_keys,
            ["nr_parcela", "dt_fatura", "vl_transacao"],
        )
        .where("nr_parcela < nr_totalparcelas")
        .withColumn(
            "ahead", F.explode(F.expr("sequence(1, nr_totalparcelas - nr_parcela)"))
        )
        .groupBy(
            *card_keys,
            F.add_months(truncate_to_month("dt_fatura"), "ahead").alias("month"),
        )
        .agg(F.count("*").alias("instalments"), total("vl_transacao").alias("amount"))
    )
