"""Detect transfers between the company's own accounts and recurring monthly payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents, total
from spinledger.functions.text import only_words
from spinledger.functions.times import truncate_to_month
from spinledger.models.silver import BANK1
from spinledger.operators.as_of import match_one_to_one
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize

TRANSFER_LABEL = "Transferência entre Contas"

_TRANSFER_SIDE_COLUMNS = {
    "bank": "ds_banco",
    "date": "dt_transacao",
    "id": "cd_transacao",
}


def internal_transfers(
    account_transactions: DataFrame,
    *,
    label: str = TRANSFER_LABEL,
    within_days: int = 4,
) -> DataFrame:
    """Pair each transfer's debit with a credit of the same amount at the other bank, up to ``within_days`` later.

    Debits are matched to the earliest unmatched credit in date and fingerprint order. Every transaction with the ``label``,
    a date and an amount appears in exactly one row, whose ``outcome`` is ``paired``, ``no_credit`` or ``no_debit``.
    """
    is_debit = F.col("fl_debito").eqNullSafe(True)
    eligible_transactions = account_transactions.where(F.col("label") == label).dropna(
        subset=["dt_transacao", "vl_transacao"]
    )
    transfers = eligible_transactions.select(
        cents("vl_transacao").alias("amount"),
        is_debit.alias("is_debit"),
        ((F.col("ds_banco") == BANK1) == is_debit).alias("from_bank1"),
        *_TRANSFER_SIDE_COLUMNS.values(),
    )
    match_keys = ["amount", "from_bank1"]
    pairs = match_one_to_one(
        materialize(transfers),
        F.col("is_debit"),
        match_keys,
        "dt_transacao",
        ["cd_transacao"],
        within_days,
    )
    return pairs.toDF("debit", "credit").selectExpr(
        "CASE WHEN credit IS NULL THEN 'no_credit' WHEN debit IS NULL THEN 'no_debit' ELSE 'paired' END AS outcome",
        "ifnull(debit.amount, credit.amount) AS amount",
        *[
            f"{side}.{column} AS {side}_{name}"
            for side in ("debit", "credit")
            for name, column in _TRANSFER_SIDE_COLUMNS.items()
        ],
    )


def recurring_payments(
    transactions: DataFrame, category_catalog: DataFrame, *, min_months: int = 6
) -> DataFrame:
    """Find normalized descriptions with payments in at least ``min_months`` consecutive months, excluding instalments.

    The metrics cover all payments with that description. ``usual_total`` is the lower median of the monthly totals, and
    ``unflagged`` counts the payments whose label is not flagged as recurring in the catalog.
    """
    is_payment = (
        "if(source = 'account', fl_debito, vl_transacao > 0 AND NOT fl_parcelado)"
    )
    payments = (
        transactions.where(f"{is_payment} AND dt_transacao IS NOT NULL")
        .groupBy(
            "source",
            only_words(F.col("texto_busca"), "a-z"),
            truncate_to_month("dt_transacao"),
            "label",
        )
        .agg(F.count("*"), total("vl_transacao"))
        .toDF("source", "wording", "month", "label", "payments", "amount")
    )
    recurring_labels = (
        category_catalog.where("fl_recorrente")
        .selectExpr("descricao AS label", "true AS flagged")
        .distinct()
    )
    monthly_totals = (
        salted_lookup(payments, recurring_labels, ["label"], ["wording"])
        .groupBy("source", "wording", "month")
        .agg(
            F.sum("payments").alias("payments"),
            F.expr("sum(if(flagged, 0, payments)) AS unflagged"),
            total("amount").alias("amount"),
        )
    )
    description_stats = monthly_totals.groupBy("source", "wording").agg(
        F.sum("payments").alias("payments"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.expr(
            "int(months_between(max(month), min(month)) + 1 - count(*)) AS missed_months"
        ),
        F.expr(
            "sort_array(collect_list(amount))[int((count(*) - 1) div 2)] AS usual_total"
        ),
        F.max_by("amount", "month").alias("last_total"),
        F.sum("unflagged").alias("unflagged"),
        F.sort_array(F.collect_list("month")).alias("paid"),
    )

    def is_streak_start(month: Column, index: Column) -> Column:
        return F.get("paid", index + (min_months - 1)) == F.add_months(
            month, min_months - 1
        )

    # A single condition prevents predicate pushdown below the aggregations, which would compute `wording` twice.
    is_recurring = (
        F.when(F.col("wording") != "", F.size(F.filter("paid", is_streak_start))) > 0
    )
    return description_stats.where(is_recurring).drop("paid")
