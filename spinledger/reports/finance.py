"""Reports on cash flow, spending and operating results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents, total
from spinledger.functions.times import truncate_to_month
from spinledger.models.categories import union_by_source
from spinledger.models.sales import SUCCESS_CONDITION
from spinledger.models.settlements import PAID_CONDITION, PENDING_CONDITION
from spinledger.operators.lookups import lookup
from spinledger.runtime.frames import union_by_name

CATEGORY_HIERARCHY = ("ds_grupo", "ds_categoria", "ds_detalhe")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_cash_flow(
    fact_account: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    """Sum inflows and outflows per month, bank and category. Rows with a null debit flag are counted but not summed."""
    is_debit = F.col("fl_debito")
    group_cols = ["month", "cd_banco", "cd_detalhetransacao"]
    cash_flows = (
        fact_account.withColumn("month", truncate_to_month("dt_transacao"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("transactions"),
            total("vl_transacao", where=~is_debit).alias("money_in"),
            total("vl_transacao", where=is_debit).alias("money_out"),
        )
    )
    net = cents(F.col("money_in") - F.col("money_out")).alias("net")
    enriched = _with_category_details(cash_flows, category_catalog)
    return enriched.select(
        *group_cols, "descricao", "transactions", "money_in", "money_out", net
    )


def spending_rollup(
    fact_account: DataFrame, fact_card: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    """Roll up monthly spending at every ``depth`` of the category hierarchy, from 0 (the monthly total) to 3."""
    grouping_sets = [
        ["month", *CATEGORY_HIERARCHY[:depth]]
        for depth in range(len(CATEGORY_HIERARCHY) + 1)
    ]
    return (
        _aggregate_monthly_spending(fact_account, fact_card, category_catalog)
        .groupingSets(grouping_sets, "month", *CATEGORY_HIERARCHY)
        .agg(
            (len(CATEGORY_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("transactions").alias("transactions"),
            total("amount", where=F.col("source") == "account").alias("account_amount"),
            total("amount", where=F.col("source") == "card").alias("card_amount"),
            total("amount", where=F.col("fl_fixo")).alias("fixed_amount"),
        )
        .select(
            "month",
            "depth",
            *CATEGORY_HIERARCHY,
            "transactions",
            "account_amount",
            "card_amount",
            "fixed_amount",
        )
    )


def cost_per_cycle(
    fact_account: DataFrame,
    fact_card: DataFrame,
    category_catalog: DataFrame,
    silver_cycles: DataFrame,
) -> DataFrame:
    """Divide each month's machine operating costs by the number of cycles sold."""
    costs = _aggregate_monthly_spending(
        fact_account, fact_card, category_catalog
    ).where("fl_custociclo")
    cycles = (
        silver_cycles.where(SUCCESS_CONDITION)
        .select(truncate_to_month("data").alias("month"), F.lit(1).alias("cycle"))
        .dropna()
    )
    return (
        union_by_name([costs.select("month", "amount"), cycles])
        .groupBy("month")
        .agg(total("amount").alias("cost"), F.count("cycle").alias("cycles"))
        .withColumn("cost_per_cycle", F.expr("try_divide(double(cost), cycles)"))
    )


def operating_result(
    current_sales: DataFrame,
    current_instalments: DataFrame,
    fact_account: DataFrame,
    fact_card: DataFrame,
    category_catalog: DataFrame,
    *,
    spread_months: int = 12,
) -> DataFrame:
    """Compute monthly revenue minus card fees and fixed, variable and amortized operating costs.

    Costs that the catalog flags for amortization, such as equipment, are split evenly over ``spread_months`` months,
    starting in the month incurred. Any rounding remainder goes to the first month. A month containing only amortization
    from earlier months is flagged ``spread_only``: it has no actuals yet, so its result is not a real loss.
    """
    revenue = current_sales.where(SUCCESS_CONDITION).select(
        truncate_to_month("data").alias("month"), F.col("valor").alias("revenue")
    )
    fees = current_instalments.where(f"{PAID_CONDITION} OR {PENDING_CONDITION}").select(
        truncate_to_month("datavenda").alias("month"),
        F.expr("gross - net AS card_fees"),
    )
    costs = (
        _aggregate_monthly_spending(fact_account, fact_card, category_catalog)
        .where("fl_operacional")
        .selectExpr("*", f"if(fl_diluivel, {spread_months:d}, 1) AS parts")
        .selectExpr(
            "*",
            "(amount * 100 div parts) * 0.01 AS part",
            "explode(sequence(0, parts - 1)) AS later",
        )
        .selectExpr(
            "add_months(month, later) AS month",
            "later",
            "if(fl_diluivel IS NOT TRUE AND fl_fixo, amount, null) AS fixed_costs",
            "if(fl_diluivel OR fl_fixo, null, amount) AS variable_costs",
            "if(fl_diluivel, if(later = 0, amount - (parts - 1) * part, part), null) AS spread_costs",
        )
    )
    amount_cols = [
        "revenue",
        "card_fees",
        "fixed_costs",
        "variable_costs",
        "spread_costs",
    ]
    return (
        union_by_name([revenue, fees, costs])
        .where("month IS NOT NULL")
        .groupBy("month")
        .agg(
            *[total(name).alias(name) for name in amount_cols],
            F.expr("every(ifnull(later, 0) > 0) AS spread_only"),
        )
        .select(
            "month",
            *amount_cols,
            cents(F.expr(" - ".join(amount_cols))).alias("result"),
            "spread_only",
        )
    )


def amount_quantiles(
    fact_account: DataFrame, fact_card: DataFrame, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate debit amount quantiles per source and category, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        F.col("vl_transacao").cast("double"), list(QUANTILES.values()), accuracy
    )
    return (
        union_by_source(fact_account, fact_card)
        .where("fl_debito AND vl_transacao IS NOT NULL")
        .groupBy("source", "cd_detalhetransacao")
        .agg(
            F.count("*").alias("transactions"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def _aggregate_monthly_spending(
    fact_account: DataFrame, fact_card: DataFrame, category_catalog: DataFrame
) -> DataFrame:
    """Aggregate debits per source, month and category. Card purchases are assigned to their billing month."""

    def select_debits(fact_df: DataFrame, date_col: str) -> DataFrame:
        debits = fact_df.where(f"fl_debito AND {date_col} IS NOT NULL")
        return debits.select(
            truncate_to_month(date_col).alias("month"),
            "cd_detalhetransacao",
            cents("vl_transacao").alias("amount"),
        )

    spending = (
        union_by_source(
            select_debits(fact_account, "dt_transacao"),
            select_debits(fact_card, "dt_fatura"),
        )
        .groupBy("source", "month", "cd_detalhetransacao")
        .agg(F.count("*").alias("transactions"), total("amount").alias("amount"))
    )
    return _with_category_details(spending, category_catalog)


def _with_category_details(df: DataFrame, category_catalog: DataFrame) -> DataFrame:
    categories = category_catalog.withColumnRenamed(
        "cd_descricao", "cd_detalhetransacao"
    )
    return lookup(df, categories, ["cd_detalhetransacao"])
