"""Store and machine performance reports.

Sales can be heavily skewed toward one store. Rows are always pre-aggregated by day, hour of the week or
machine, so window partition sizes are bounded by the date range rather than by sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.money import cents, total
from spinledger.functions.times import truncate_to_day, time_bucket
from spinledger.models.sales import FAILED, SUCCESS_CONDITION
from spinledger.operators.lookups import lookup
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize


def daily_revenue(current_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Aggregate sales, failures and revenue by store and local day, with rolling 7-day revenue."""
    daily_df = (
        current_sales.dropna(subset=["idlavanderia", "data"])
        .groupBy("idlavanderia", truncate_to_day("data").alias("day"))
        .agg(
            F.expr(f"count_if({SUCCESS_CONDITION}) AS successes"),
            F.expr(f"count_if({FAILED}) AS failures"),
            F.expr(f"sum(if({SUCCESS_CONDITION}, cycles, 0)) AS cycles"),
            F.expr(f"count(DISTINCT if({SUCCESS_CONDITION}, cpf, null)) AS customers"),
            total("valor", where=F.expr(SUCCESS_CONDITION)).alias("revenue"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("idlavanderia")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    rolling_df = daily_df.withColumn(
        "revenue_7d", cents(F.sum("revenue").over(rolling_7d_window))
    )
    store_names_df = dim_stores.selectExpr(
        "cd_lavanderia AS idlavanderia", "ds_lavanderia AS store_name"
    )
    return lookup(rolling_df, store_names_df, ["idlavanderia"]).select(
        "idlavanderia", "day", "store_name", *rolling_df.columns[2:]
    )


def machine_utilization(dim_machines: DataFrame, fact_cycles: DataFrame) -> DataFrame:
    """Compute usage and failure rate per machine, including idle machines."""
    machine_keys = ["cd_lavanderia", "cd_maquina"]
    # Dimension rows have a null status, so they create a group for every machine without counting as cycles.
    combined_df = union_by_name(
        [
            dim_machines.select(*machine_keys),
            fact_cycles.select(*machine_keys, "fl_status", "dh_ciclo"),
        ]
    )
    usage_df = materialize(
        combined_df.dropna(subset=machine_keys)
        .groupBy(*machine_keys)
        .agg(
            F.expr("count_if(fl_status) AS successes"),
            F.expr("count_if(NOT fl_status) AS failures"),
            F.expr(
                "count(DISTINCT if(fl_status, date(dh_ciclo), null)) AS active_days"
            ),
            F.expr("max(if(fl_status, dh_ciclo, null)) AS last_used"),
        )
    )
    store_totals_df = usage_df.groupBy("cd_lavanderia").agg(
        F.sum("successes").alias("store_successes")
    )
    return lookup(usage_df, store_totals_df, ["cd_lavanderia"]).selectExpr(
        *machine_keys,
        "successes",
        "failures",
        "try_divide(failures, successes + failures) AS failure_rate",
        "try_divide(successes, store_successes) AS store_share",
        "active_days",
        "last_used",
    )


def machine_outages(
    fact_cycles: DataFrame, *, min_missed_cycles: float = 8
) -> DataFrame:
    """For each machine that has been used, return the idle period in which its store sold the most cycles.

    An idle period is the gap between the dates ``last_used`` and ``next_used`` (null if still idle).
    ``missed_cycles`` is the ``store_cycles`` sold during the gap times the machine's share of cycles outside
    it. A gap is flagged ``likely_broken`` at ``min_missed_cycles`` or more; a working machine reaches the
    default of eight by chance in about 1 in 3,000 gaps.
    """
    machine_keys = ["cd_lavanderia", "cd_maquina"]
    successful_df = fact_cycles.where("fl_status").dropna(
        subset=[*machine_keys, "dh_ciclo"]
    )
    machine_daily_df = materialize(
        successful_df.groupBy(
            *machine_keys, truncate_to_day("dh_ciclo").alias("day")
        ).count()
    )
    store_window = Window.partitionBy("cd_lavanderia")
    store_daily_df = (
        machine_daily_df.groupBy("cd_lavanderia", "day")
        .agg(F.sum("count").alias("that_day"))
        .withColumns(
            {
                "so_far": F.sum("that_day").over(store_window.orderBy("day")),
                "in_all": F.sum("that_day").over(store_window),
            }
        )
    )
    machine_window = Window.partitionBy(*machine_keys)
    cycles_before_next_use = F.ifnull(
        F.lead(F.col("so_far") - F.col("that_day")).over(machine_window.orderBy("day")),
        "in_all",
    )
    cycles_outside_gap = F.col("in_all") - F.col("store_cycles")
    gaps_df = (
        lookup(machine_daily_df, store_daily_df, ["cd_lavanderia", "day"])
        .withColumn("store_cycles", cycles_before_next_use - F.col("so_far"))
        .select(
            *machine_keys,
            F.col("day").alias("last_used"),
            F.lead("day").over(machine_window.orderBy("day")).alias("next_used"),
            "store_cycles",
            (
                F.col("store_cycles").cast("double")
                * F.sum("count").over(machine_window)
                / cycles_outside_gap
            ).alias("missed_cycles"),
        )
    )
    worst_gaps_df = latest_per_key(gaps_df, machine_keys, ["store_cycles", "last_used"])
    return worst_gaps_df.withColumn(
        "likely_broken", F.col("missed_cycles") >= min_missed_cycles
    )


def peak_hours(current_sales: DataFrame, *, places: int = 3) -> DataFrame:
    """Return each store's top ``places`` hours of the week by cycles sold. Weekday 1 is Monday."""
    hourly_df = (
        current_sales.where(f"{SUCCESS_CONDITION} AND cycles > 0")
        .dropna(subset=["idlavanderia", "data"])
        .groupBy(
            "idlavanderia",
            (F.weekday(truncate_to_day("data")) + 1).alias("weekday"),
            F.hour("data").alias("hour"),
        )
        .agg(F.sum("cycles").alias("cycles"))
    )
    store_window = Window.partitionBy("idlavanderia")
    rank = F.row_number().over(
        store_window.orderBy(F.desc("cycles"), "weekday", "hour")
    )
    share = F.col("cycles") / F.sum("cycles").over(store_window)
    ranked_df = hourly_df.select(
        "idlavanderia",
        rank.alias("place"),
        "weekday",
        "hour",
        "cycles",
        share.alias("share"),
    )
    return ranked_df.where(F.col("place") <= places)


def failure_recovery(current_sales: DataFrame, *, minutes: int = 15) -> DataFrame:
    """Count failed sales that the customer retried successfully within ``minutes``, by error code and payment type.

    To avoid joining failures to successes, a window partitioned by customer, store and time bucket finds
    the next success after each failure. Successes are also replicated into the preceding bucket. Sales
    with the same timestamp are pre-aggregated to keep window partitions small.
    """
    customer_store_keys = ["cpf", "idlavanderia"]
    failure_keys = ["coderro", "tipopagamento"]
    is_failed = F.expr(FAILED)
    bucket = time_bucket(F.col("data"), minutes * 60)
    is_traceable = F.expr(
        "cpf IS NOT NULL AND idlavanderia IS NOT NULL AND data IS NOT NULL"
    )
    events_df = (
        current_sales.where(is_failed | (F.expr(SUCCESS_CONDITION) & is_traceable))
        .select(
            *customer_store_keys,
            F.explode(
                F.when(is_failed, F.array(bucket)).otherwise(
                    F.array(bucket, bucket - 1)
                )
            ).alias("slot"),
            F.when(is_traceable, F.col("data")).alias("data"),
            is_failed.alias("failed"),
            *[F.when(is_failed, F.col(name)).alias(name) for name in failure_keys],
            "valor",
        )
        .groupBy(*customer_store_keys, "slot", "data", "failed", *failure_keys)
        .agg(F.count("*").alias("sales"), total("valor").alias("amount"))
    )
    lookahead_window = Window.partitionBy(*customer_store_keys, "slot").orderBy(
        F.desc("data")
    )
    next_success = F.min(F.when(~F.col("failed"), F.col("data"))).over(lookahead_window)
    is_recovered = F.ifnull(F.col("wait") <= minutes * 60, F.lit(False))
    recovered_count = F.sum(F.when(is_recovered, F.col("sales")).otherwise(0))
    total_wait_seconds = F.sum(F.when(is_recovered, F.col("wait") * F.col("sales")))
    return (
        events_df.withColumn(
            "wait", (next_success - F.col("data")).cast("decimal(16,6)")
        )
        .where("failed")
        .groupBy(*failure_keys)
        .agg(
            F.sum("sales").alias("failures"),
            recovered_count.alias("recovered"),
            F.try_divide(total_wait_seconds.cast("double"), recovered_count).alias(
                "mean_wait_seconds"
            ),
            total("amount", where=~is_recovered).alias("lost_amount"),
        )
    )
