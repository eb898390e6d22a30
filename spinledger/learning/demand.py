"""Forecast each store's weekly machine cycles.

Weekly demand per store is noisy, so the forecast is an exponentially weighted mean of the store's history.
A single decay factor is selected for all stores by backtesting each candidate on the most recent observed
weeks. The mean has a closed form, so all stores are fitted in a single aggregation.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import truncate_to_day
from spinledger.models.sales import SUCCESS_CONDITION
from spinledger.runtime.scratch import write_with_metrics

DECAY_CANDIDATES = (0.3, 0.5, 0.65, 0.75, 0.82, 0.88, 0.93, 0.97)


def forecast_demand(
    current_sales: DataFrame, *, horizon: int = 4, backtest: bool = True
) -> DataFrame:
    """Return each store's ``forecast`` for ``horizon`` weeks, with its last observed week as a naive ``baseline``.

    The week of the latest sale may be incomplete, so it is excluded from training. With ``backtest``, the
    preceding ``horizon`` weeks are held out and returned with their ``actual`` demand. Otherwise, the
    forecast starts in the week of the latest sale.
    """
    weekly_demand = write_with_metrics(
        current_sales.where(SUCCESS_CONDITION)
        .dropna(subset=["idlavanderia", "data"])
        .groupBy(
            "idlavanderia", F.trunc(truncate_to_day("data"), "week").alias("week_start")
        )
        .agg(F.sum("cycles").alias("demand")),
        range_of="week_start",
    )
    _, latest_week = weekly_demand.ranges["week_start"]
    origin = F.lit(
        latest_week and latest_week - timedelta(weeks=horizon if backtest else 0)
    ).cast("date")
    # Week 0 is the first forecast week; historical weeks have negative offsets.
    weekly_df = weekly_demand.rows.withColumn(
        "week", (F.datediff("week_start", origin) / 7).cast("int")
    )
    decay = _select_best_decay(weekly_df.where("week < 0"), horizon)
    forecasts_df = weekly_df.groupBy("idlavanderia").agg(
        F.array(*[_sum_demand(week, week) for week in range(horizon)]).alias("actuals"),
        _sum_demand(-1, -1).alias("baseline"),
        _smoothed_demand(decay, before=0).alias("forecast"),
    )
    return (
        forecasts_df.where("forecast IS NOT NULL")
        .select("*", F.posexplode("actuals").alias("week", "actual"))
        .select(
            "idlavanderia",
            F.date_add(origin, F.col("week") * 7).alias("week_start"),
            F.when(F.lit(backtest), F.col("actual")).alias("actual"),
            "baseline",
            "forecast",
        )
    )


def _select_best_decay(history_df: DataFrame, horizon: int) -> float:
    """Return the decay factor that minimizes squared error across all stores over the last ``horizon`` weeks."""
    holdout_mean = _sum_demand(-horizon, -1) / horizon
    residuals = F.array(
        *[
            _smoothed_demand(decay, -horizon) - holdout_mean
            for decay in DECAY_CANDIDATES
        ]
    )
    residuals_df = history_df.groupBy("idlavanderia").agg(residuals.alias("misses"))
    errors = residuals_df.selectExpr(
        *[f"sum(pow(misses[{i}], 2))" for i in range(len(DECAY_CANDIDATES))]
    ).first()
    if errors[0] is None:
        return DECAY_CANDIDATES[len(DECAY_CANDIDATES) // 2]
    return min(zip(errors, DECAY_CANDIDATES, strict=True))[1]


def _sum_demand(start_week: int, end_week: int) -> Column:
    return F.expr(f"sum(if(week BETWEEN {start_week} AND {end_week}, demand, 0))")


def _smoothed_demand(decay: float, before: int) -> Column:
    """Return a store's weighted mean demand from its first week until ``before``. Weeks without sales count as 0."""
    weighted_sum = f"sum(demand * pow({decay}, {before} - 1 - week)) FILTER (WHERE week < {before})"
    total_weight = f"(1 - pow({decay}, {before} - min(week))) / (1 - {decay})"
    return F.expr(f"try_divide({weighted_sum}, {total_weight})")
