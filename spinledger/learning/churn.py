"""Predict customer churn.

A customer has churned at a cutoff if no purchase follows it. To prevent label leakage, the model is trained
at an earlier cutoff whose outcomes were already known by the prediction cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import truncate_to_day
from spinledger.runtime.scratch import write_with_metrics

# Log-scaled recency (days since the last visit), frequency (days with a visit), tenure (days since
# the first visit), and recency relative to the customer's average interval between visits.
FEATURES = (
    "ln(absence)",
    "ln(visits)",
    "ln(tenure)",
    "ln(1 + absence * visits / tenure)",
)


def predict_churn(
    purchases: DataFrame, *, horizon_days: int = 90, backtest: bool = True
) -> DataFrame:
    """Predict the churn ``risk`` of each customer with a purchase before the cutoff.

    With ``backtest``, the cutoff is ``horizon_days`` before the latest purchase and ``churned`` holds
    the observed outcome. Otherwise, the cutoff is the day after the latest purchase.
    """
    visits = write_with_metrics(
        purchases.groupBy("cpf", truncate_to_day("data").alias("day")).count(),
        range_of="day",
    )
    latest_date = visits.ranges["day"][1] or date.today()
    horizon = timedelta(days=horizon_days)
    cutoff = latest_date - horizon if backtest else latest_date + timedelta(days=1)

    history_df = _build_customer_features(
        visits.rows.where(F.col("day") < cutoff), cutoff - horizon
    )
    training = write_with_metrics(
        history_df.selectExpr("features", "double(churned) AS label"), range_of="label"
    )
    if training.ranges["label"] == (0, 1):
        risk = _fit_churn_risk(training.rows)
    else:
        # Training requires both classes, so fall back to a recency-based heuristic.
        risk = F.col("absence") / (F.col("absence") + horizon_days)
    churned = F.when(F.lit(backtest), F.col("churned"))
    customers_df = _build_customer_features(visits.rows, cutoff)
    return customers_df.select(
        "cpf", "purchases_before", churned.alias("churned"), risk.alias("risk")
    )


def _build_customer_features(visits_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute each customer's features as of the start of the cutoff date, along with the churn label."""
    before_cutoff = "FILTER (WHERE age > 0)"
    return (
        visits_df.withColumn("age", F.datediff(F.lit(cutoff), "day"))
        .groupBy("cpf")
        .agg(
            F.expr(f"sum(count) {before_cutoff} AS purchases_before"),
            F.expr(f"count(*) {before_cutoff} AS visits"),
            F.expr(f"min(age) {before_cutoff} AS absence"),
            F.expr("max(age) AS tenure"),
            F.expr("min(age) > 0 AS churned"),
        )
        .where("visits > 0")
        .withColumn("features", F.array(*map(F.expr, FEATURES)))
    )


def _fit_churn_risk(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over ``features``."""
    vectorized_df = training_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectorized_df)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
