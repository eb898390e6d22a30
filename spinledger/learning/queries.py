"""Prediction queries that run against a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.learning import churn, demand, suggestions
from spinledger.models.tables import Tables


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for transactions with no rule or override, using a model trained on the overrides."""
    return Tables.open(spark, data_dir).apply(suggestions.suggest_categories)


def forecast_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's weekly machine cycles four weeks ahead, backtesting on the latest full weeks."""
    return Tables.open(spark, data_dir).apply(demand.forecast_demand)


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn risk, backtesting on the last 90 days."""
    return Tables.open(spark, data_dir).apply(churn.predict_churn)
