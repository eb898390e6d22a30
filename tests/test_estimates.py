"""Test approximations against exact values, and models against naive baselines on holdout data."""

from collections import Counter
from datetime import datetime, timedelta
from math import ceil, floor
from random import Random
from statistics import fmean

import pandas as pd
import pytest

from spinledger.learning import queries as learning
from spinledger.learning.churn import predict_churn
from spinledger.learning.demand import forecast_demand
from spinledger.learning.suggestions import suggest_categories
from spinledger.reports import queries as reports
from spinledger.runtime.frames import create_literal_df
from tests.support.definitions import run_reference_query
from tests.support.rows import assert_rows, values

MONDAY = datetime(2025, 1, 6)


def query_exact_values(data_dir, sql, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in run_reference_query(data_dir, sql)[1]
    }


def compute_roc_auc(scores, labels):
    positive_ranks = pd.Series(scores).rank()[list(labels)]
    num_positive = sum(labels)
    return (
        (positive_ranks.sum() - num_positive * (num_positive + 1) / 2)
        / num_positive
        / (len(labels) - num_positive)
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = query_exact_values(
        data_dir,
        """SELECT source, cd_detalhetransacao, list(vl_transacao ORDER BY vl_transacao)
        FROM (
            SELECT 'account' AS source, * FROM fact_account UNION ALL BY NAME SELECT 'card' AS source, * FROM fact_card
        )
        WHERE fl_debito AND vl_transacao IS NOT NULL GROUP BY ALL""",
        2,
    )
    for row in reports.approx_amount_quantiles(spark, data_dir).collect():
        (amounts,) = groups.pop(row[:2])
        assert row.transactions == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = floor((quantile - 0.005) * len(amounts))
            max_rank = ceil((quantile + 0.005) * len(amounts))
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]
    assert not groups


def test_suggestions_beat_majority_class_baseline_on_holdout_overrides(
    spark, large_dir
):
    transactions = query_exact_values(
        large_dir,
        "SELECT DISTINCT cd_transacao, manual_label, picked FROM labelled_transactions",
        3,
    )
    labels = {key: label for key, label, _ in transactions if label}
    unlabelled_keys = {key for key, *_ in transactions} - {
        key for key, _, picked in transactions if picked
    }
    holdout_keys = {key for key in labels if key[0] in "012"}
    predictions = {
        row.cd_transacao: row
        for row in learning.suggest_categories(spark, large_dir).collect()
    }
    expected_roles = dict.fromkeys(holdout_keys, "holdout") | dict.fromkeys(
        unlabelled_keys, "unlabelled"
    )
    assert {key: row.role for key, row in predictions.items()} == expected_roles
    train_counts = Counter(
        label for key, label in labels.items() if key not in holdout_keys
    )
    assert all(
        row.suggested in train_counts and 0 <= row.confidence <= 1
        for row in predictions.values()
    )
    baseline_accuracy = fmean(
        labels[key] == max(train_counts, key=train_counts.get) for key in holdout_keys
    )
    assert (
        fmean(predictions[key].suggested == labels[key] for key in holdout_keys)
        >= baseline_accuracy + 0.4
    )


def test_holdout_labels_are_excluded_from_training(spark):
    schema = """cd_transacao string, override string, rule struct<ds_categoria:string>, texto_busca string,
        vl_transacao double"""
    test_rows = [("0", "Held out", None, "soap", 1.0), ("f", None, None, "", None)]
    untrained_df = suggest_categories(create_literal_df(spark, test_rows, schema))
    assert_rows(
        untrained_df, [("0", "holdout", None, None), ("f", "unlabelled", None, None)]
    )
    trained_df = suggest_categories(
        create_literal_df(
            spark, [*test_rows, ("a", "Rent", None, "rent", -5.0)], schema
        )
    )
    assert values(trained_df, "suggested") == ["Rent", "Rent"]


def test_forecast_beats_naive_last_week_baseline(spark, large_dir):
    demand = query_exact_values(
        large_dir,
        """SELECT idlavanderia, date_trunc('week', data)::DATE, sum(cycles) FROM current_sales
        WHERE status = 'SUCESSO' AND idlavanderia IS NOT NULL AND data IS NOT NULL GROUP BY ALL""",
        2,
    )
    last_train_week, *test_weeks = (
        max(week for _, week in demand) - timedelta(weeks=lag)
        for lag in range(5, 0, -1)
    )
    stores = {store for store, week in demand if week <= last_train_week}
    rows = learning.forecast_store_demand(spark, large_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (
            store,
            week,
            *demand.get((store, week), [0]),
            *demand.get((store, last_train_week), [0]),
        )
        for store in stores
        for week in test_weeks
    )
    model_mse, baseline_mse = (
        fmean((row[col] - row.actual) ** 2 for row in rows)
        for col in ("forecast", "baseline")
    )
    assert model_mse < baseline_mse


def test_backtest_weeks_do_not_leak_into_forecast(spark):
    weekly_sales = [
        (1, MONDAY + timedelta(weeks=week), "SUCESSO", 5 if week < 10 else 50)
        for week in range(15)
    ]
    edge_cases = [
        (2, weekly_sales[-2][1], "SUCESSO", 1),
        (None, MONDAY, "SUCESSO", 1),
        (1, None, "SUCESSO", 1),
        (1, MONDAY, None, 9),
    ]
    sales_df = create_literal_df(
        spark,
        weekly_sales + edge_cases,
        "idlavanderia bigint, data timestamp_ntz, status string, cycles int",
    )
    assert_rows(
        forecast_demand(sales_df),
        [(1, sale[1].date(), 50, 5, 5.0) for sale in weekly_sales[10:14]],
    )
    prediction = (
        forecast_demand(sales_df, horizon=1, backtest=False)
        .where("idlavanderia = 1")
        .first()
    )
    assert (
        prediction[1:4] == (weekly_sales[-1][1].date(), None, 50)
        and 40 < prediction.forecast <= 50
    )


def test_churn_auc_is_on_par_with_recency_baseline(spark, large_dir):
    customers = query_exact_values(
        large_dir,
        """SELECT cpf, tally(data < cutoff), max(data) < cutoff, -epoch(max(data) FILTER (data < cutoff))
        FROM (SELECT *, max(data::DATE) OVER () - 90 AS cutoff FROM purchases)
        GROUP BY cpf, cutoff HAVING min(data) < cutoff""",
        3,
    )
    rows = learning.predict_customer_churn(spark, large_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(customers)
    assert all(0 <= row.risk <= 1 for row in rows)
    churn_labels = [row.churned for row in rows]
    recency_auc = compute_roc_auc([customers[row[:3]][0] for row in rows], churn_labels)
    assert (
        compute_roc_auc([row.risk for row in rows], churn_labels) >= recency_auc - 0.01
    )


@pytest.mark.parametrize("history_days", [30, 400])
def test_purchases_after_cutoff_do_not_leak_into_churn_risk(spark, history_days):
    rng = Random(1)
    before_cutoff = [
        (rng.randrange(60), MONDAY - timedelta(days=rng.randint(1, history_days)))
        for _ in range(200)
    ]

    def predict_risks(returning_customers):
        after_cutoff = [
            (cpf, MONDAY + timedelta(days=days))
            for cpf in returning_customers
            for days in (0, 90)
        ]
        purchases_df = create_literal_df(
            spark, before_cutoff + after_cutoff, "cpf bigint, data timestamp_ntz"
        )
        return dict(predict_churn(purchases_df).select("cpf", "risk").collect())

    assert predict_risks([0]) == pytest.approx(predict_risks(range(30, 90)))
