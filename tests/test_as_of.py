"""Test as-of joins on dates against a brute-force search of all pairs. All statement lines are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.cli import QUERIES
from spinledger.operators.as_of import match_one_to_one, find_rows_without_predecessor
from spinledger.reports.payments import TRANSFER_LABEL
from spinledger.runtime.frames import create_literal_df
from tests.support.definitions import run_reference_query
from tests.support.rows import assert_rows, landed, write_data_folder

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def random_date(rng):
    return rng.choice(
        [None, *(date(2025, 1, 1) + timedelta(days) for days in range(60))]
    )


def expected_pairs(rows, within):
    """Yield greedily matched (claim, offer) pairs. Each row starts with (key, is_claim, day, tiebreaker)."""
    valid_rows = sorted(row for row in rows if None not in row[:3])
    offers = [row for row in valid_rows if not row[1]]
    for claim in (row for row in valid_rows if row[1]):
        offer = next(
            (
                row
                for row in offers
                if row[0] == claim[0] and 0 <= (row[2] - claim[2]).days <= within
            ),
            None,
        )
        if offer:
            offers.remove(offer)
        yield claim, offer
    for row in offers + [row for row in rows if None in row[:3]]:
        yield (row, None) if row[1] else (None, row)


@pytest.mark.parametrize("within", [0, 5])
def test_finds_rows_without_predecessor(spark, within):
    rng, balances = Random(within), [None, *range(12)]
    rows = [(*rng.choices(balances, k=2), random_date(rng)) for _ in range(500)]
    expected = [
        (opening, closing, day)
        for i, (opening, closing, day) in enumerate(rows)
        if not any(
            None not in (opening, day, prev_day)
            and prev_closing == opening
            and 0 <= (day - prev_day).days <= within
            for _, prev_closing, prev_day in rows[:i] + rows[i + 1 :]
        )
    ]
    df = create_literal_df(spark, rows, "opening int, closing int, day date")
    assert_rows(
        find_rows_without_predecessor(df, "opening", "closing", "day", within), expected
    )


def test_detects_balance_gaps_with_duplicate_input(spark, tmp_path):
    lines = [
        {
            "data": "01/01/2025",
            "documento": "first",
            "credito": "100,00",
            "saldo": "100,00",
        },
        {
            "data": "01/02/2025",
            "documento": "31 days on",
            "debito": "10,005",
            "saldo": "89,99",
        },
        {"data": "01/02/2025", "documento": "no balance", "debito": "9,99"},
        {
            "data": "02/02/2025",
            "documento": "own balance",
            "debito": "0",
            "saldo": "80,00",
        },
        {
            "data": "06/03/2025",
            "documento": "32 days on",
            "debito": "1,00",
            "saldo": "79,00",
        },
    ]
    gaps_df = QUERIES["statement_balance_gaps"](
        spark, write_data_folder(tmp_path, raw_bank1=landed(*lines[::-1], *lines))
    )
    expected = [("first", 0, 100), ("own balance", 80, 80), ("32 days on", 80, 79)]
    assert_rows(gaps_df.drop("datatransacao", "historico"), expected)


def test_predecessor_search_handles_skewed_balances(spark, configure):
    configure(NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 16})
    # A naive self-join on the hot key would produce ten billion pairs.
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS opening",
        "if(id % 3 = 0, -1, id + 1) AS closing",
        "date'2025-01-01' AS day",
    )
    assert (
        find_rows_without_predecessor(df, "opening", "closing", "day", 31).count()
        == 100_000
    )
    unmatched_df = find_rows_without_predecessor(
        df.withColumn("closing", F.lit(-2)), "opening", "closing", "day", 31
    )
    sizes = [
        size
        for _, size in unmatched_df.where("opening = -1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 100_000 and max(sizes) < 70_000


@pytest.mark.parametrize("within", [0, 4])
def test_match_one_to_one_pairs_rows_greedily(spark, within):
    rng = Random(within)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            rng.random() < 0.5,
            random_date(rng),
            rng.randrange(3),
        )
        for _ in range(600)
    ]
    df = create_literal_df(spark, rows, "key int, claims boolean, day date, tie int")
    assert_rows(
        match_one_to_one(df, F.col("claims"), ["key"], "day", ["tie"], within),
        expected_pairs(rows, within),
    )


def test_match_one_to_one_handles_identical_claims(spark, configure):
    configure(NO_AQE_OR_BROADCAST_CONF)
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "1 AS key", "id % 3 = 0 AS claims", "date'2025-01-01' AS day"
    )
    pairs_df = match_one_to_one(df, F.col("claims"), ["key"], "day", [], 4)
    assert_rows(
        pairs_df.groupBy("claim.claims", "offer.claims").count(),
        [(True, False, 100_000), (None, False, 100_000)],
    )


@pytest.mark.parametrize(
    "label", [TRANSFER_LABEL, "Transação não Identificada - Avaliar"]
)
def test_internal_transfers_match_reference(spark, data_dir, label):
    _, transactions = run_reference_query(
        data_dir,
        f"""SELECT cents(vl_transacao), fl_debito IS TRUE, dt_transacao, cd_transacao, ds_banco
        FROM labelled_transactions
        WHERE source = 'account' AND final_label = '{label}'
            AND dt_transacao IS NOT NULL AND vl_transacao IS NOT NULL""",
    )
    rows = [
        (
            None if amount is None else (amount, (bank == "bank1") == is_debit),
            is_debit,
            day,
            txn_id,
            bank,
            amount,
        )
        for amount, is_debit, day, txn_id, bank in transactions
    ]

    def build_expected_row(debit, credit):
        debit_fields, credit_fields = (
            (row[4], *row[2:4]) if row else (None,) * 3 for row in (debit, credit)
        )
        return (
            "no_debit" if not debit else "paired" if credit else "no_credit",
            (debit or credit)[5],
            *debit_fields,
            *credit_fields,
        )

    expected = [build_expected_row(*pair) for pair in expected_pairs(rows, 4)]
    assert_rows(QUERIES["match_internal_transfers"](spark, data_dir, label), expected)


def test_detects_recurring_payments(spark, tmp_path):
    def make_debit(month, description, amount):
        return {
            "data": f"05/{month:02d}/2025",
            "historico": description,
            "debito": amount,
        }

    rent = [
        make_debit(1, "Aluguel 1", "10"),
        make_debit(2, "ALUGUÉL 2", "30"),
        make_debit(3, "aluguel", "20"),
        make_debit(6, "Aluguel", "40"),
    ]
    others = [
        make_debit(month, text, "5")
        for month in (1, 2, 4, 5)
        for text in ("Luz", "123")
    ] + [make_debit(3, "123", "5")]
    result_df = QUERIES["recurring_payments"](
        spark, write_data_folder(tmp_path, raw_bank1=landed(*rent, *others)), 3
    )
    assert_rows(
        result_df,
        [
            (
                "account",
                "aluguel",
                4,
                date(2025, 1, 1),
                date(2025, 6, 1),
                2,
                Decimal(20),
                Decimal(40),
                4,
            )
        ],
    )
