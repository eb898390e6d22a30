"""Test reconciliation by tracing row lineage through the actual fact models. All records and faults are synthetic."""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from spinledger.models import facts
from spinledger.models.tables import Tables
from spinledger.operators import lineage
from spinledger.quality import reconciliation
from spinledger.runtime.frames import create_literal_df
from spinledger.schemas import INPUT_SCHEMAS
from spinledger.sources.inputs import read_input
from tests.support.rows import assert_rows, landed, write_data_folder

MARCH = date(2025, 3, 1)


def sale(sale_id, amount, **fields):
    return {
        "idVenda": sale_id,
        "data": "2025-03-05T12:00:00",
        "valor": amount,
        "pedido": {"itens": [{}]},
        **fields,
    }


def make_purchase(description, amount):
    return {
        "dt_vencimento_fatura": "10/03/2025",
        "descricao": description,
        "valores_extraidos": [amount],
    }


@pytest.fixture(scope="module")
def tables_with(spark, tmp_path_factory):
    """Return a ``Tables`` factory over inputs with known discrepancies.

    Two spellings of a coupon duplicate sales 1 and 2. A bill payment and an unmatched settlement are not loaded
    into any fact table.
    """
    sales = [
        sale(1, 10, cupom="PROMO", requisicao="7"),
        sale(2, 20, cupom="promo"),
        sale(3, 5),
        sale(3, 5),
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("books"),
        raw_pos=landed(*sales, basename="vendas"),
        raw_bank1=landed({"data": "05/03/2025", "debito": "1,005"}),
        raw_bank1_cartao=landed(
            make_purchase("Sabão", "30,00"),
            make_purchase("Pag de Fatura Via Deb Aut", "-99,00"),
        ),
        raw_bank2=landed(
            {"stone_id": "7", "valor_liquido": "9,50"},
            {"stone_id": "8", "valor_liquido": "1,00"},
        ),
    )
    return partial(
        Tables,
        lambda name: (
            read_input(spark, data_dir, name) if name in INPUT_SCHEMAS else None
        ),
    )


def test_reconciled_totals_match_expected_values(tables_with):
    expected = [
        ("bank1", MARCH, 1, 0, 0, 1, Decimal("1.01"), Decimal("1.01")),
        ("cards", MARCH, 2, 1, 0, 1, -69, 30),
        ("sales", MARCH, 4, 0, 2, 6, 40, 70),
        ("cycles", MARCH, 3, 0, 0, 3, 0, 0),
        ("settlements", None, 2, 1, 1, 2, Decimal("10.50"), 19),
    ]
    assert_rows(reconciliation.reconcile_totals(tables_with()), expected)


def test_detects_dropped_and_duplicated_rows_when_totals_match(tables_with):
    def build_faulty_cycles(silver_cycles, dim_machines, dim_payment_methods):
        cycles_df = facts.cycles(silver_cycles, dim_machines, dim_payment_methods)
        return cycles_df.withColumn(
            "copy", F.expr("explode(array_repeat(0, int(cd_venda) - 1))")
        )

    misloaded_rows = reconciliation.find_misloaded_rows(
        tables_with(models={"fact_cycles": build_faulty_cycles})
    ).collect()
    gold_counts_by_sale = {
        json.loads(row.record)["idvenda"]: row.gold_rows
        for row in misloaded_rows
        if row.flow == "cycles"
    }
    assert gold_counts_by_sale == {1: 0, 3: 2}
    assert sorted(row.flow for row in misloaded_rows) == [
        "cards",
        *["cycles"] * 2,
        *["sales"] * 2,
        *["settlements"] * 2,
    ]


def test_lineage_distinguishes_rows_by_null_position(spark):
    source_df = lineage.with_trace(
        create_literal_df(spark, [(1, None), (None, 1), (None, 1)], "a int, b int"),
        "pairs",
    )
    assert_rows(
        lineage.compute_row_lineage([source_df], [source_df.where("a = 1")]).drop(
            "trace"
        ),
        [(1, 1), (2, 0)],
    )
    with pytest.raises(ValueError, match="traces of pairs"):
        lineage.compute_row_lineage([source_df], [source_df.select("a")])


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, plan_of):
    source_df = lineage.with_trace(
        spark.range(0, 9000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS id"), "numbers"
    )
    hot_key_df = (
        lineage.compute_row_lineage([source_df], [source_df.union(source_df)])
        .where("copies > 1")
        .drop("trace")
    )
    assert_rows(hot_key_df, [(3000, 6000)])
    assert plan_of(hot_key_df).count("Exchange") == 1 and "partial_count" in plan_of(
        hot_key_df
    )
