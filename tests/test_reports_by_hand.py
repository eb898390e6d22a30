"""Test reports on small inputs with manually calculated results. All rows are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spinledger.cli import QUERIES
from spinledger.quality.rules import candidates
from spinledger.reports.stores import machine_outages
from spinledger.runtime.frames import create_literal_df
from spinledger.schemas import INPUT_SCHEMAS
from tests.support.rows import assert_rows, landed, table, write_data_folder

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
MONDAY = datetime(2025, 1, 6, 10)

# Data for one store. Customer 1 has a failed payment on a Monday, pays five minutes later, and returns in March.
MODEL_TABLES = {
    "current_sales": (
        "idvenda long, idlavanderia long, data timestamp_ntz, status string, tipopagamento string, coderro string, "
        "cupom string, valor decimal(18,2), valorsemdesconto decimal(18,2), cpf long, stoneid long, cycles int",
        [
            (1, 1, MONDAY, "FALHA", "card", "51", None, 20, 20, 1, None, 1),
            (
                2,
                1,
                MONDAY + timedelta(minutes=5),
                "SUCESSO",
                "card",
                None,
                "NEW",
                15,
                20,
                1,
                71,
                1,
            ),
            (
                3,
                1,
                MONDAY + timedelta(days=2),
                "SUCESSO",
                "card",
                None,
                None,
                40,
                40,
                2,
                72,
                2,
            ),
            (
                4,
                1,
                MONDAY + timedelta(days=56),
                "SUCESSO",
                "pix",
                None,
                "new ",
                30,
                40,
                1,
                None,
                2,
            ),
        ],
    ),
    "current_instalments": (
        "stoneid long, documento string, ultimostatus string, bandeira string, produto string, "
        "datavenda timestamp_ntz, datavencimento date, gross decimal(18,2), net decimal(18,2)",
        [
            (71, "A", "Pago", "Visa", "debit", MONDAY, date(2025, 1, 8), 15, 12),
            (79, "A", "Pendente", "Visa", "credit", MONDAY, date(2025, 2, 5), 50, 48),
        ],
    ),
    "raw_bank2": ("timestampextraction timestamp_ntz", [(datetime(2025, 2, 1),)]),
    "account_transactions": (
        "dt_transacao date, fl_debito boolean, label string, vl_transacao double",
        [
            (date(2025, 1, 9), False, "Repasse de Cartões", 11.0),
            (date(2025, 1, 9), False, "Other", 99.0),
        ],
    ),
    "card_ledger": (
        "cd_transacao string, ds_portador string, nr_cartao int, dt_fatura date, vl_transacao double, "
        "fl_parcelado boolean, nr_parcela int, nr_totalparcelas int",
        [
            ("a", "ANA", 1, date(2024, 12, 10), 9.0, True, 1, 4),
            ("a", "ANA", 1, date(2025, 1, 10), 9.0, True, 2, 4),
        ],
    ),
    "fact_account": (
        "cd_banco int, dt_transacao date, fl_debito boolean, cd_detalhetransacao long, vl_transacao decimal(14,2)",
        [(1, date(2025, 1, 7), True, 1, 8), (1, date(2025, 1, 9), False, 1, 3)],
    ),
    "fact_card": (
        "dt_transacao date, dt_fatura date, fl_debito boolean, cd_detalhetransacao long, vl_transacao double",
        [(date(2025, 1, 2), date(2025, 1, 10), True, 1, 4.0)],
    ),
    "silver_cycles": (
        "status string, data timestamp_ntz",
        [("SUCESSO", MONDAY)] * 3 + [("FALHA", MONDAY)],
    ),
    "silver_sales": (
        "status string, idlavanderia long, data timestamp_ntz, cpfcliente string",
        [
            ("SUCESSO", 1, MONDAY, "01"),
            ("SUCESSO", 1, MONDAY, "1"),
            ("FALHA", 1, MONDAY, "2"),
        ],
    ),
    "fact_cycles": (
        "cd_lavanderia long, cd_maquina long, fl_status boolean, dh_ciclo timestamp_ntz",
        [(1, 1, True, MONDAY)] * 3 + [(1, 1, False, MONDAY)],
    ),
    "dim_machines": ("cd_lavanderia long, cd_maquina long", [(1, 1), (1, 2)]),
    "dim_stores": ("cd_lavanderia long, ds_lavanderia string", [(1, "Centro")]),
}


def sale(sale_id, time, **fields):
    return {
        "idVenda": sale_id,
        "idLavanderia": 1,
        "data": f"2025-{time}:00",
        "status": "SUCESSO",
        "valor": 10,
    } | fields


def make_catalog_row(key, label, **fields):
    fields |= {"cd_descricao": key, "descricao": label}
    return tuple(
        fields.get(column.split()[0])
        for column in INPUT_SCHEMAS["category_catalog"].split(",")
    )


def query(spark, data_dir, query_name, *sales, **tables):
    return QUERIES[query_name](
        spark,
        write_data_folder(
            data_dir, raw_pos=landed(*sales, basename="vendas"), **tables
        ),
    )


def test_sale_hours_behind_watermark_needs_one_day_lookback(spark, tmp_path):
    times = ["03-10T20:00", "03-10T08:00", "03-11T20:00", "03-09T20:00", "03-09T19:59"]
    report_df = query(
        spark,
        tmp_path,
        "late_arrivals",
        *(sale(sale_id, time) for sale_id, time in enumerate(times)),
    )
    assert_rows(
        report_df,
        [
            ("pos", 0, 1, 0.25),
            ("pos", 1, 1, 0.5),
            ("pos", 2, 1, 0.75),
            ("pos", 3, 1, 1.0),
        ],
    )


def test_corrections_compare_first_and_latest_versions(spark, tmp_path):
    versions = [
        sale(1, "03-10T20:00"),
        sale(1, "03-10T20:00", cupom="X"),
        sale(1, "03-10T20:00", valor=8),
    ]
    assert_rows(
        query(spark, tmp_path, "sale_corrections", *versions, sale(2, "03-10T21:00")),
        [("valor", 1, 2.0, 2)],
    )


def test_word_with_dominant_label_becomes_rule_candidate(spark):
    labelled = [("gas", "Fuel")] * 4 + [
        ("gas shop", "Other"),
        ("gas", None),
        ("shop", "Soap"),
        ("shop", "Soap"),
    ]
    rows = [(*row, None) for row in labelled] + [("gas", "Other", "a rule")]
    transactions_df = create_literal_df(
        spark, rows, "texto_busca string, override string, rule string"
    )
    assert_rows(candidates(transactions_df), [(r"\bgas\b", "Fuel", 4, 0.8, 1)])


def test_machine_inactive_after_first_week_is_flagged_as_likely_broken(spark):
    days = [datetime(2025, 1, 1, 12) + timedelta(days=n) for n in range(337)]
    rows = [(1, 1, day, True) for day in days[:7]] + [(1, 2, day, True) for day in days]
    cycles_df = create_literal_df(
        spark,
        rows,
        "cd_lavanderia long, cd_maquina long, dh_ciclo timestamp_ntz, fl_status boolean",
    )
    expected = [
        (1, 1, date(2025, 1, 7), None, 330, 330 / 2, True),
        (1, 2, days[-1].date(), None, 0, 0.0, False),
    ]
    assert_rows(machine_outages(cycles_df), expected)


def test_months_with_only_amortized_costs_are_flagged(spark, tmp_path):
    report_df = query(
        spark,
        tmp_path,
        "operating_result",
        sale(1, "01-10T20:00", valor=500),
        sale(2, "02-10T20:00", valor=70),
        raw_bank1=landed(
            {"data": "05/01/2025", "descricao": "secadora", "debito": "1200,05"}
        ),
        category_rules=[(1, "secadora", "Equipment")],
        category_catalog=[
            make_catalog_row(1, "Equipment", fl_operacional=True, fl_diluivel=True)
        ],
    )
    amortization_only_rows = [
        (date(2025, month, 1), Decimal(-100), True) for month in range(3, 13)
    ]
    expected = [
        (date(2025, 1, 1), Decimal("399.95"), False),
        (date(2025, 2, 1), Decimal(-30), False),
        *amortization_only_rows,
    ]
    assert_rows(report_df.select("month", "result", "spread_only"), expected)
