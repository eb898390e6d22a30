"""Example-based tests for the business rules. All people, cards and amounts are synthetic."""

from datetime import date, datetime
from functools import partial

from spinledger.models import categories, silver
from spinledger.models.categories import REVIEW_LABEL
from spinledger.models.tables import Tables
from spinledger.operators.running import ROWS_PER_BLOCK
from spinledger.reports.stores import machine_outages
from spinledger.runtime.frames import create_literal_df
from spinledger.schemas import INPUT_SCHEMAS
from tests.support.rows import assert_rows, landed, table, values


def tables(spark, models=None, **inputs):
    return Tables(
        lambda name: (
            table(spark, name, inputs.get(name, [])) if name in INPUT_SCHEMAS else None
        ),
        models=models,
    )


def make_sales_tables(spark, *sales, **other_inputs):
    return tables(spark, raw_pos=landed(*sales, basename="vendas"), **other_inputs)


def test_fingerprints_match_known_values(spark):
    fee = {
        "data": "05/03/2025",
        "documento": "123",
        "histrico": "DOC/TEDInternet",
        "dbito": "8,00",
    }
    bill = {
        "data_lancamento": "07/03/2025",
        "titulo": "Boleto",
        "descricao": "NET Serviços",
        "saida": 99.9,
    }
    credit = {
        "data_lancamento": "2025-03-08 00:00:00",
        "titulo": "Pix recebido",
        "descricao": "Maria",
        "entrada": 50,
    }
    purchase = {
        "portador": "ANA LIMA",
        "cartao": "0123",
        "data_transacao": "05/03/2025",
    }
    ledger_df = tables(
        spark,
        raw_bank1=landed(fee | {"saldo": "1492,50", "descrio": "Tarifa"}),
        raw_bank3=landed(bill | {"saldo_do_dia": 1234.56}, credit),
        raw_bank1_cartao=landed(
            *(purchase | {"descricao": f"Sabão & Cia - {n}/10"} for n in (2, 3))
        ),
    )["ledger"]
    assert sorted(values(ledger_df, "cd_transacao")) == [
        "3bdc1a599ea4e6d8db84b5b7e13761fd",
        "ba63b647f4bbecab3d666c0208414fc1",
        "c9e68a6a1c8be1012f76eb16377cab08",
        "d7f8438d13b5711b6d0225a57218530a",
        "d7f8438d13b5711b6d0225a57218530a",
    ]


def test_precedence_of_special_cases_overrides_and_rules(spark):
    refund_label = "Estorno ciclos PIX"
    cases = [
        ("Estorno PIX", "79,99", None, refund_label),
        ("Estorno PIX", "80,00", None, REVIEW_LABEL),
        ("PIX enviado", "500,00", None, "Transfer"),
        ("PIX enviado", "600,00", "Rent", "Rent"),
        ("Outro", "80,00", refund_label, REVIEW_LABEL),
        ("Déb Cartão", "0,01", "Rent", "Ciclo Interno Lavanderia"),
        ("DOC/TEDInternet", "8,00", None, "Tarifa DOC/TED Sisprime"),
        ("DOC/TEDInternet", "8,00", "Rent", "Rent"),
        ("Outro", "5,00", None, REVIEW_LABEL),
    ]
    rows = landed(
        *(
            {"data": f"{n}/3/2025", "histrico": case[0], "dbito": case[1]}
            for n, case in enumerate(cases, 1)
        )
    )
    keys = values(
        tables(spark, raw_bank1=rows)["account_ledger"].orderBy("dt_transacao"),
        "cd_transacao",
    )
    labelled_df = tables(
        spark,
        raw_bank1=rows,
        category_rules=[(1, "estorno.*pix", refund_label), (2, "pix", "Transfer")],
        category_overrides=[
            (key, case[2]) for key, case in zip(keys, cases, strict=True)
        ],
    )["account_transactions"]
    assert values(labelled_df.orderBy("dt_transacao"), "label") == [
        case[3] for case in cases
    ]


def test_supports_custom_label_policy(spark):
    policy = categories.LabelPolicy(
        (categories.SpecialCase("Refund", "vl_transacao < 0"),), review_label="Unknown"
    )
    purchases = landed(
        *(
            {"descricao": "Loja", "valores_extraidos": [amount]}
            for amount in ("-1,00", "1,00")
        )
    )
    models = {"card_transactions": partial(categories.card_transactions, policy=policy)}
    labelled_df = tables(spark, models, raw_bank1_cartao=purchases)["card_transactions"]
    assert values(labelled_df, "label") == ["Refund", "Unknown"]


def test_card_bank_key_is_null_without_bank1_statement(spark):
    model_tables = tables(
        spark,
        raw_bank1=landed({"data": "05/03/2025", "saldo": "1,00"}),
        raw_bank3=landed({"data_lancamento": "NaT", "entrada": 1}),
        raw_bank1_cartao=landed({"descricao": "Loja"}),
    )
    assert_rows(model_tables["dim_banks"], [(1, "bank3")])
    assert values(model_tables["fact_card"], "cd_banco") == [None]


def test_sales_keep_all_versions_and_cycles_keep_first_version(spark):
    sale = {"idVenda": 1, "pedido": {"itens": [{"maquina": "L1"}] * 2}}
    model_tables = make_sales_tables(
        spark, sale | {"status": "FALHA"}, sale | {"status": "SUCESSO"}
    )
    assert values(model_tables["silver_sales"], "status") == ["FALHA", "SUCESSO"]
    assert values(model_tables["silver_cycles"], "status") == ["FALHA", "FALHA"]
    assert values(model_tables["current_sales"], "status") == ["SUCESSO"]


def test_sale_joins_to_latest_settlement_status(spark):
    versions = [
        {"stone_id": "12345678901234", "ultimo_status": status}
        for status in ("Pendente", "Pago")
    ]
    request_ids = [" 12345678901234.0", 12345678901234.0, "012345678901234", ""]
    sales = [
        {"idVenda": sale_id, "requisicao": request_id}
        for sale_id, request_id in enumerate(request_ids)
    ]
    fact_df = make_sales_tables(
        spark, *sales, raw_bank2=landed(*versions, {"ultimo_status": "Pago"})
    )["fact_sales"]
    assert_rows(
        fact_df.select("cd_venda", "ds_statuspagamento"),
        [(0, "Pago"), (1, "Pago"), (2, None), (3, None)],
    )


def test_coupon_case_variants_duplicate_sales_rows(spark):
    model_tables = make_sales_tables(
        spark,
        {"idVenda": 1, "cupom": "PROMO", "tipoPagamento": "PIX"},
        {"idVenda": 2, "cupom": "promo"},
    )
    keys_df = model_tables["fact_sales"].select(
        "cd_venda", "cd_cupom", "cd_modalidadepagamento"
    )
    assert_rows(keys_df, [(1, 1, 1), (1, 2, 1), (2, 1, None), (2, 2, None)])


def test_customer_deduplication_prefers_snapshot_without_purchase_by_default(spark):
    snapshots = [
        {"id": 1, "nome": "new"},
        {"id": 1, "nome": "regular", "ultimaCompra": "2025-03-05"},
    ]
    raw_df = table(spark, "raw_pos", landed(*snapshots, basename="clientes"))
    assert values(silver.customers(raw_df), "nome") == ["new"]
    assert values(silver.customers(raw_df, no_purchase_wins=False), "nome") == [
        "regular"
    ]


def test_status_periods_span_block_boundaries_within_a_load(spark):
    statuses = ["A", "A", "A", None, None, "A", "B", "B"]
    records = [
        {"ultimo_status": status, "data_de_vencimento": f"{day}/1/2025"}
        for day, status in enumerate(statuses, 1)
    ]
    versions = landed(*(version | {"stone_id": "1"} for version in records))
    load_rows = [
        ((raw_id - 1) * ROWS_PER_BLOCK // 2, versions[0][1], payload)
        for raw_id, _, payload in versions
    ]
    history_df = tables(spark, raw_bank2=load_rows)["settlement_status_history"]
    periods = [(1, "A", 3, 3), (2, None, 2, 5), (3, "A", 1, 6), (4, "B", 2, 8)]
    assert_rows(
        history_df.select(
            "period_no", "ultimostatus", "versions", "datavencimento", "is_current"
        ),
        [
            (*period, date(2025, 1, last_due_day), last_due_day == 8)
            for *period, last_due_day in periods
        ],
    )


def test_flags_idle_machine_in_busy_store_as_outage(spark):
    days = {1: range(1, 31), 2: [*range(1, 11), *range(21, 31)]}
    cycles = [
        (7, machine, True, datetime(2025, 1, day))
        for machine in days
        for day in days[machine]
    ] * 2
    fact_df = create_literal_df(
        spark,
        cycles,
        "cd_lavanderia int, cd_maquina int, fl_status boolean, dh_ciclo timestamp_ntz",
    )
    # Outside its outage, machine 2 accounts for half of the store's cycles.
    expected_outage = (7, 2, date(2025, 1, 10), date(2025, 1, 21), 20, 10, True)
    assert_rows(
        machine_outages(fact_df),
        [(7, 1, date(2025, 1, 30), None, 0, 0, False), expected_outage],
    )
