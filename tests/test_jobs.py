"""End-to-end tests for the batch jobs, mostly through the CLI. All records are synthetic."""

import json
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from spinledger.cli import main
from spinledger.errors import FeedError, LoadError
from spinledger.models.tables import Tables
from spinledger.plans import ingest, refresh
from spinledger.plans.custom import Step, run_steps
from spinledger.plans.increments import SalesWithPayouts
from spinledger.plans.publish import configured_database
from spinledger.runtime.frames import create_literal_df, schema_of
from spinledger.schemas import TABLES, get_layer_tables
from spinledger.sources.feeds import FeedInputs
from spinledger.sources.pos_service import PosService
from spinledger.storage.warehouse import Warehouse
from spinledger.streaming.revenue import HourlyRevenue
from tests.support.documents import make_pdf_page, make_pdf, make_workbook
from tests.support.rows import (
    assert_rows,
    landed,
    table,
    values,
    write_data_folder,
    write_files,
)
from tests.support.samples import BILL_LINES, EXPORT_CSV, STATEMENT_CSV, echoing_service

SALE = {
    "idVenda": 1,
    "idLavanderia": 1,
    "data": "2025-03-05T12:00:00Z",
    "status": "SUCESSO",
    "valor": 17.9,
    "requisicao": "77",
    "pedido": {"itens": [{"maquina": "L1", "tipoServico": "LAVAGEM"}]},
}
MACHINE = {"id": 5, "idLavanderia": 1, "nome": "L1", "tipo": "LAVAGEM"}

FILES = {
    "landing/bank1/extrato.csv": EXPORT_CSV,
    "landing/bank1/extrato.xlsx": make_workbook(
        [["Data", "Crédito"], ["09/03/2025", "1,00"]]
    ),
    "landing/bank1_cartao/fatura.pdf": make_pdf(make_pdf_page(*BILL_LINES)),
    "landing/bank1_cartao/carta.pdf": make_pdf(make_pdf_page("Prezado cliente")),
    "landing/bank2/bank2_recebimentos.csv": "Stone ID;Último Status\n77;Pendente\n",
    "landing/bank3/extrato.csv": STATEMENT_CSV,
    "rules/category_rules.csv": 'nr_prioridade,ds_regex,ds_categoria\n1,"\\bpi{1,2}x\\b",Pix\n2,(,Pix\n',
    "rules/category_overrides.csv": "cd_transacao,texto_busca\n3bdc1a599ea4e6d8db84b5b7e13761fd,Pix\ngone,Pix\n",
    "rules/category_catalog.csv": ",".join(
        column for column in TABLES["category_catalog"].columns.split()[::2]
    )
    + "\n7,Pix,,,,,true,,,,\n",
}
FILE_FEEDS = [name for name in ingest.FEEDS if name != "pos"]


def command(*args):
    return main([str(arg) for arg in args])


def land(warehouse, name, record, basename=None):
    schema = "place int, basename string, payload string"
    df = create_literal_df(warehouse.spark, [(0, basename, json.dumps(record))], schema)
    warehouse.raw(name).land(df, ["place"])


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory containing landing files, rules, and a warehouse after its first run."""
    root = tmp_path_factory.mktemp("site")
    write_files(root, FILES)
    write_data_folder(
        root,
        raw_pos=landed(SALE, basename="vendas")
        + landed(MACHINE, basename="maquinas", first_id=2),
    )
    assert command("import", root / "warehouse", root) == 0
    source_args = [root / "landing", "--rules", root / "rules"]
    assert command("run", root / "warehouse", *source_args, "--feeds", *FILE_FEEDS) == 0
    return root


@pytest.fixture
def warehouse(spark, site, tmp_path):
    return Warehouse(spark, shutil.copytree(site / "warehouse", tmp_path / "warehouse"))


def test_source_files_populate_gold_layer(warehouse):
    assert_rows(
        warehouse.stored("fact_account").drop("cd_transacao"),
        [
            (1, date(2025, 3, 5), True, 7, Decimal("8.00")),
            (1, date(2025, 3, 6), False, 7, Decimal("35.80")),
            (2, date(2025, 3, 7), True, None, Decimal("99.90")),
            (2, date(2025, 3, 8), None, 7, None),
            (1, date(2025, 3, 9), False, None, Decimal("1.00")),
        ],
    )
    assert sorted(values(warehouse.stored("fact_card"), "vl_transacao")) == [
        -20,
        10,
        1234.56,
    ]
    assert values(warehouse.stored("fact_sales"), "ds_statuspagamento") == ["Pendente"]
    assert values(warehouse.stored("fact_cycles"), "cd_maquina") == [5]
    assert values(
        warehouse.result("audit", "bills_without_records").read(), "file_name"
    ) == ["carta.pdf"]
    assert values(warehouse.result("audit", "unusable_rules").read(), "ds_regex") == [
        "("
    ]


def test_stored_tables_match_schemas_and_share_load_timestamp(warehouse):
    for name in get_layer_tables("silver") + get_layer_tables("gold"):
        assert (
            warehouse.table(name).stored_schema().simpleString()
            == schema_of(TABLES[name].columns).simpleString()
        )
    timestamps = {
        ts
        for name in get_layer_tables("silver")
        for ts in values(warehouse.stored(name), "datepartition")
    }
    assert list(timestamps) == values(warehouse.stored("fact_sales"), "dt_partition")


def test_rerun_is_idempotent_and_continues_after_feed_failure(site, warehouse, capsys):
    counts_before = {name: warehouse.stored(name).count() for name in TABLES}
    assert (
        command(
            "run", warehouse.root, site / "landing", "--feeds", "pos", *FILE_FEEDS[:-1]
        )
        == 1
    )
    statuses = dict(line.split()[:2] for line in capsys.readouterr().out.splitlines())
    assert statuses.pop("incremental") == "run"
    assert [statuses.pop(feed) for feed in ingest.FEEDS] == [
        "failed",
        "success",
        "success",
        "success",
        "not_selected",
    ]
    assert set(statuses.values()) == {"published"}
    assert {name: warehouse.stored(name).count() for name in TABLES} == counts_before


def test_card_bills_are_skipped_without_files_and_fail_without_records(spark, tmp_path):
    context = ingest.IngestContext(
        Warehouse(spark, tmp_path), FeedInputs(spark, tmp_path)
    )
    write_files(tmp_path / "bank1_cartao", {"notes.txt": "x"})
    assert ingest.land_card_bills(context).status == "skipped"
    write_files(
        tmp_path / "bank1_cartao",
        {"carta.pdf": FILES["landing/bank1_cartao/carta.pdf"]},
    )
    with pytest.raises(FeedError, match="none of the 1 card bills"):
        ingest.land_card_bills(context)


def test_bank1_fails_if_its_only_workbook_is_corrupt(spark, tmp_path):
    write_files(tmp_path / "bank1", {"extrato.xlsx": "PK cut short"})
    with pytest.raises(FeedError, match="could not decode extrato.xlsx"):
        ingest.land_bank1_statements(
            ingest.IngestContext(
                Warehouse(spark, tmp_path), FeedInputs(spark, tmp_path)
            )
        )


def test_rejected_statement_fails_feed_in_strict_mode(spark, tmp_path):
    write_files(tmp_path / "bank3", {"good.csv": STATEMENT_CSV, "other.csv": "x"})
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(FeedError, match="other.csv"):
        ingest.land_bank3_statements(
            ingest.IngestContext(warehouse, FeedInputs(spark, tmp_path), strict=True)
        )
    assert warehouse.stored("raw_bank3").isEmpty()


def test_pos_feed_fails_if_all_api_runs_fail(spark, tmp_path):
    write_data_folder(
        tmp_path,
        api_pages=[(1, "vendas", 0, 0, 200, "[{}]"), (1, "vendas", 0, 1, 429, "")],
    )
    result = ingest.land_pos(
        ingest.IngestContext(Warehouse(spark, tmp_path), FeedInputs(spark, tmp_path))
    )
    assert (result.status, result.appended) == ("failed", 0)


def test_incremental_run_queries_api_from_watermark(
    spark, site, warehouse, monkeypatch
):
    monkeypatch.setitem(spark.sparkContext.environment, "POS_API_KEY", "made-up-key")
    land(
        warehouse,
        "raw_pos",
        SALE | {"documentoEmpresa": {"identificador": "A"}},
        "vendas",
    )
    service = PosService(
        "https://pos.example.test", connections=2, transport=echoing_service
    )
    context = ingest.IngestContext(
        warehouse, FeedInputs(spark, site), service, started_at=datetime(2025, 3, 6)
    )
    sales_df = ingest.land_pos(context).landed.rows.where("basename = 'vendas'")
    assert {
        json.loads(payload)["dataInicio"] for payload in values(sales_df, "payload")
    } == {"2025-03-05T11:59:55Z"}


def test_gold_constraint_violation_preserves_table_and_skips_remaining_loads(warehouse):
    land(warehouse, "raw_pos", MACHINE | {"nome": "renamed"}, "maquinas")
    land(warehouse, "raw_pos", SALE | {"idVenda": 2}, "vendas")
    loads = refresh.refresh(warehouse, strict=True)
    assert [load.status for load in loads] == ["published"] * (9 + 5) + ["failed"] + [
        "not_run"
    ] * 6
    with pytest.raises(LoadError, match="dim_machines.*'duplicate', '5', 2"):
        refresh.raise_on_failure(loads)
    assert values(warehouse.stored("dim_machines"), "ds_maquina") == ["L1"]
    assert values(warehouse.stored("fact_sales"), "cd_venda") == [1]
    assert not [
        name
        for table in TABLES
        for name in warehouse.table(table).folder.names()
        if "staging" in name
    ]


def test_unparseable_value_fails_silver_load_in_strict_mode(warehouse, capsys):
    land(
        warehouse,
        "raw_bank1",
        {"data": "10/03/2025", "dbito": "1,00", "saldo": "1.234,56"},
    )
    assert command("refresh", warehouse.root, "--strict") == 1
    first_line, *remaining_lines = capsys.readouterr().out.splitlines()
    assert (
        first_line.split()[:2] == ["silver_bank1", "failed"]
        and "1.234,56" in first_line
    )
    assert {line.split()[1] for line in remaining_lines} == {"not_run"}
    assert warehouse.stored("silver_bank1").count() == 3


@pytest.mark.parametrize("overrides", [[("a", "x"), ("a", "y")], [(None, "x")]])
def test_rejects_overrides_with_duplicate_or_null_keys(spark, warehouse, overrides):
    rules = Tables(warehouse.stored).layer("rules")
    rules["category_overrides"] = table(spark, "category_overrides", overrides)
    assert (
        refresh.find_failed_load(refresh.refresh(warehouse, rules, only=())).table
        == "category_overrides"
    )
    assert values(warehouse.stored("category_overrides"), "texto_busca") == [
        "Pix",
        "Pix",
    ]


def test_custom_steps_run_in_order_and_overwrite_their_tables(warehouse):
    def make_steps(minimum):
        return [
            Step(
                "large",
                "sql_with_params",
                "SELECT * FROM {fact_card} WHERE vl_transacao >= :low",
                {"low": minimum},
            ),
            Step("counted", "function", lambda large: large.groupBy().count()),
        ]

    assert [
        values(run_steps(warehouse, make_steps(minimum))["counted"], "count")
        for minimum in (0, 100)
    ] == [[2], [1]]
    assert warehouse.custom("large").read().count() == 1


@pytest.mark.parametrize(
    "step",
    [
        Step("a", "shell", ""),
        Step("../a", "sql", "SELECT 1"),
        Step("f_vendas", "sql", ""),
    ],
)
def test_rejects_invalid_steps_before_running_any(spark, tmp_path, step):
    with pytest.raises(ValueError):
        run_steps(
            Warehouse(spark, tmp_path), [Step("first", "sql", "SELECT 1 AS one"), step]
        )
    assert not list(tmp_path.iterdir())


def test_publishes_gold_tables_to_database(spark, warehouse):
    with configured_database(spark) as database:
        assert command("publish", warehouse.root, database.url) == 0
        for name in get_layer_tables("gold"):
            assert_rows(
                database.read(spark, TABLES[name].stored_as),
                warehouse.stored(name).collect(),
            )


def test_new_reports_update_incremental_tables(spark, warehouse, tmp_path):
    assert command("merge", warehouse.root) == 0
    write_files(
        tmp_path / "bank2",
        {"bank2_recebimentos.csv": "Stone ID|Último Status\n77|Pago\n"},
    )
    assert command("watch", warehouse.root, tmp_path) == 0
    sales = SalesWithPayouts(spark, warehouse.live_folder("sales_with_payouts"))
    merged_at = sales.catch_up(warehouse.table("raw_pos"), warehouse.table("raw_bank2"))
    assert_rows(
        sales.read(merged_at).select("idvenda", "ultimostatus", "change"),
        [(1, "Pago", "updated")],
    )


def test_stream_processes_new_raw_loads(spark, warehouse):
    assert command("follow", warehouse.root, "hourly_revenue") == 0
    land(warehouse, "raw_pos", SALE | {"valor": 20}, "vendas")
    assert command("follow", warehouse.root, "hourly_revenue") == 0
    assert values(
        HourlyRevenue(spark, warehouse.live_folder("hourly_revenue")).read(), "revenue"
    ) == [20]


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["audit"], "gone"),
        (["plan", "--now", "2025-03-10"], "\t2025-03-09\t2025-03-12\t"),
        (["query", "monthly_cash_flow"], "35.80"),
        (["migrate"], "added nothing"),
    ],
)
def test_reporting_commands_print_expected_output(site, capsys, arguments, shown):
    assert command(arguments[0], site / "warehouse", *arguments[1:]) == 0
    assert shown in capsys.readouterr().out
