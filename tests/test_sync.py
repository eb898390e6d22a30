"""Tests for incremental sales extraction against a mock POS service. All records are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from spinledger.cli import QUERIES, main
from spinledger.plans.sync import sync_sales
from spinledger.runtime.folders import Folder
from spinledger.runtime.scratch import write_with_metrics
from spinledger.runtime.session import run_in_background
from spinledger.sources import pos_stand_in
from spinledger.sources.pos_pages import read_pages, build_run_report
from spinledger.sources.pos_service import PosService
from spinledger.sources.pos_source import fetch_pages, register_service
from spinledger.storage.table import Table
from spinledger.storage.warehouse import Warehouse
from tests.support import by_hand
from tests.support.definitions import database, run_reference_query
from tests.support.rows import (
    assert_rows,
    landed,
    read_dicts,
    table,
    values,
    write_data_folder,
)

NOW = datetime(2025, 8, 1)


def sale(sale_id, company_id, timestamp, **extra_fields):
    return {
        "idVenda": sale_id,
        "documentoEmpresa": {"identificador": company_id},
        "data": timestamp,
        **extra_fields,
    }


# Company A's windows start around noon on 1 January, 31 March and 28 June; each runs to the end of its last day.
EXISTING_SALES = [
    sale(1, "A", "2025-01-01T12:00:05Z"),
    sale(2, "B/ &", "2025-07-01T00:00:00Z"),
]
SOURCE_SALES = [
    *EXISTING_SALES,
    sale(3, "A", "2025-01-01T12:00:00Z"),
    sale(4, "A", "2025-03-31T23:59:59.999999Z", status="FALHA"),
    sale(4, "A", "2025-03-31T23:59:59.999999Z", status="FALHA", cupom=None),
    sale(5, "B/ &", "2025-07-02T00:00:00-03:00"),
    sale(6, "A", "2025-01-01T11:59:59Z"),
    sale(7, "A", "soon"),
    sale(8, None, "2025-07-02"),
    sale(9, "a", "2025-07-02"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    raw_rows = landed(*EXISTING_SALES, basename="vendas")
    pages = [(1, "vendas", 0, 0, 200, json.dumps(SOURCE_SALES))]
    return write_data_folder(
        tmp_path_factory.mktemp("sales"), raw_pos=raw_rows, api_pages=pages
    )


@pytest.fixture(scope="module")
def service(spark, folder):
    return pos_stand_in.create_mock_service(QUERIES["scan_api_pages"](spark, folder))


def select_sync_results(result):
    return result.windows.select("cnpj", "window_no", "fetched", "appended", "new_mark")


def get_stored_sale_ids(warehouse):
    return [
        json.loads(payload)["idVenda"]
        for payload in values(warehouse.stored("raw_pos").orderBy("id"), "payload")
    ]


def test_sync_deduplicates_across_windows_and_is_idempotent(spark, folder, service):
    warehouse = Warehouse.working_copy(spark, folder)
    hwm_a = datetime(2025, 3, 31, 23, 59, 59, 999999)
    hwm_b = datetime(2025, 7, 2)
    expected = [
        ("A", 0, 3, 2, hwm_a),
        ("A", 1, 1, 0, hwm_a),
        ("A", 2, 0, 0, hwm_a),
        ("B/ &", 0, 2, 1, hwm_b),
    ]
    assert_rows(select_sync_results(sync_sales(warehouse, service, NOW)), expected)
    rerun = run_in_background(
        spark, lambda: sync_sales(warehouse, service, NOW)
    ).result()
    assert_rows(
        select_sync_results(rerun),
        [("A", 0, 1, 0, hwm_a), ("A", 1, 0, 0, hwm_a), ("B/ &", 0, 1, 0, hwm_b)],
    )
    assert get_stored_sale_ids(warehouse) == [1, 2, 3, 4, 5]


def test_sync_skips_failed_company_and_restarts_without_data_loss(
    spark, folder, service, monkeypatch
):
    def flaky_transport(url, *args):
        return (
            (503, "come back later")
            if "dataInicio=2025-06-28" in url
            else service.transport(url, *args)
        )

    warehouse = Warehouse.working_copy(spark, folder)
    result = sync_sales(warehouse, replace(service, transport=flaky_transport), NOW)
    assert_rows(result.failures.rows, [("A", 2, 0, 503, "come back later")])
    assert set(values(result.windows.where("cnpj = 'A'"), "new_mark")) == {
        datetime(2025, 1, 1, 12, 0, 5)
    }
    assert get_stored_sale_ids(warehouse) == [1, 2, 5]

    def interrupt_before_append(self, staged, kind, original_publish=Table.publish):
        if kind.startswith("add"):
            raise KeyboardInterrupt
        return original_publish(self, staged, kind)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "publish", interrupt_before_append)
        sync_sales(warehouse, service, NOW)
    sync_sales(warehouse, service, NOW)
    assert get_stored_sale_ids(warehouse) == [1, 2, 5, 3, 4]


def test_large_company_pages_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pos_stand_in, "SALES_PER_FILE", 700)
    sales = [sale(n, "A", f"2024-0{3 + n % 5}-{1 + n % 28:02d}") for n in range(12_000)]
    records_df = read_pages(
        table(spark, "api_pages", [(1, "vendas", 0, 0, 200, json.dumps(sales))])
    ).records
    service = pos_stand_in.create_mock_service(
        records_df, companies=["A"], solo_pages=2, lanes=3
    )
    warehouse = Warehouse(spark, tmp_path)
    result = sync_sales(warehouse, service, datetime(2024, 6, 28))
    assert_rows(
        select_sync_results(result), [("A", 0, 7200, 7200, datetime(2024, 6, 28))]
    )
    assert sorted(get_stored_sale_ids(warehouse)) == [
        n for n in range(12_000) if n % 5 in (1, 2, 3)
    ]


def test_data_source_has_one_partition_per_company_and_window(spark, folder, service):
    windows_df = QUERIES["plan_api_windows"](spark, folder, NOW).where(
        "run_mode = 'incremental'"
    )
    requests = write_with_metrics(
        windows_df.selectExpr("*", "xxhash64(cnpj) AS run_id", "'vendas' AS entity")
    )
    register_service(spark, service)
    pages_df = spark.read.format("pos_service").load(
        Folder(spark, requests.path).qualified()
    )
    partitions = (
        pages_df.selectExpr("spark_partition_id()", "run_id", "window_no")
        .distinct()
        .collect()
    )
    assert len(partitions) == len({partition[0] for partition in partitions}) == 4


def test_connection_is_reused_across_requests(spark):
    requested_urls = []

    def counting_transport(url, *_):
        requested_urls.append(url)
        return 404, str(len(requested_urls))

    requests_df = spark.range(40).selectExpr(
        "id AS run_id", "'maquinas' AS entity", "0 AS window_no", "'A' AS cnpj"
    )
    pages_df = fetch_pages(
        requests_df,
        PosService(
            "test:", api_key_variable=None, connections=2, transport=counting_transport
        ),
    )
    assert sorted(values(pages_df, "run_id")) == list(range(40))
    assert values(pages_df, "body").count("1") == 2


def test_mock_service_reads_each_file_once_for_sorted_companies(spark, monkeypatch):
    monkeypatch.setattr(pos_stand_in, "SALES_PER_FILE", 7)
    sales = [sale(n, f"{n // 3:02d}", f"2024-03-0{1 + n % 3}") for n in range(60)]
    records_df = read_pages(
        table(spark, "api_pages", [(1, "vendas", 0, 0, 200, json.dumps(sales))])
    ).records
    service = pos_stand_in.create_mock_service(records_df)
    paths = []
    original_read = pq.read_table
    monkeypatch.setattr(
        pq,
        "read_table",
        lambda path, **kwargs: paths.append(path) or original_read(path, **kwargs),
    )
    for company_id in range(21):
        for day in (1, 2):
            window = {
                "window_start": datetime(2024, 3, day),
                "window_end": datetime(2024, 3, day + 1),
            }
            pages = service.pages(
                {"entity": "vendas", "cnpj": f"{company_id:02d}", **window}
            )
            sale_ids = [
                record["idVenda"] for *_, body in pages for record in json.loads(body)
            ]
            assert sale_ids == [
                n
                for n in range(60)
                if n // 3 == company_id and 1 + n % 3 in (day, day + 1)
            ]
    assert len(paths) == len(set(paths))


def test_sync_command_ingests_sales_and_prints_report(spark, folder, tmp_path, capsys):
    assert (
        main(
            [
                "sync",
                str(tmp_path),
                "--recorded",
                folder,
                "--companies",
                "a",
                "--now",
                "2025-08-01",
            ]
        )
        == 0
    )
    assert (
        get_stored_sale_ids(Warehouse(spark, tmp_path)) == [9]
        and "\t1\t1\t2025-07-02" in capsys.readouterr().out
    )


def test_sync_matches_sequential_reference_implementation(spark, data_dir):
    records = by_hand.extract_service_records(read_dicts(data_dir, "api_pages"))
    payloads = [
        json.dumps(record) for position, _, record in records if position[1] == "vendas"
    ]
    query = "SELECT p, field(p, '$.documentoEmpresa.identificador'), iso_time(field(p, '$.data')) FROM unnest(?) t(p)"
    parsed_sales = database(data_dir).cursor().execute(query, [payloads]).fetchall()
    sales_by_key = {
        by_hand.content(payload): fields for payload, *fields in parsed_sales
    }
    seen = {
        by_hand.content(row["payload"])
        for row in read_dicts(data_dir, "raw_pos")
        if row["basename"] == "vendas"
    }
    windows = run_reference_query(
        data_dir,
        "SELECT * FROM plan_api_windows WHERE run_mode = 'incremental' ORDER BY 1, 3",
    )[1]
    rows = []
    watermark_candidates = {window[0]: [window[-1]] for window in windows}
    for cnpj, _, window_no, start, end, _ in windows:
        fetched = {
            key
            for key, (sale_cnpj, ts) in sales_by_key.items()
            if sale_cnpj == cnpj and ts and start <= ts <= end
        }
        rows.append((cnpj, window_no, start, end, len(fetched), len(fetched - seen)))
        watermark_candidates[cnpj] += [sales_by_key[key][1] for key in fetched]
        seen |= fetched
    expected = [
        (*row, max(filter(None, watermark_candidates[row[0]]), default=None))
        for row in rows
    ]
    assert_rows(QUERIES["sync_planned_sales"](spark, data_dir), expected)


def test_run_report_stops_at_first_failed_page(spark):
    pages = [
        (1, "vendas", 0, 0, 200, "[{},{}]"),
        (1, "vendas", 0, 1, 200, " [] "),
        (1, "vendas", 0, 2, 500, "never asked for"),
        (1, "lavanderias", 0, 0, 200, "[{}]"),
        (1, "lavanderias", 0, 1, 200, "[{}]"),
        (1, "other", 0, 0, 200, "[{}]"),
        (2, "clientes", 0, 0, 500, "later in the run"),
        (2, "maquinas", 0, 0, 200, "[{}]"),
        (2, "maquinas", 0, 1, 200, "[{}] <html>"),
        (2, "vendas", 3, 0, 200, "[{}]"),
        (3, "vendas", 0, 0, 200, None),
        (4, "vendas", 0, 1, 500, "no first page"),
    ]
    expected = [
        (1, "success", 4, 2, 0, 1, 0, None, None, None, None, None),
        (2, "failed", 3, 0, 0, 0, 0, "maquinas", 0, 1, 200, "[{}] <html>"),
        (3, "failed", 1, 0, 0, 0, 0, "vendas", 0, 0, 200, None),
        (4, "success", 0, 0, 0, 0, 0, None, None, None, None, None),
    ]
    assert_rows(
        build_run_report(read_pages(table(spark, "api_pages", pages))), expected
    )
