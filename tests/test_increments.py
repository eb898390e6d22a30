"""Tests that streams and incremental merges match a full rebuild, regardless of arrival order or crashes."""

import json
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from spinledger.plans.increments import SalesWithPayouts
from spinledger.schemas import INPUT_SCHEMAS
from spinledger.sources.inputs import read_input
from spinledger.sources.watched import watch_folder
from spinledger.storage.table import Table
from spinledger.storage.warehouse import Warehouse
from spinledger.streaming.arrivals import ingest_new_files
from spinledger.streaming.ledger import CategorizedLedger
from spinledger.streaming.payouts import SalePayouts
from spinledger.streaming.revenue import HourlyRevenue
from spinledger.streaming.settlements import SettlementState
from tests.support.definitions import run_reference_query
from tests.support.rows import (
    assert_rows,
    read_dicts,
    values,
    write_files,
    write_parquet,
)


@contextmanager
def crash_after_publishing(table_name):
    """Inject a crash right after a load of the named table is published, and assert that the block raises."""
    original_publish = Table.publish

    def publish_and_crash(table, *args):
        path = original_publish(table, *args)
        if table.folder.path.endswith(f"/{table_name}"):
            raise InterruptedError("simulated crash")
        return path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_and_crash)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="simulated crash"
        ):
            yield


def stream_raw_half(spark, odd_dir, base_dir, name, half):
    """Write half of a raw table's unordered rows to a directory and return a streaming DataFrame over it."""
    (base_dir / name).mkdir(parents=True, exist_ok=True)
    write_parquet(
        base_dir / name / f"{half}.parquet",
        name,
        [row.values() for row in read_dicts(odd_dir, name)[half::2]],
    )
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(str(base_dir / name))


@pytest.mark.parametrize(
    ("job", "followed", "fixed", "crashes"),
    [
        (SettlementState, ["raw_bank2"], [], ["settlements"]),
        (HourlyRevenue, ["raw_pos"], [], ["totals", "sales"]),
        (SalePayouts, ["raw_pos", "raw_bank2"], [], ["pairs", "seen"]),
        (
            CategorizedLedger,
            ["raw_bank1", "raw_bank3"],
            ["category_rules", "category_overrides"],
            ["ledger"],
        ),
    ],
)
def test_batching_and_crashes_do_not_change_result(
    spark, odd_dir, tmp_path, job, followed, fixed, crashes
):
    def run_job(output_dir, streams):
        target = job(spark, str(tmp_path / output_dir))
        target.start(
            *streams, *(read_input(spark, odd_dir, name) for name in fixed)
        ).awaitTermination()
        return target.read()

    partial_count = run_job(
        "interrupted",
        [stream_raw_half(spark, odd_dir, tmp_path, name, 0) for name in followed],
    ).count()
    streams = [stream_raw_half(spark, odd_dir, tmp_path, name, 1) for name in followed]
    for table_name in crashes:
        with crash_after_publishing(table_name):
            run_job("interrupted", streams)
    single_run_rows = run_job("at_once", streams).collect()
    assert 0 < partial_count < len(single_run_rows)
    assert_rows(run_job("interrupted", streams), single_run_rows)


def test_new_reports_are_ingested_exactly_once(spark, tmp_path):
    raw = Warehouse(spark, tmp_path).raw("raw_bank2")

    def write_and_ingest(files):
        write_files(tmp_path / "in", files)
        ingest_new_files(
            watch_folder(spark, tmp_path, "in"), raw, str(tmp_path)
        ).awaitTermination()

    ignored_files = [
        "bank2_recebimentos.csv.part",
        "BANK2_recebimentos.csv",
        "old/bank2_recebimentos.csv",
    ]
    write_and_ingest(
        {"bank2_recebimentos (1).CSV": "A;B\n1;2\n1;2\n"}
        | dict.fromkeys(ignored_files, "a\n9")
    )
    with crash_after_publishing("bank2"):
        write_and_ingest({"bank2_recebimentos_2.csv": "b,a\r\n2,1\r\n4,3\r\n"})
    write_and_ingest({})
    payloads = values(raw.read().orderBy("id"), "payload")
    assert list(map(json.loads, payloads)) == [
        {"a": "1", "b": "2"},
        {"a": "3", "b": "4"},
    ]


def test_running_stream_processes_first_load_of_empty_table(spark, odd_dir, tmp_path):
    raw = Warehouse(spark, tmp_path).raw("raw_pos")
    raw.table.create()
    revenue = HourlyRevenue(spark, str(tmp_path / "revenue"))
    query = revenue.start(raw.table.read_stream(), every="1 second")
    try:
        raw.import_rows(read_input(spark, odd_dir, "raw_pos"))
        query.processAllAvailable()
    finally:
        query.stop()
    _, [(sales_count,)] = run_reference_query(
        odd_dir, "SELECT count(data) FROM current_sales WHERE idlavanderia IS NOT NULL"
    )
    assert sum(values(revenue.read(), "attempts")) == sales_count


def test_merges_match_full_rebuild_and_report_change_types(spark, odd_dir, tmp_path):
    target = SalesWithPayouts(spark, str(tmp_path))

    def merge(predicate):
        raw_dfs = [
            read_input(spark, odd_dir, name).where(predicate)
            for name in ("raw_pos", "raw_bank2")
        ]
        return target.read(changes_of=target.merge(*raw_dfs))

    _, rebuilt_rows = run_reference_query(
        odd_dir,
        """SELECT idvenda, idlavanderia, data, status, valor, stoneid, ultimostatus, datavencimento
        FROM current_sales LEFT JOIN silver_settlements USING (stoneid)""",
    )
    previous_rows = {row.idvenda: row[:-1] for row in merge("id % 3 > 0").collect()}
    changes = [
        {None: "inserted", row: "unchanged"}.get(previous_rows.get(row[0]), "updated")
        for row in rebuilt_rows
    ]
    assert len(set(changes)) == 3
    with crash_after_publishing("settlements"):
        merge("id % 3 < 2")
    assert_rows(
        merge("id % 3 < 2"),
        [(*row, change) for row, change in zip(rebuilt_rows, changes, strict=True)],
    )
    assert_rows(merge("true"), [(*row, "unchanged") for row in rebuilt_rows])
