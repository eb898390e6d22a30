"""Tests that high watermarks are updated incrementally from raw table loads. All sales are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from spinledger.plans.extraction import (
    api_windows,
    get_sales_watermarks,
    plan_windows_from_watermarks,
)
from spinledger.runtime.frames import create_literal_df
from spinledger.runtime.scratch import write_with_metrics
from spinledger.storage.summary import IncrementalAggregate
from spinledger.storage.warehouse import Warehouse
from tests.support.rows import assert_rows, landed, corrupt_files, write_data_folder


def sale(company, day):
    return {
        "documentoEmpresa": {"identificador": company},
        "data": f"2025-01-{day:02d}",
    }


def january_date(day):
    return datetime(2025, 1, day)


def land(raw, *sales, entity="vendas"):
    rows = [(index, entity, json.dumps(record)) for index, record in enumerate(sales)]
    raw.land(
        create_literal_df(
            raw.table.spark, rows, "no int, basename string, payload string"
        ),
        ["no"],
    )


def test_reads_only_loads_added_since_last_run(spark, tmp_path):
    raw = Warehouse(spark, tmp_path).raw("raw_pos")
    assert get_sales_watermarks(raw).collect() == []
    land(raw, sale("A", 5), sale("B", 9), sale("C", 99), sale(None, 20))
    assert_rows(
        get_sales_watermarks(raw),
        [("A", january_date(5)), ("B", january_date(9)), ("C", None)],
    )

    processed_files = list(Path(raw.table.folder.path).rglob("*.parquet"))
    land(raw, sale("A", 7), sale("B", 2), sale("D", 1))
    land(raw, sale("A", 30), entity="lavanderias")
    corrupt_files(processed_files)
    expected = [
        ("A", january_date(7)),
        ("B", january_date(9)),
        ("C", None),
        ("D", january_date(1)),
    ]
    assert_rows(get_sales_watermarks(raw), expected)
    corrupt_files(Path(raw.table.folder.path).rglob("*.parquet"))
    assert_rows(get_sales_watermarks(raw), expected)


def test_watermarks_include_history_and_are_recomputed_after_amendment(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, raw_pos=landed(sale("A", 8), sale("B", 3), basename="vendas")
    )
    raw = Warehouse.working_copy(spark, data_dir).raw("raw_pos")
    land(raw, sale("A", 4))
    options = {"now": datetime(2025, 8, 1), "companies": ["A", "new"]}
    assert_rows(
        plan_windows_from_watermarks(get_sales_watermarks(raw), **options),
        api_windows(raw.records(), **options).collect(),
    )
    assert_rows(
        get_sales_watermarks(raw), [("A", january_date(8)), ("B", january_date(3))]
    )
    raw.amend(
        write_with_metrics(
            create_literal_df(spark, [(1, None)], "id bigint, payload string")
        )
    )
    assert_rows(
        get_sales_watermarks(raw), [("A", january_date(4)), ("B", january_date(3))]
    )


def test_aggregate_is_not_stored_after_concurrent_append(spark, tmp_path):
    def map_to_ones(df):
        return df.selectExpr("1L AS rows")

    def sum_counts(df):
        return df.selectExpr("sum(rows) AS rows")

    def map_with_concurrent_append(df):
        land(raw, sale("A", 2))
        return map_to_ones(df)

    raw = Warehouse(spark, tmp_path).raw("raw_pos")
    land(raw, sale("A", 1))
    with pytest.raises(RuntimeError, match="meanwhile"):
        IncrementalAggregate(
            raw, "size", map_with_concurrent_append, sum_counts
        ).current()
    assert_rows(
        IncrementalAggregate(raw, "size", map_to_ones, sum_counts).current(), [(2,)]
    )
