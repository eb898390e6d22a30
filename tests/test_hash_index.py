"""Tests for deduplicating batches against the bucketed hash index. All records are synthetic."""

import re
from pathlib import Path

import pytest

from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.storage import hash_index, raw
from spinledger.storage.warehouse import Warehouse
from tests.support.rows import landed, corrupt_files, write_data_folder


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch):
    monkeypatch.setattr(raw, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(hash_index, "task_count", lambda _: 3)


def land(table, start, end, entity="vendas"):
    df = table.table.spark.range(start, end).selectExpr(
        "id AS n", "to_json(struct(id)) AS payload"
    )
    return table.land(df.selectExpr("*", f"'{entity}' AS basename"), ["n"]).appended


def test_deduplicates_batches_of_any_size(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, raw_pos=landed({"id": 0}, {"id": 0}, basename="vendas")
    )
    table = Warehouse.working_copy(spark, data_dir).raw("raw_pos")
    assert [
        land(table, *id_range)
        for id_range in [(0, 5), (0, 50), (48, 53), (0, 60), (0, 60)]
    ] == [4, 45, 3, 7, 0]
    assert land(table, 0, 20, "clientes") == 20
    assert table.index.table.read().count() == table.read().count() - 1 == 80
    assert not spark.catalog.listTables(pattern="spinledger_hashes_*")


def test_large_batch_does_not_shuffle_stored_hashes(spark, tmp_path, plan_of):
    table = Warehouse(spark, tmp_path / "it's [new]").raw("raw_pos")
    land(table, 0, 100)
    land(table, 100, 200)
    batch_df = materialize(
        table.read().selectExpr("basename", "if(id = 1, 'other', hashid) AS hashid")
    )
    with table.index.absent(batch_df) as new_df:
        plan = plan_of(new_df)
        assert new_df.count() == 1
    batch_side, _, stored_side = plan.partition("FileScan")
    assert (
        "Exchange" in batch_side
        and "Exchange" not in stored_side
        and "Bucketed: true" in stored_side
    )


def test_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    table = Warehouse(spark, tmp_path).raw("raw_bank1")
    land(table, 0, 100)
    monkeypatch.setattr(hash_index, "BUCKET_BYTES", table.table.folder.size() // 2)
    assert [land(table, 50, 200), land(table, 0, 220)] == [100, 20]
    (num_buckets,) = set(
        re.findall(r"(\d+)_buckets", " ".join(table.index.table.live_loads()))
    )
    assert int(num_buckets) >= 16 and table.index.table.read().count() == 220


def test_small_batch_reads_only_matching_buckets_and_unindexed_loads(spark, tmp_path):
    table = Warehouse(spark, tmp_path).raw("raw_pos")
    land(table, 0, 100)
    indexed_files = list(Path(table.table.folder.path).rglob("*.parquet"))
    bucket_id = (
        table.read()
        .where("""payload = '{"id":7}'""")
        .selectExpr("pmod(hash(basename, hashid), 3)")
        .first()[0]
    )
    assert land(table, 99, 101) == 1
    corrupt_files(indexed_files)
    assert [land(table, *id_range) for id_range in [(95, 103), (0, 0)]] == [2, 0]
    corrupt_files(
        file
        for file in Path(table.index.table.folder.path).rglob("*.parquet")
        if f"_{bucket_id:05d}." not in file.name
    )
    assert land(table, 7, 8) == 0


def test_small_loads_are_indexed_in_batches_and_index_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_index, "MOST_UNINDEXED", 1)
    monkeypatch.setattr(hash_index, "MOST_LOADS", 2)
    table = Warehouse(spark, tmp_path).raw("raw_bank1")
    assert [land(table, 0, end) for end in range(1, 7)] == [1] * 6
    assert table.index.table.live_loads() == [
        "0000000003.merged.0000000001.4_buckets_through_6"
    ]
    assert [land(table, 0, 7), land(table, 0, 30)] == [1, 23]
    assert table.index.table.read().count() == table.read().count() == 30


def test_amended_and_erased_records_are_not_reingested_at_any_batch_size(
    spark, tmp_path
):
    table = Warehouse(spark, tmp_path).raw("raw_bank1")
    land(table, 0, 20)
    target_df = table.read().where("""payload IN ('{"id":0}', '{"id":1}')""")
    table.amend(
        write_with_metrics(
            target_df.selectExpr(
                "id", """if(payload = '{"id":0}', '{"id":-1}', null) AS payload"""
            )
        )
    )
    assert [land(table, -2, 3), land(table, -3, 20), land(table, -4, 3)] == [1, 1, 1]
