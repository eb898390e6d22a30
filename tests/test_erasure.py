"""Test erasure of inactive customers' personal data. All customer data is synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinledger.cli import QUERIES, main
from spinledger.operators import lookups
from spinledger.plans import erasure
from spinledger.plans.erasure import PERSONAL_FIELDS, erase_inactive
from spinledger.runtime.folders import Folder
from spinledger.runtime.scratch import write_with_metrics
from spinledger.sources.inputs import read_input
from spinledger.storage import raw
from spinledger.storage.warehouse import Warehouse
from tests.support import by_hand
from tests.support.definitions import run_reference_query
from tests.support.rows import assert_rows, landed, values, write_data_folder

CUTOFF = datetime(2025, 1, 1)
SALES = [
    '{"idVenda":1, "valor":17.90,"data":"2024-05-01", "cpfCliente":"0011","nomeCliente" : "Gone \\"G\\""}',
    {
        "idVenda": 2,
        "cpfCliente": 11,
        "emailCliente": ["Gone"],
        "pedido": {"nomeCliente": "of a store", "itens": [{}]},
    },
    {
        "idVenda": 3,
        "data": "2024-05-01",
        "cpfCliente": "22",
        "nomeCliente": "Back again",
    },
    {
        "idVenda": 4,
        "data": "long ago",
        "cpfCliente": "33",
        "nomeCliente": "Never dated",
    },
    {"idVenda": 5, "data": "2024-05-01", "cpfCliente": "x", "nomeCliente": "No tax id"},
]
CUSTOMERS = [
    {"id": 1, "cpf": "11", "nome": "Gone", "dataCadastro": "2024-12-31T23:59:59-03:00"},
    {
        "id": 2,
        "cpf": "022",
        "nome": "Back again",
        "ultimaCompra": "2025-01-01T00:00:00Z",
    },
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = landed(*SALES, basename="vendas") + landed(
        *CUSTOMERS, basename="clientes", first_id=6
    )
    return write_data_folder(tmp_path_factory.mktemp("people"), raw_pos=rows)


@pytest.fixture
def no_rebuild(monkeypatch):
    monkeypatch.setattr(erasure, "_rebuild", lambda _: None)


def list_parquet_files(warehouse):
    return sorted(
        Path(Folder(warehouse.spark, warehouse.root).absolute()).rglob("*.parquet")
    )


def test_interrupted_erasure_resumes_and_removes_all_personal_data(
    spark, folder, monkeypatch
):
    warehouse = Warehouse.working_copy(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "refresh", None)
        erase_inactive(warehouse, CUTOFF)
    assert erase_inactive(warehouse, CUTOFF).left_over == []

    expected_names = [
        (1, None),
        (2, None),
        (3, "Back again"),
        (4, "Never dated"),
        (5, "No tax id"),
    ]
    assert_rows(
        warehouse.stored("silver_sales").select("idvenda", "nomecliente"),
        expected_names,
    )
    assert values(warehouse.stored("dim_customers"), "nr_cpfcliente") == [22]
    assert_rows(
        warehouse.stored("fact_cycles").select("cd_venda", "nr_cpfcliente"), [(2, None)]
    )
    first_payload, second_payload = values(
        warehouse.stored("raw_pos").where("id < 3").orderBy("id"), "payload"
    )
    assert (
        first_payload
        == '{"idVenda":1, "valor":17.90,"data":"2024-05-01", "cpfCliente":null,"nomeCliente" : null}'
    )
    assert json.loads(second_payload) == SALES[1] | {
        "cpfCliente": None,
        "emailCliente": None,
    }
    files = list_parquet_files(warehouse)
    assert not any(
        "Gone" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )
    assert (
        erase_inactive(warehouse, CUTOFF).changes.isEmpty()
        and list_parquet_files(warehouse) == files
    )


@pytest.mark.parametrize("broadcast_keys", [1000, 1])
def test_erased_records_are_not_reingested(
    spark, folder, monkeypatch, no_rebuild, broadcast_keys
):
    monkeypatch.setattr(raw, "BROADCAST_KEYS", broadcast_keys)
    warehouse = Warehouse.working_copy(spark, folder)
    changes_df = erase_inactive(warehouse, CUTOFF).changes
    assert_rows(
        changes_df.select("id", "action"),
        [(1, "cleared"), (2, "cleared"), (6, "deleted")],
    )
    replayed_df = read_input(spark, folder, "raw_pos").withColumnRenamed("id", "place")
    assert warehouse.raw("raw_pos").land(replayed_df, ["place"]).appended == 0


def test_erase_command_deletes_own_loads_and_fails_on_earlier_run_loads(
    spark, folder, tmp_path, capsys, no_rebuild
):
    earlier_table = Warehouse(spark, tmp_path / "earlier").raw("raw_pos")
    earlier_table.import_rows(read_input(spark, folder, "raw_pos").where("id < 6"))
    current_table = Warehouse(
        spark, shutil.copytree(tmp_path / "earlier", tmp_path / "now")
    ).raw("raw_pos")
    current_table.land(
        read_input(spark, folder, "raw_pos").withColumnRenamed("id", "place"), ["place"]
    )
    earlier_load_path, current_load_path = map(
        current_table.table.path_of, current_table.table.live_loads()
    )
    assert main(["erase", str(tmp_path / "now"), "2025-01-01"]) == 1
    assert capsys.readouterr().out.endswith(
        f"rows\nstill to be removed: {earlier_load_path}\n"
    )
    assert Path(earlier_load_path).exists() and not Path(current_load_path).exists()


def test_erasure_of_single_file_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    payload_expr = (
        "to_json(named_struct('cpfCliente', id, 'data', '2024-05-01')) AS payload"
    )
    df = write_with_metrics(
        spark.range(0, 400, 1, 1).selectExpr("id", "'vendas' AS basename", payload_expr)
    ).rows
    partition_sizes = values(
        erasure._changes(df, CUTOFF).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200


@pytest.mark.parametrize("words", [1, 8, 1000])
def test_large_batch_semi_and_anti_joins_are_exact_at_any_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(lookups, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(lookups, "FILTER_WORDS", words)
    stored_df = spark.range(1000).selectExpr("nullif(id div 2, 0) AS id")
    batch = write_with_metrics(
        spark.range(200).selectExpr("int(nullif(id div 2 * 5, 0)) AS id"), range_of="id"
    )
    assert_rows(
        lookups.semi_join_batch(stored_df, batch, ["id"]),
        stored_df.where("id % 5 = 0").collect(),
    )
    assert_rows(
        lookups.anti_join_batch(stored_df, batch, ["id"]),
        stored_df.where("id IS NULL OR id % 5 != 0").collect(),
    )


def test_large_batch_anti_join_does_not_shuffle_unmatched_rows(
    spark, monkeypatch, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    monkeypatch.setattr(lookups, "BROADCAST_KEYS", 10)
    unmatched_df = lookups.anti_join_batch(
        spark.range(0, 1000, 1, 10),
        write_with_metrics(spark.range(0, 1000, 10)),
        ["id"],
    )
    partition_assignments = unmatched_df.select("id", F.spark_partition_id()).collect()
    assert sorted(partition_assignments) == [
        (n, n // 100) for n in range(1000) if n % 10
    ]


def test_erasure_matches_reference_on_full_tables(spark, data_dir, no_rebuild):
    _, rows = run_reference_query(
        data_dir,
        """SELECT id, basename, payload FROM (
            SELECT *, as_bigint(field(payload, if(basename = 'vendas', '$.cpfCliente', '$.cpf'))) AS person, if(
                basename = 'vendas', iso_time(field(payload, '$.data')),
                greatest(iso_time(field(payload, '$.dataCadastro')), iso_time(field(payload, '$.ultimaCompra')))
            ) AS active
            FROM raw_pos WHERE basename IN ('vendas', 'clientes')
        ) QUALIFY person IS NOT NULL AND max(active) OVER (PARTITION BY person) < '2025-01-01'""",
    )
    null_fields = dict.fromkeys(PERSONAL_FIELDS)
    redacted = {
        key: by_hand.content(json.dumps(json.loads(payload) | null_fields))
        for key, _, payload in rows
    }
    expected = {
        key: ("cleared", redacted[key]) if entity == "vendas" else ("deleted", None)
        for key, entity, _ in rows
    }
    actual = QUERIES["erase_inactive_customers"](spark, data_dir).collect()
    assert {
        row.id: (row.action, by_hand.content(row.payload)) for row in actual
    } == expected
    assert len(actual) == len(expected)
