"""Tests for atomic table writes and idempotent raw ingestion."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spinledger.plans.publish import configured_database
from spinledger.runtime import scratch
from spinledger.runtime.folders import Folder
from spinledger.runtime.frames import create_literal_df
from spinledger.storage import table as storage
from spinledger.storage.raw import to_json_payload
from spinledger.storage.table import KeyedTable, Table
from spinledger.storage.warehouse import Warehouse
from tests.support.rows import assert_rows, landed, table, values

ID_NAME_SCHEMA = "id int, name string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, ID_NAME_SCHEMA)


def test_read_returns_latest_full_load_and_later_appends(spark, tmp_path, pairs):
    names_table = Table(spark, tmp_path / "names", ID_NAME_SCHEMA)
    assert not names_table.exists() and names_table.read().columns == ["id", "name"]
    names_table.append(pairs((1, "a")))
    assert names_table.replace(pairs((2, "b"), (3, "c"))) == 2
    assert [names_table.append(pairs((4, "d")), tag="once") for _ in range(2)] == [1, 0]
    assert_rows(names_table.read(), [(2, "b"), (3, "c"), (4, "d")])
    assert [Path(path).is_dir() for path in names_table.superseded_loads()] == [True]


def test_failed_or_uncommitted_load_preserves_existing_rows(spark, tmp_path, pairs):
    names_table = Table(spark, tmp_path, ID_NAME_SCHEMA)
    names_table.replace(pairs((1, "a")))
    with pytest.raises((PySparkException, Py4JJavaError)):
        names_table.replace(
            spark.range(8).selectExpr(
                "int(id) AS id", "if(id < 7, 'x', raise_error('lost')) AS name"
            )
        )
    with pytest.raises(ValueError, match="missing columns: name"):
        names_table.replace(pairs().drop("name"))
    assert len(list(tmp_path.iterdir())) == 1
    names_table.stage(pairs((2, "never published")))
    assert_rows(names_table.read(), [(1, "a")])


def test_add_missing_columns_preserves_existing_rows(spark, tmp_path, pairs):
    Table(spark, tmp_path).replace(pairs((1, "dropped")).drop("name"))
    evolved_table = Table(spark, tmp_path, ID_NAME_SCHEMA)
    assert [evolved_table.add_missing_columns() for _ in range(2)] == [["name"], []]
    assert_rows(Table(spark, tmp_path).read(), [(1, None)])
    assert Table(spark, tmp_path / "new", ID_NAME_SCHEMA).add_missing_columns() == []
    assert Table(spark, tmp_path / "new").read().columns == ["id", "name"]


def test_compaction_preserves_upserts_and_tags(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LOADS", 2)
    keyed_table = KeyedTable(spark, tmp_path, ID_NAME_SCHEMA, ["id"])
    for tag in "abca":
        keyed_table.upsert(pairs((0, tag), (ord(tag), None)), tag)
    assert len(keyed_table.table.live_loads()) == 1
    assert_rows(keyed_table.read(), [(0, "c"), (97, None), (98, None), (99, None)])


def test_compaction_skips_large_existing_load(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_LOADS", 2)
    keyed_table = KeyedTable(spark, tmp_path, ID_NAME_SCHEMA, ["id"])
    keyed_table.upsert(pairs(*((n, str(n * n)) for n in range(2000))))
    initial_loads = keyed_table.table.live_loads()
    for name in "abc":
        keyed_table.upsert(pairs((0, name)))
    assert keyed_table.table.live_loads()[:-1] == initial_loads
    assert_rows(keyed_table.read().where("id < 2"), [(0, "c"), (1, "1")])


def test_retention_only_deletes_superseded_loads_from_current_run(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_LOADS", 2)
    batch_table, refreshed_table = (
        Table(spark, tmp_path / name, ID_NAME_SCHEMA)
        for name in ("batches", "refreshed")
    )
    refreshed_table.replace(pairs((0, "from before")))
    spark.conf.set(storage.RETENTION_CONFIG_KEY, "0")
    try:
        for n in range(7):
            refreshed_table.replace(pairs((n, "new")))
            batch_table.append(pairs((n, "new")), f"batch{n}")
            batch_table.compact()
    finally:
        spark.conf.unset(storage.RETENTION_CONFIG_KEY)
    assert refreshed_table.folder.names() == [
        "load=0000000001.full",
        "load=0000000008.full",
    ]
    assert len(batch_table.folder.names()) == 2 and batch_table.has("batch6")
    assert_rows(batch_table.read(), [(n, "new") for n in range(7)])


def make_payloads_df(spark, *payloads):
    return create_literal_df(
        spark, list(enumerate(payloads)), "place int, payload string"
    )


def test_ingestion_deduplicates_payloads_by_content(spark, tmp_path):
    raw = Warehouse(spark, tmp_path).raw("raw_bank1")
    a = '{"k": "a", "n": 1}'
    b = '{"k": "b"}'
    c = '{"k": "B"}'
    batches = [(a, a, b), (b, c), ('{"n":1.0,"k":"\\u0061","more":null}',), ()]
    assert [
        raw.land(make_payloads_df(spark, *batch), ["place"]).appended
        for batch in batches
    ] == [2, 1, 0, 0]
    assert values(raw.read().orderBy("id"), "payload") == [a, b, c]


def test_new_ids_follow_source_order_and_exceed_existing_ids(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    payloads = [json.dumps({"n": n}) for n in range(300)]
    raw = Warehouse(spark, tmp_path).raw("raw_bank1")
    existing_df = table(spark, "raw_bank1", landed(payloads[0], first_id=5000))
    raw.import_rows(existing_df)
    appended_df = raw.land(make_payloads_df(spark, *payloads), ["place"]).rows
    assert len(set(values(appended_df, "timestampextraction"))) == 1
    assert values(raw.read().orderBy("id"), "payload") == payloads
    assert len(set(values(raw.read(), "id"))) == len(payloads)
    with pytest.raises(ValueError, match="already has rows"):
        raw.import_rows(existing_df)


def test_ingestion_appends_nothing_on_concurrent_write_conflict(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        Warehouse(spark, tmp_path).raw("raw_bank1") for _ in range(2)
    )
    original_stage = slow_writer.table.stage

    def stage_after_concurrent_write(df, **kwargs):
        fast_writer.land(make_payloads_df(spark, "{}"), ["place"])
        return original_stage(df, **kwargs)

    monkeypatch.setattr(slow_writer.table, "stage", stage_after_concurrent_write)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.land(make_payloads_df(spark, "{}"), ["place"])
    assert values(slow_writer.read(), "payload") == ["{}"]


def test_json_payload_serializes_nan_as_null(spark):
    df = spark.sql("SELECT double('nan') AS a, 'nan' AS b, string(null) AS c")
    assert values(df, to_json_payload(df, "abc")) == ['{"a":null,"b":"nan","c":null}']


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        path = scratch.write_with_metrics(spark.range(3)).path
        checkpoint_dir = (
            spark.conf.get(scratch.CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert path.startswith(checkpoint_dir) and Folder(spark, path).exists()
    assert not Folder(spark, path).exists()


def test_database_table_replace_is_atomic(spark, pairs):
    with configured_database(spark) as database:
        database.replace("people", pairs((1, "a")))
        assert database.replace("people", pairs((2, None), (3, "c" * 40_000))) == 2
        with pytest.raises(Py4JJavaError):
            database.replace(
                "people",
                spark.sql("SELECT 3000000000 AS id, 'too large for the table' AS name"),
            )
        assert_rows(database.read(spark, "people"), [(2, None), (3, "c" * 40_000)])
        with pytest.raises(ValueError, match="unsafe"):
            database.replace("people; DROP TABLE x", pairs())
