"""Tests for the physical plan properties that large-scale runs depend on."""

import re
import time

import pytest
from pyspark.sql import functions as F

from spinledger.functions.json_text import read_json
from spinledger.learning import suggestions
from spinledger.models import silver
from spinledger.models.categories import with_override, with_rule
from spinledger.models.identity import identity_groups
from spinledger.models.tables import Tables
from spinledger.operators import payloads
from spinledger.operators.components import large_star, small_star
from spinledger.operators.grids import extract_table_records
from spinledger.operators.lookups import (
    find_new_rows,
    semi_join_batch,
    find_hot_keys,
    lookup,
    salted_lookup,
)
from spinledger.operators.versions import latest_per_key
from spinledger.plans.refresh import raise_on_failure, refresh
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.sources.exports import parse_export_records
from spinledger.sources.inputs import read_input
from spinledger.storage.warehouse import Warehouse
from spinledger.streaming.payouts import join_new_sale_payouts
from tests.support.rows import assert_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    "model", ["fact_account", "fact_card", "fact_sales", "fact_cycles", "transactions"]
)
def test_models_avoid_python_udfs_and_cartesian_joins(spark, odd_dir, plan_of, model):
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian",
        plan_of(Tables.open(spark, odd_dir)[model]),
    )


@pytest.mark.parametrize(
    "model", ["silver_bank1", "silver_settlements", "current_sales"]
)
def test_payload_is_parsed_once(spark, odd_dir, plan_of, model):
    assert plan_of(Tables.open(spark, odd_dir)[model]).count("from_json(") == 1


def test_csv_files_are_scanned_once_for_all_cleaning_steps(spark, odd_dir, plan_of):
    assert (
        plan_of(
            parse_export_records(read_input(spark, odd_dir, "landing_files"))
        ).count("FileScan")
        == 1
    )


def test_rule_matching_does_not_shuffle(spark, odd_dir, plan_of):
    ledger_df = spark.range(10).selectExpr("string(id) AS texto_busca")
    assert "Exchange" not in plan_of(
        with_rule(ledger_df, read_input(spark, odd_dir, "category_rules"))
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(
        latest_per_key(
            spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_aqe_splits_skewed_join_partition(spark, configure, plan_of):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.shuffle.partitions": 64,
    }
    configure(NO_BROADCAST_CONF | skew_join_conf)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(
        joined_df.groupBy("key").agg(F.max(F.col("value") % F.col("count")))
    )


def test_null_join_keys_are_distributed_evenly(spark, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False})
    df = spark.range(4000).selectExpr("id", "if(id < 10, id, null) AS key")
    joined_df = lookup(
        df, spark.range(10).selectExpr("id AS key"), ["key"], spread_by=["id"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1200
    )


def test_hot_keys_are_salted_without_changing_the_result(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 64}
    )
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    members_df = spark.range(6000).selectExpr("id div 2 AS key", "id AS member")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("spinledger.operators.lookups.task_count", lambda _: 16)
        salted_df = lookup(
            skewed_df,
            members_df,
            ["key"],
            spread_by=["id"],
            hot=find_hot_keys(skewed_df, "key"),
        )
    assert_rows(salted_df, lookup(skewed_df, members_df, ["key"]).collect())
    assert (
        max(
            size
            for _, size in salted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )


def test_large_file_is_cleaned_across_partitions(spark, configure):
    configure(
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    )
    df = spark.range(100_000).selectExpr(
        "string(id < 0) AS file", "id AS row_no", "array('a') AS cells"
    )
    sizes = [
        size
        for _, size in extract_table_records(df, "file")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 99_999 and max(sizes) < 30_000


def test_small_batch_does_not_shuffle_stored_table(spark, configure, plan_of):
    configure(NO_BROADCAST_CONF)
    stored_df = materialize(spark.range(1000))
    batch = write_with_metrics(spark.range(990, 1010), range_of="id")
    assert "GreaterThanOrEqual(id,990)" in plan_of(
        semi_join_batch(stored_df, batch, ["id"])
    )
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_of(find_new_rows(stored_df, batch, ["id"]))
    )


def test_entity_scan_prunes_partitions_and_columns(spark, odd_dir, tmp_path, plan_of):
    raw = Warehouse(spark, tmp_path).raw("raw_pos")
    raw.import_rows(read_input(spark, odd_dir, "raw_pos"))
    assert re.search(
        r"PartitionFilters: \[[^]]*maquinas.*struct<payload:string>",
        plan_of(silver.machines(raw.read())),
    )


@pytest.fixture
def hot_rows(spark, configure, monkeypatch):
    """Return 6,000 rows, a third of them with key 0, and disable automatic broadcast joins and AQE."""
    configure(
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    )
    monkeypatch.setattr("spinledger.operators.lookups.task_count", lambda _: 16)
    return spark.range(1, 6001, 1, 16).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_partition_size(df):
    return max(
        row.size
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"))
        .collect()
    )


def test_cycles_only_shuffles_sales_with_multiple_versions(hot_rows):
    sale_expr = """concat('{"idVenda":', if(id > 5990, id - 5990, id), ',"erro":"', id, '","pedido":{"itens":[{}]}}')"""
    raw_df = hot_rows.selectExpr(
        "id",
        "'vendas' AS basename",
        "now() AS timestampextraction",
        f"{sale_expr} AS payload",
    )
    cycles_df = silver.cycles(materialize(silver.parse_sales(raw_df).coalesce(1)))
    assert_rows(
        cycles_df.select("idvenda", "erro"), [(n, str(n)) for n in range(1, 5991)]
    )
    assert max_partition_size(cycles_df) == 5980


def test_override_join_avoids_skew_from_duplicate_transactions(hot_rows):
    ledger_df = hot_rows.selectExpr("string(key) AS cd_transacao")
    overrides_df = hot_rows.selectExpr(
        "string(id - 1) AS cd_transacao", "'label' AS texto_busca"
    )
    assert (
        max_partition_size(
            with_override(ledger_df, overrides_df).where("override = 'label'")
        )
        < 800
    )


@pytest.mark.parametrize(
    ("step", "edge"),
    [(large_star, ("id + 1", "key")), (small_star, ("9000 - key", "-id"))],
)
def test_star_steps_avoid_skew_from_high_degree_node(hot_rows, step, edge):
    assert (
        max_partition_size(step(hot_rows.selectExpr(*edge).toDF("node", "root"))) < 800
    )


def test_identity_groups_avoids_skew_from_large_group(hot_rows):
    groups_df = identity_groups(
        hot_rows.selectExpr("id", "key AS cpf", "'' AS email", "'' AS telefone")
    )
    assert max_partition_size(groups_df) < 800
    assert groups_df.where("group_id = 3 AND group_size = 2000").count() == 2000


def test_suggest_categories_avoids_skew_from_frequent_feature(hot_rows, monkeypatch):
    joins = []
    monkeypatch.setattr(
        suggestions,
        "salted_lookup",
        lambda *args: joins.append(salted_lookup(*args)) or joins[0],
    )
    transactions_df = hot_rows.selectExpr(
        "md5(string(id)) AS cd_transacao",
        "if(id < 100, 'label', null) AS override",
        "named_struct('ds_categoria', string(null)) AS rule",
        "translate(string(key), '0123456789', 'abcdefghij') AS texto_busca",
        "1.0 AS vl_transacao",
    )
    suggestions.suggest_categories(transactions_df)
    assert max_partition_size(joins[0]) < 2000


def test_sale_payout_join_is_not_quadratic_for_hot_key(spark):
    def make_events_df(prefix, time_col, days_expr):
        timestamp_expr = f"TIMESTAMP_NTZ '2025-01-01 12:00:00' + make_dt_interval(int({days_expr})) AS {time_col}"
        return spark.range(100_000).selectExpr(
            "7L AS stoneid", f"id AS {prefix}_raw_id", timestamp_expr, "true AS new"
        )

    sales = make_events_df("sale", "sold_at", "if(id = 0, 1000, 0)").withColumn(
        "idvenda", F.lit(1)
    )
    payouts = make_events_df(
        "payout",
        "paid_at",
        "if(id < 4, array(999, 1000, 1090, 1091)[int(id)], if(id % 2 = 0, -1, 91))",
    )
    events = union_by_name(
        [
            sales,
            payouts.withColumns({"noparcela": F.lit(1), "valorliquido": F.lit(1.0)}),
        ]
    )
    start_time = time.monotonic()
    assert_rows(
        join_new_sale_payouts(materialize(events), 90).select(
            "sale_raw_id", "payout_raw_id"
        ),
        [(0, 1), (0, 2)],
    )
    assert time.monotonic() - start_time < 60


def test_refresh_parses_sales_once_and_sorts_ledger_by_date_descending(
    spark, sample_dir, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    schemas = []
    monkeypatch.setattr(
        payloads,
        "read_json",
        lambda text, schema: schemas.append(schema) or read_json(text, schema),
    )
    warehouse = Warehouse.working_copy(spark, sample_dir)
    raise_on_failure(
        refresh(
            warehouse,
            only=["silver_sales", "silver_cycles", "fact_cycles", "fact_account"],
        )
    )
    assert Tables(warehouse.stored)["current_sales"].count() > 0
    assert sum("idVenda" in schema for schema in schemas) == 1

    by_file = warehouse.table("fact_account").read().groupBy(F.input_file_name())
    date_ranges = sorted(
        by_file.agg(F.max("dt_transacao"), F.min("dt_transacao")).collect()
    )
    dates = [day for _, *bounds in date_ranges for day in bounds]
    assert len(date_ranges) > 1 and dates == sorted(dates, reverse=True)
