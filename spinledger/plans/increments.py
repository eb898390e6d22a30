"""Incrementally maintain a table of sales and their payout status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import instant, utc_now
from spinledger.models.sales import sale_versions
from spinledger.models.settlements import settlement_versions
from spinledger.models.silver import ARRIVAL_COLUMNS
from spinledger.operators.lookups import semi_join_batch, salted_lookup
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.runtime.scratch import WriteResult, scratch_scope, write_with_metrics
from spinledger.runtime.session import map_concurrently
from spinledger.storage.table import KeyedTable, Table

SALE_COLUMNS = ("idlavanderia", "data", "status", "valor", "stoneid")
PAYOUT_COLUMNS = ("ultimostatus", "datavencimento")

_PROGRESS_SCHEMA = "pos_load string, bank2_load string"
_VERSION_SCHEMA = "timestampextraction timestamp_ntz, raw_id bigint"
_SETTLEMENTS_SCHEMA = (
    f"stoneid bigint, ultimostatus string, datavencimento date, {_VERSION_SCHEMA}"
)
_SALES_SCHEMA = f"""idvenda bigint, idlavanderia bigint, data timestamp_ntz, status string, valor decimal(18,2),
    {_SETTLEMENTS_SCHEMA}, change string, merged_at timestamp_ntz"""


class SalesWithPayouts:
    """The latest version of each sale, enriched with its settlement status and due date.

    Settlements are stored in a separate table because they can arrive long before or after the matching sale.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sales = KeyedTable(spark, f"{folder}/sales", _SALES_SCHEMA, ["idvenda"])
        self.settlements = KeyedTable(
            spark, f"{folder}/settlements", _SETTLEMENTS_SCHEMA, ["stoneid"]
        )
        self.progress = Table(spark, f"{folder}/progress", _PROGRESS_SCHEMA)

    def read(self, changes_of: datetime) -> DataFrame:
        """Return all sales with their ``change`` type (inserted, updated or unchanged) for the given merge timestamp."""
        change_type = F.when(
            F.col("merged_at") == instant(changes_of), F.col("change")
        ).otherwise("unchanged")
        return self.sales.read().select(
            "idvenda", *SALE_COLUMNS, *PAYOUT_COLUMNS, change_type.alias("change")
        )

    def catch_up(self, raw_pos: Table, raw_bank2: Table) -> datetime:
        """Merge the loads added to both raw tables since the last checkpoint. Older loads are not read."""
        last_pos_load, last_bank2_load = self.progress.read().first() or ("", "")
        pos_loads = [load for load in raw_pos.live_loads() if load > last_pos_load]
        bank2_loads = [
            load for load in raw_bank2.live_loads() if load > last_bank2_load
        ]
        merged_at = self.merge(
            raw_pos.read_loads(pos_loads), raw_bank2.read_loads(bank2_loads)
        )
        checkpoint = (
            max(pos_loads, default=last_pos_load),
            max(bank2_loads, default=last_bank2_load),
        )
        self.progress.replace(
            create_literal_df(self.spark, [checkpoint], _PROGRESS_SCHEMA)
        )
        return merged_at

    def merge(self, new_pos: DataFrame, new_bank2: DataFrame) -> datetime:
        """Merge newly landed raw rows, upserting only the affected sales, and return the merge timestamp.

        Out-of-order and duplicate rows are handled, so an interrupted merge is safe to rerun.
        """
        merged_at = utc_now()
        versions_by_key = {
            "idvenda": sale_versions(new_pos)
            .where("idvenda IS NOT NULL")
            .select("idvenda", *SALE_COLUMNS, *ARRIVAL_COLUMNS),
            "stoneid": settlement_versions(new_bank2).select(
                "stoneid", *PAYOUT_COLUMNS, *ARRIVAL_COLUMNS
            ),
        }

        def write_latest_versions(key: str) -> WriteResult:
            return write_with_metrics(
                latest_per_key(versions_by_key[key], [key], ARRIVAL_COLUMNS),
                range_of=key,
            )

        with scratch_scope(self.spark):
            sales, settlements = map_concurrently(
                self.spark, write_latest_versions, versions_by_key
            )
            candidates = self.settlements.rows_for(settlements).unionByName(
                settlements.rows
            )
            self.settlements.upsert(
                latest_per_key(candidates, ["stoneid"], ARRIVAL_COLUMNS)
            )
            changes = self._changes(self._affected(sales, settlements))
            self.sales.upsert(changes.withColumn("merged_at", instant(merged_at)))
        return merged_at

    def _affected(self, sales: WriteResult, settlements: WriteResult) -> WriteResult:
        """Return the latest version of each sale affected by the batch, with its existing row as ``before``."""
        matched_sales = semi_join_batch(
            self.sales.table.read(), settlements, ["stoneid"]
        )
        affected_keys = write_with_metrics(
            matched_sales.select("idvenda").union(sales.rows.select("idvenda")),
            range_of="idvenda",
        )
        before = F.struct(
            "raw_id", F.struct(*SALE_COLUMNS, *PAYOUT_COLUMNS).alias("row")
        )
        existing_sales = self.sales.rows_for(affected_keys).withColumn("before", before)
        latest_sales = (
            union_by_name([existing_sales, sales.rows])
            .groupBy("idvenda")
            .agg(
                F.max_by(
                    F.struct(*SALE_COLUMNS, *ARRIVAL_COLUMNS),
                    F.struct(*ARRIVAL_COLUMNS),
                ).alias("sale"),
                F.max("before").alias("before"),
            )
        )
        return write_with_metrics(
            latest_sales.select("idvenda", "sale.*", "before"), range_of="stoneid"
        )

    def _changes(self, affected: WriteResult) -> DataFrame:
        payouts = self.settlements.rows_for(affected).select("stoneid", *PAYOUT_COLUMNS)
        change_type = (
            F.when(F.isnull("before"), "inserted")
            .when(
                F.col("before.row") != F.struct(*SALE_COLUMNS, *PAYOUT_COLUMNS),
                "updated",
            )
            .otherwise("unchanged")
        )
        # Store a newer version even if its values are unchanged, so a late-arriving older version cannot overwrite it.
        enriched_sales = salted_lookup(
            affected.rows, payouts, ["stoneid"], ["idvenda"]
        ).withColumn("change", change_type)
        return enriched_sales.where("change != 'unchanged' OR raw_id != before.raw_id")
