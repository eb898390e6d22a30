"""Join sales to their paid settlements, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import truncate_to_day
from spinledger.models.sales import SUCCESS_CONDITION, sale_versions
from spinledger.models.settlements import PAID_CONDITION, settlement_versions
from spinledger.operators.lookups import semi_join_batch, salted_lookup
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize
from spinledger.storage.table import Table
from spinledger.streaming.batches import start_foreach_batch

PAYOUT_WINDOW_DAYS = 90

_PAIRS_SCHEMA = """sale_raw_id bigint, payout_raw_id bigint, stoneid bigint, idvenda bigint, sold_at timestamp_ntz,
    paid_at timestamp_ntz, noparcela int, valorliquido double"""


class SalePayouts:
    """Maintains a table joining each successful sale version to its settlement's payouts within ``days``.

    A stream-stream join would keep both sides in the state store indefinitely and send all rows for a key to one
    task. Instead, processed rows are stored in a table, from which each batch reads only its own join keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = PAYOUT_WINDOW_DAYS
    ):
        self.folder = folder
        self.days = days
        self.pairs = Table(spark, f"{folder}/pairs", _PAIRS_SCHEMA)
        self.seen = Table(spark, f"{folder}/seen", _PAIRS_SCHEMA)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def start(
        self, raw_pos: DataFrame, raw_bank2: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw point-of-sale and settlement rows."""
        sales_df = sale_versions(raw_pos).where(SUCCESS_CONDITION)
        payouts_df = settlement_versions(raw_bank2).where(PAID_CONDITION)
        events_df = union_by_name(
            [
                sales_df.selectExpr(
                    "raw_id AS sale_raw_id", "stoneid", "idvenda", "data AS sold_at"
                ),
                payouts_df.selectExpr(
                    "raw_id AS payout_raw_id",
                    "stoneid",
                    "dataultimostatus AS paid_at",
                    "noparcela",
                    "valorliquido",
                ),
            ]
        )
        return start_foreach_batch(
            events_df.where("stoneid IS NOT NULL"), self.folder, self._update, every
        )

    def _update(self, batch_df: DataFrame, tag: str) -> None:
        # The batch is committed to ``seen`` last, so a replay after a partial failure still treats its rows as new.
        if self.seen.has(tag):
            return
        with self.seen.stage(batch_df, range_of="stoneid") as staged:
            history_df = semi_join_batch(self.seen.read(), staged.written, ["stoneid"])
            events_df = union_by_name(
                [history_df, staged.written.rows.withColumn("new", F.lit(True))]
            )
            self.pairs.append(
                join_new_sale_payouts(materialize(events_df), self.days), tag
            )
            staged.append(tag)
        self.pairs.compact()
        self.seen.compact()


def join_new_sale_payouts(events_df: DataFrame, days: int) -> DataFrame:
    """Range-join the sales and payouts in ``events_df``, returning pairs where at least one side is ``new``.

    Time is bucketed into periods of ``days``, so a sale's payouts fall in its own period or the next. A sale is joined
    to a period only if that period's min and max payout times show a match. A skewed key with many non-matching
    rows therefore costs no more than scanning them.
    """
    join_keys = ["stoneid", "period", "for_new_sales"]

    def to_period(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(truncate_to_day(timestamp_col)) / max(days, 1))

    # New sales join to all payouts; existing sales join only to a second copy of the new payouts.
    payouts_df = (
        events_df.where("paid_at IS NOT NULL")
        .withColumn(
            "for_new_sales", F.expr("explode(if(new, array(true, false), array(true)))")
        )
        .withColumn("period", to_period("paid_at"))
        .select(*join_keys, "payout_raw_id", "paid_at", "noparcela", "valorliquido")
    )
    sales_df = (
        events_df.where("sold_at IS NOT NULL")
        .withColumn(
            "period", F.explode(F.array(to_period("sold_at"), to_period("sold_at") + 1))
        )
        .withColumns(
            {
                "for_new_sales": F.expr("new IS TRUE"),
                "due": F.expr(f"sold_at + INTERVAL {days:d} DAYS"),
            }
        )
        .select(*join_keys, "sale_raw_id", "idvenda", "sold_at", "due")
    )
    bounds_df = payouts_df.groupBy(*join_keys).agg(
        F.min("paid_at").alias("first_paid"), F.max("paid_at").alias("last_paid")
    )
    sales_with_bounds_df = salted_lookup(
        sales_df, bounds_df, join_keys, ["sale_raw_id"], "inner"
    )
    candidates_df = sales_with_bounds_df.where(
        "first_paid <= due AND last_paid >= sold_at"
    )
    return salted_lookup(
        candidates_df, payouts_df, join_keys, ["sale_raw_id"], "inner"
    ).where("paid_at BETWEEN sold_at AND due")
