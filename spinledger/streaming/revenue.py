"""Hourly sales, failures and revenue per store, updated incrementally as sales change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.money import total
from spinledger.functions.times import truncate_to_hour
from spinledger.models.sales import FAILED, SUCCESS_CONDITION, sale_versions
from spinledger.models.silver import ARRIVAL_COLUMNS
from spinledger.operators.versions import latest_per_key
from spinledger.runtime.scratch import write_with_metrics
from spinledger.storage.table import KeyedTable
from spinledger.streaming.batches import start_foreach_batch

HOUR_KEY_COLUMNS = ("idlavanderia", "hour_start")
COUNT_COLUMNS = ("attempts", "successes", "failures")

_HOUR_KEY_SCHEMA = "idlavanderia bigint, hour_start timestamp_ntz"
_TOTALS_SCHEMA = f"{_HOUR_KEY_SCHEMA}, attempts bigint, successes bigint, failures bigint, revenue decimal(18,2)"
_SALES_SCHEMA = f"""idvenda bigint, {_HOUR_KEY_SCHEMA}, status string, valor decimal(18,2), timestampextraction timestamp_ntz,
    raw_id bigint"""


class HourlyRevenue:
    """Maintains hourly totals that count only the latest version of each sale.

    A second table tracks the version currently counted. A newer version retracts that contribution,
    even from a different store or hour, so a batch rewrites only the affected hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, HOUR_KEY_COLUMNS
        )
        self.counted = KeyedTable(
            spark,
            f"{folder}/sales",
            _SALES_SCHEMA,
            ["idvenda"],
            newest_by=ARRIVAL_COLUMNS,
        )

    def read(self) -> DataFrame:
        return self.totals.read().where("attempts > 0")

    def start(self, raw_pos: DataFrame, *, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over raw point-of-sale rows."""
        sales_df = (
            sale_versions(raw_pos)
            .where("idvenda IS NOT NULL")
            .withColumn("hour_start", truncate_to_hour("data"))
        )
        return start_foreach_batch(
            sales_df.select(*self.counted.table.declared.names),
            self.folder,
            self._update,
            every,
        )

    def _update(self, batch_df: DataFrame, tag: str) -> None:
        # Sale versions are committed last, so a replay after a partial failure still sees the previous versions.
        if self.counted.table.has(tag):
            return
        with self.counted.table.stage(
            latest_per_key(batch_df, ["idvenda"], ARRIVAL_COLUMNS), range_of="idvenda"
        ) as staged:
            deltas = write_with_metrics(
                _compute_hourly_deltas(
                    self.counted.rows_for(staged.written), staged.written.rows
                ),
                range_of="hour_start",
            )
            by_hour = (
                self.totals.rows_for(deltas)
                .unionByName(deltas.rows)
                .groupBy(*HOUR_KEY_COLUMNS)
            )
            self.totals.upsert(
                by_hour.agg(
                    *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                    total("revenue").alias("revenue"),
                ),
                tag,
            )
            staged.append(tag)
        self.counted.compact()


def _compute_hourly_deltas(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the change in hourly totals when newer incoming sale versions replace the current ones."""
    version = F.struct(*ARRIVAL_COLUMNS, *HOUR_KEY_COLUMNS, "status", "valor")
    return (
        incoming_df.select("idvenda", version.alias("new"))
        .join(current_df.select("idvenda", version.alias("old")), "idvenda", "left")
        .where("old IS NULL OR new > old")
        .selectExpr("stack(2, 1, new, -1, old) AS (sign, sale)")
        .select("sign", "sale.*")
        .dropna(subset=list(HOUR_KEY_COLUMNS))
        .groupBy(*HOUR_KEY_COLUMNS)
        .agg(
            F.expr("sum(sign) AS attempts"),
            F.expr(f"sum(if({SUCCESS_CONDITION}, sign, 0)) AS successes"),
            F.expr(f"sum(if({FAILED}, sign, 0)) AS failures"),
            total(
                F.col("sign") * F.col("valor"), where=F.expr(SUCCESS_CONDITION)
            ).alias("revenue"),
        )
    )
