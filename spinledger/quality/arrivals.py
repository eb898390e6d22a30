"""Profile the late-arriving records and later corrections that incremental loads must handle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.models import layouts
from spinledger.models.silver import ARRIVAL_COLUMNS, entity, parse_versions
from spinledger.operators.lookups import salted_lookup
from spinledger.operators.payloads import read_fields
from spinledger.runtime.frames import union_by_name
from spinledger.runtime.scratch import materialize
from spinledger.sources.pos_pages import SALES

_END_OF_DAY_OFFSET = "INTERVAL '23:59:59.999999' HOUR TO SECOND"


def late_arrivals(
    raw_pos: DataFrame, raw_bank1: DataFrame, raw_bank2: DataFrame
) -> DataFrame:
    """Count each source's records by how many days their event time lagged the watermark at ingestion.

    ``share_caught`` is the fraction of records an incremental run captures if it starts ``days_behind`` days before
    the watermark, which shows the lookback the source needs. Partial days are rounded up. Sales have one watermark
    per company. The initial load has no prior watermark and is excluded.
    """
    sale_fields = {
        "company": layouts.SALE["documentoempresa"],
        "dated": layouts.SALE["data"],
    }
    records_by_source = {
        "pos": read_fields(entity(raw_pos, SALES), sale_fields, "timestampextraction"),
        "bank1": read_fields(
            raw_bank1,
            {"dated": layouts.BANK1_LINE["datatransacao"]},
            "timestampextraction",
        ),
        "bank2": read_fields(
            raw_bank2,
            {"dated": layouts.SETTLEMENT["datavencimento"]},
            "timestampextraction",
        ),
    }
    event_time = F.col("dated").cast("timestamp_ntz")
    records = materialize(
        union_by_name(
            df.withColumns({"source": F.lit(source), "dated": event_time})
            for source, df in records_by_source.items()
        )
    ).where("dated IS NOT NULL")
    # Aggregate to one row per load first to keep the window partitions small.
    load_window = Window.partitionBy("source", "company").orderBy("timestampextraction")
    watermarks = (
        records.groupBy("source", "company", "timestampextraction")
        .agg(F.max("dated").alias("newest"))
        .withColumn(
            "mark",
            F.max("newest").over(
                load_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("mark IS NOT NULL")
    )
    delay_window = Window.partitionBy("source").orderBy("days_behind")
    cumulative_share = F.sum("records").over(delay_window) / F.sum("records").over(
        Window.partitionBy("source")
    )
    return (
        salted_lookup(
            records,
            watermarks,
            ["source", "timestampextraction"],
            ["dated"],
            "inner",
            ["company"],
        )
        .groupBy(
            "source",
            F.expr(
                f"greatest(extract(DAY FROM mark - dated + {_END_OF_DAY_OFFSET}), 0) AS days_behind"
            ),
        )
        .agg(F.count("*").alias("records"))
        .withColumn("share_caught", cumulative_share)
    )


def sale_corrections(raw_pos: DataFrame) -> DataFrame:
    """Count, per column, the sales whose first and latest versions differ, with the mean and max days between them.

    Cycles are built from first versions, so these are also the sales on which the two fact tables disagree.
    """
    columns = [name for name in layouts.SALE if name != "idvenda"]
    version = F.struct(*ARRIVAL_COLUMNS, *columns)
    changed_columns_sql = ", ".join(
        f"if(oldest.{name} <=> newest.{name}, null, '{name}')" for name in columns
    )
    delay_days = F.expr(
        "datediff(date(newest.timestampextraction), date(oldest.timestampextraction))"
    )
    return (
        parse_versions(entity(raw_pos, SALES), layouts.SALE)
        .where("idvenda IS NOT NULL")
        .groupBy("idvenda")
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .where("oldest.raw_id != newest.raw_id")
        .withColumn(
            "column_name",
            F.expr(f"explode(array_compact(array({changed_columns_sql})))"),
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("sales"),
            F.avg(delay_days).alias("mean_days_later"),
            F.max(delay_days).alias("max_days_later"),
        )
    )
