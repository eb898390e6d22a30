"""Split time ranges into windows small enough to fetch from a source in one request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_date_ranges(ranges_df: DataFrame, days: int) -> DataFrame:
    """Split each inclusive ``range_start`` to ``range_end`` range into windows of ``days``, truncating the last."""
    starts_df = _generate_window_starts(ranges_df, F.expr(f"INTERVAL {days:d} DAYS"))
    return starts_df.withColumn(
        "window_end", F.least(F.date_add("window_start", days - 1), "range_end")
    )


def split_timestamp_ranges(ranges_df: DataFrame, days: int) -> DataFrame:
    """Split each range into windows that span at most ``days`` calendar days.

    Each window extends to the end of the day containing its cutoff, and the next starts one second after
    the cutoff. The overlap is safe because ingestion deduplicates records by content.
    """
    span = F.expr(f"INTERVAL {days - 1:d} DAYS")
    starts_df = _generate_window_starts(ranges_df, span + F.expr("INTERVAL 1 SECOND"))
    cutoff = F.least(F.col("window_start") + span, "range_end")
    next_midnight = F.date_add(cutoff.cast("date"), 1).cast("timestamp_ntz")
    return starts_df.withColumn(
        "window_end", next_midnight - F.expr("INTERVAL 1 MICROSECOND")
    )


def _generate_window_starts(ranges_df: DataFrame, stride: Column) -> DataFrame:
    starts = F.posexplode(F.sequence("range_start", "range_end", stride)).alias(
        "window_no", "window_start"
    )
    return ranges_df.where("range_start <= range_end").select("*", starts)
