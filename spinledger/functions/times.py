"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_day(col_name: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(truncate_to_day(col_name), "month")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return truncate_to_day(col_name).cast("timestamp_ntz") + F.hour(col_name) * F.expr(
        "INTERVAL 1 HOUR"
    )


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``moment``. Indexes increase with time."""
    elapsed_seconds = (moment - F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")).cast(
        "bigint"
    )
    return F.floor(elapsed_seconds / bucket_seconds)
