"""Parse numbers, dates and timestamps from strings.

Leading and trailing spaces are ignored. Malformed values parse to null, regardless of the session's
ANSI mode or time zone. Formats are validated before casting because Spark's casts are more permissive
than the feed formats, and because failed casts are slow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_NUMBER_PATTERN = (
    r"^ *(?:[+-]?\d+(?:\.\d+)?|-?(?:0|[1-9]\d*)(?:\.\d+)?[eE][+-]?\d+) *\z"
)
_DAY_FIRST_PATTERN = (
    r"^ *(\d\d?)/(\d\d?)/(?!0000)(\d{4})((?: \d\d?:\d\d?(?::\d\d?)?)?) *\z"
)
_PADDED_DAY_FIRST_PATTERN = r"^ *\d\d/\d\d/\d{4} *\z"
_ISO_DATETIME_PATTERN = r"^ *((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)? *\z"

# Store local time has a fixed UTC offset, with no daylight saving time.
STORE_HOURS_BEHIND_UTC = 3


def long_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def number(text: Column) -> Column:
    """Parse a finite number that uses a decimal point, such as ``17.90``."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def comma_number(text: Column) -> Column:
    """Parse a number with a decimal comma or point and no thousands separator: ``17,90`` but not ``1.234,56``."""
    return number(F.replace(text, F.lit(","), F.lit(".")))


def grouped_money(text: Column) -> Column:
    """Parse an amount with dots as thousands separators, such as ``1.234,56``, rounding half up to cents."""
    normalized = F.translate(text, ",.", ".")
    return F.when(
        normalized.rlike(_NUMBER_PATTERN), normalized.try_cast("decimal(12,2)")
    )


def lenient_money(text: Column) -> Column:
    """Parse an amount with a decimal comma or point. Dots are thousands separators only if a comma is present."""
    return number(
        F.when(text.contains(","), F.translate(text, ",.", ".")).otherwise(text)
    )


def day_first_time(text: Column) -> Column:
    """Parse ``d/m/yyyy`` with an optional ``H:m`` or ``H:m:s`` as a timestamp."""
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4").try_cast(
            "timestamp_ntz"
        ),
    )


def day_first_date(text: Column) -> Column:
    """Parse a day-first date or timestamp as a date."""
    return day_first_time(text).cast("date")


def bare_day_first_date(text: Column) -> Column:
    """Parse a ``d/m/yyyy`` date, returning null if it has a time component."""
    return F.when(~text.contains(":"), day_first_date(text))


def iso_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, ignoring any time zone suffix."""
    return F.when(
        text.rlike(_ISO_DATETIME_PATTERN),
        F.regexp_extract(text, _ISO_DATETIME_PATTERN, 1).try_cast("timestamp_ntz"),
    )


def local_time(text: Column, hours_behind: int = STORE_HOURS_BEHIND_UTC) -> Column:
    """Parse an ISO timestamp in UTC and convert it to store local time."""
    return iso_time(text) - F.expr(f"INTERVAL {hours_behind:d} HOURS")


def any_date(text: Column) -> Column:
    """Parse a date from strict ``dd/mm/yyyy`` format or from an ISO date or timestamp."""
    return (
        F.when(text.rlike(_PADDED_DAY_FIRST_PATTERN), day_first_time(text))
        .otherwise(iso_time(text))
        .cast("date")
    )
