"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# A number format with enough fractional digits for any double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def cents(amount: Column | str) -> Column:
    """Round half up to two decimal places, returning null on overflow."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast(MONEY_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts as decimals rounded to cents, so the result is independent of row order. An empty sum is 0."""
    value = cents(amount) if where is None else F.when(where, cents(amount))
    return F.ifnull(F.sum(value), F.lit(0)).cast(MONEY_TYPE)


def plain_number(value: Column) -> Column:
    """Format a double in its shortest form without scientific notation: ``8``, ``1492.5``, ``10000000.5``."""
    return F.call_function("format_number", value + 0.0, F.lit(_FULL_PRECISION_FORMAT))
