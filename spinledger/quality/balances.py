"""Check bank statements against their own running balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import cents
from spinledger.operators.as_of import find_rows_without_predecessor
from spinledger.runtime.scratch import materialize


def balance_gaps(silver_bank1: DataFrame, *, within_days: int = 31) -> DataFrame:
    """Return lines whose opening balance matches no other line's closing balance in the last ``within_days`` days.

    Such a line is either an account's first or follows a line that was never ingested. Statements have no account ID
    or intraday ordering, so any line may be the predecessor. Lines with a null balance are excluded.
    """
    debit, credit = (
        cents(F.ifnull(name, F.lit(0.0))) for name in ("debito", "credito")
    )
    balance_columns = cents(cents("saldo") + debit - credit).alias("opening"), cents(
        "saldo"
    ).alias("closing")
    lines = silver_bank1.where("saldo IS NOT NULL").select(
        "datatransacao", "documento", "historico", *balance_columns
    )
    return find_rows_without_predecessor(
        materialize(lines), "opening", "closing", "datatransacao", within_days
    )
