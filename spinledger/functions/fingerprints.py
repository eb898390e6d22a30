"""Deterministic hash keys for transactions.

Manual overrides are stored under these keys, so any change to them orphans every override.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.functions.money import plain_number


def account_fingerprint(
    date: Column, amount: Column, is_debit: Column, description: Column, balance: Column
) -> Column:
    """Return the hash key of a bank statement line. The bank is not part of the key, and null fields are skipped."""
    debit_flag = F.when(is_debit, "True").otherwise("False")
    return _hash_parts(
        date.cast("string"),
        plain_number(amount),
        debit_flag,
        description,
        plain_number(balance),
    )


def card_fingerprint(date: Column, description: Column) -> Column:
    """Return the hash key of a card purchase. The amount is excluded, so all instalments share the same key."""
    return _hash_parts(date.cast("string"), description)


def _hash_parts(*parts: Column) -> Column:
    return F.md5(F.concat_ws("|", *parts))
