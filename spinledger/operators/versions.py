"""Deduplicate rows to one version per key.

Each task first reduces its own rows to one per key, so even a heavily skewed key shuffles at most
one row per task. Null keys form one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.operators.lookups import semi_join_batch, anti_join_batch
from spinledger.runtime.scratch import write_with_metrics


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], nulls_win: bool = False
) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls rank lowest, or highest if ``nulls_win`` is set."""
    descending = F.desc_nulls_first if nulls_win else F.desc_nulls_last
    return _get_first_row_per_key(rows, keys, [descending(name) for name in order])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, ascending with nulls last."""
    return _get_first_row_per_key(
        rows, keys, [F.asc_nulls_last(name) for name in order]
    )


def first_per_stored_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``first_per_key``, but only potential duplicates are sorted and shuffled.

    Finding them requires extra scans, so the input should be materialized.
    """
    hashed_df = rows.withColumn("_code", F.xxhash64(*keys))
    duplicate_hashes = write_with_metrics(
        hashed_df.groupBy("_code").count().where("count > 1")
    )
    deduplicated_df = first_per_key(
        semi_join_batch(hashed_df, duplicate_hashes, ["_code"]), keys, order
    )
    return (
        anti_join_batch(hashed_df, duplicate_hashes, ["_code"])
        .unionByName(deduplicated_df)
        .drop("_code")
    )


def latest_with_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, with the key's row count in ``versions``. Supports streaming DataFrames."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys)
        .agg(latest, F.count("*").alias("versions"))
        .select(*keys, "_latest.*", "versions")
    )


def _get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    # Spark plans a filter on row_number as a window group limit, with a partial step before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")
