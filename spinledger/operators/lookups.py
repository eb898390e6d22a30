"""Joins between a large table and a smaller one of unknown size."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import instant
from spinledger.operators.running import get_row_block
from spinledger.runtime.scratch import WriteResult
from spinledger.runtime.session import task_count

# Maximum number of batch keys to broadcast. Keys are ids or hashes, so this is at most about 100 MB.
BROADCAST_KEYS = 1_000_000

# Larger batches are broadcast as a Bloom filter of at most this many 64-bit words (about 25 MB as rows).
FILTER_WORDS = 1 << 19

HOT_KEY_THRESHOLD = 0.02
SALTS = 4096


def lookup(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    how: str = "left",
    spread_by: Sequence[str] = (),
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members``. Multiple matches produce multiple output rows.

    ``keys`` are compared with standard equality and ``null_safe`` keys with null-safe equality.
    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled by
    the join keys and a salt column (``_lane``), which mitigates skew in three ways:

    - Rows with a null key are salted by ``spread_by``, so they do not all end up in one task.
    - Rows with ``hot`` keys are also salted by ``spread_by``, and their lookup rows are replicated for each salt.
      Without ``spread_by`` the salt is the input partition id, which also distributes identical rows.
    - Neither side can reuse an existing partitioning, so adaptive execution can split any other skewed partition.
    """
    salt = f"hash({_format_column_list(keys)})"
    # Cast to matching types, since equal values of different types can hash differently.
    cast_keys = ", ".join(
        f"try_cast(`{name}` AS {rows.schema[name].dataType.simpleString()})"
        for name in keys
    )
    member_salt = f"hash({cast_keys})"
    if hot:
        num_salts = task_count(rows.sparkSession)
        hot_hashes = ", ".join(map(str, hot))
        salt_source = (
            f"hash({_format_column_list(spread_by)})"
            if spread_by
            else "spark_partition_id()"
        )
        salt = f"if({salt} IN ({hot_hashes}), pmod({salt_source}, {num_salts}), {salt})"
        member_salt = f"explode(if({member_salt} IN ({hot_hashes}), sequence(0, {num_salts - 1}), array({member_salt})))"
    if spread_by:
        has_null_key = " OR ".join(f"`{name}` IS NULL" for name in keys)
        salt = f"if({has_null_key}, hash({_format_column_list(spread_by)}), {salt})"

    key_aliases = {name: f"_member_{name}" for name in (*keys, *null_safe)}
    conditions = [
        *(f"`{name}` = `{key_aliases[name]}`" for name in keys),
        *(f"`{name}` <=> `{key_aliases[name]}`" for name in null_safe),
        "_lane = _member_lane",
    ]
    lookup_df = members.selectExpr(
        "*", f"{member_salt} AS _member_lane"
    ).withColumnsRenamed(key_aliases)
    joined_df = rows.selectExpr("*", f"{salt} AS _lane").join(
        lookup_df, F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop("_lane", "_member_lane", *key_aliases.values())


def find_hot_keys(rows: DataFrame, *keys: str) -> list[int]:
    """Return the hashes of keys whose share of the rows exceeds ``HOT_KEY_THRESHOLD``, for use in ``lookup``.

    The result has at most ``1 / HOT_KEY_THRESHOLD`` entries and may include false positives.
    This scans the key columns, so the input should be materialized.
    """
    return (
        rows.select(F.hash(*keys).alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .first()[0]
    )


def salted_lookup(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Detect the hot keys in ``rows`` and run a ``lookup`` that salts them.

    Detection is skipped when ``members`` is small enough to broadcast, since the join then needs no shuffle.
    """
    hot_hashes = [] if _is_broadcastable(members) else find_hot_keys(rows, *keys)
    return lookup(rows, members, keys, null_safe, how, spread_by, hot_hashes)


def lookup_by_range(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    position: str,
    first: str,
    last: str,
) -> DataFrame:
    """Left join each group's summary to its rows whose ``position`` is between ``first`` and ``last``, inclusive.

    The join is salted by position. Each summary is replicated once per block in its range, so a short file
    needs one copy, while a long file is distributed across up to ``SALTS`` tasks.
    """
    start = get_row_block(first)
    blocks = F.when(
        F.col(first) <= F.col(last),
        F.sequence(start, F.least(get_row_block(last), start + (SALTS - 1))),
    )
    key_aliases = {name: f"_summary_{name}" for name in keys}
    replicated_df = summaries.withColumn(
        "_block", F.explode(blocks)
    ).withColumnsRenamed(key_aliases)
    conditions = [
        *(F.col(name) == F.col(key_aliases[name]) for name in keys),
        F.pmod(get_row_block(position), SALTS) == F.pmod("_block", SALTS),
        F.col(position).between(F.col(first), F.col(last)),
    ]
    return rows.join(replicated_df, conditions, "left").drop(
        "_block", *key_aliases.values()
    )


def semi_join_batch(
    stored_df: DataFrame, batch: WriteResult, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys occur in the batch.

    The keys of a small batch are broadcast, so the stored table is scanned but not shuffled.
    For a larger batch, only the rows that pass its Bloom filter are shuffled and compared.
    Predicate pushdown skips row groups outside the batch's key range.
    """
    for name in batch.ranges.keys() & keys:
        low, high = (
            instant(bound) if isinstance(bound, datetime) else bound
            for bound in batch.ranges[name]
        )
        stored_df = stored_df.where(F.col(name).between(low, high))
    keys_df = batch.rows.select(*keys)
    if batch.count <= BROADCAST_KEYS:
        return lookup(stored_df, F.broadcast(keys_df), keys, how="left_semi")
    return lookup(
        _join_bloom_filter(stored_df, keys_df, "left_semi"),
        keys_df.distinct(),
        keys,
        how="left_semi",
    )


def anti_join_batch(
    stored_df: DataFrame, batch: WriteResult, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys do not occur in the batch.

    For a large batch, only the rows that pass its Bloom filter are shuffled.
    """
    keys_df = batch.rows.select(*keys)
    if batch.count <= BROADCAST_KEYS:
        return lookup(stored_df, F.broadcast(keys_df), keys, how="left_anti")
    false_positives_df = lookup(
        _join_bloom_filter(stored_df, keys_df, "left_semi"),
        keys_df.distinct(),
        keys,
        how="left_anti",
    )
    return _join_bloom_filter(stored_df, keys_df, "left_anti").unionByName(
        false_positives_df
    )


def find_new_rows(
    stored_df: DataFrame, batch: WriteResult, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not stored yet."""
    existing_keys_df = stored_df.select(*keys)
    if batch.count <= BROADCAST_KEYS:
        existing_keys_df = semi_join_batch(existing_keys_df, batch, keys)
    return batch.rows.join(existing_keys_df.distinct(), list(keys), "left_anti")


def _join_bloom_filter(stored_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join rows to a Bloom filter built from ``keys``, which gives few false positives and no false negatives."""
    # Cast to matching types, since equal values of different types can hash differently.
    cast_keys = (
        f"try_cast(`{name}` AS {stored_df.schema[name].dataType.simpleString()})"
        for name in keys.columns
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return stored_df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def _is_broadcastable(members: DataFrame) -> bool:
    threshold = (
        members.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    # Reserve half the threshold for the salt column that lookup adds to each row.
    return (
        2 * members._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
