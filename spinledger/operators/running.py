"""Prefix scans (running totals and forward fills) over groups of any size.

A plain window processes an entire group in one task. Here each group is split into blocks of consecutive rows.
Each block is scanned independently, then combined with the aggregate of the preceding blocks, which needs
only one row per block. ``block`` must be non-decreasing along ``order``, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192


def get_row_block(position: str) -> Column:
    """Return the block index for a row or line number."""
    return F.floor(F.col(position) / ROWS_PER_BLOCK)


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column, **values: Column
) -> DataFrame:
    """Add a per-group cumulative sum of each named value, including the current row. Values must not be null."""
    return _prefix_scan(
        rows,
        keys,
        order,
        block,
        values,
        F.sum,
        F.sum,
        lambda local, carry: local + F.ifnull(carry, F.lit(0)),
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column, **values: Column
) -> DataFrame:
    """Add a column for each named value, filling nulls with the last preceding non-null value in the group."""

    def get_last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col(order)))

    return _prefix_scan(
        rows,
        keys,
        order,
        block,
        values,
        lambda name: F.last(name, True),
        get_last_non_null,
        F.ifnull,
    )


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    values: dict[str, Column],
    window_fn: Callable[[str], Column],
    block_agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    carry_cols = {name: f"_earlier_{name}" for name in values}
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tagged_df = rows.withColumns({"_block": block, **values})
    carry_df = (
        tagged_df.groupBy(*block_keys)
        .agg(*[block_agg_fn(name).alias(name) for name in values])
        .select(
            *block_keys,
            *[
                window_fn(name).over(prior_blocks_window).alias(carry_cols[name])
                for name in values
            ],
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    return (
        tagged_df.withColumns(
            {name: window_fn(name).over(running_window) for name in values}
        )
        .join(carry_df, block_keys, "left")
        .withColumns(
            {name: combine_fn(F.col(name), F.col(carry_cols[name])) for name in values}
        )
        .drop("_block", *carry_cols.values())
    )
