"""Cluster near duplicates from candidate blocks without materializing a row per link.

Exact duplicates are first collapsed into one *item*. The calling operator assigns items to blocks so that similar
items share a block. Large blocks are split into slices, and each pair of slices forms a *tile* of bounded size that
one task compares. A tile emits a spanning forest and a link count per item, so its output is linear in its size.

Counting links requires every tile, but clustering alone does not. In that case adjacent slices are compared first,
which connects most of a group of near duplicates. Only items outside a block's largest cluster are then compared
with all the others.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import flag_run_starts
from spinledger.operators.components import connected_components, find_component_roots
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize, write_with_metrics
from spinledger.runtime.session import register_package_by_value, task_count

# Target number of items per slice. A slice holds fewer if their total weight would exceed MAX_SLICE_WEIGHT.
SLICE_ITEMS = 1024
MAX_SLICE_WEIGHT = 1 << 20

_TILE_KEYS = ("block", "low", "high")
_LINK_SCHEMA = "item bigint, node bigint, root bigint, n_links bigint"

# Takes a tile and the row indices of its two slices, which may be the same. Returns the endpoints of the links
# that belong to this block: a link whose items share several blocks must be reported by exactly one of them.
CompareFn = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def deduplicate_by_digest(rows: DataFrame, *content: str) -> DataFrame:
    """Return one row per non-null ``digest``: a unique ``item``, the minimum ``id`` as ``node``, and ``copies``."""
    aggregations = [
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in content],
    ]
    items = rows.where("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    return materialize(items.withColumn("item", F.monotonically_increasing_id()))


def link_blocks(
    assignments: DataFrame,
    items: DataFrame,
    compare: CompareFn,
    ratio: Fraction = Fraction(1),
    count_links: bool = True,
) -> DataFrame:
    """Link similar items within each block. Disabling ``count_links`` gives the same clusters but undercounts links.

    ``assignments`` has ``block``, ``item`` and ``weight``, the number of values in the item. ``items`` has ``item``,
    ``node`` and ``copies``. Other columns of both are passed to ``compare``. ``assignments`` is read more than once.

    Any match of an item has at least ``ratio`` times its weight, so the item is pruned from blocks whose other items
    weigh less than that in total. This avoids replicating a large document to the block of every text it quotes.
    """
    block_stats = assignments.groupBy("block").agg(
        _slice_count().alias("slices"), F.sum("weight").alias("total")
    )
    slice_assignments = (
        salted_lookup(assignments, block_stats, ["block"], ["item"], "inner")
        .where(
            f"(total - weight) * {ratio.denominator} >= bigint(weight) * {ratio.numerator}"
        )
        .withColumn("slice", F.expr("pmod(xxhash64(item, block), slices)"))
    )

    def link_slices(df: DataFrame, low_expr: str, high_expr: str) -> DataFrame:
        """Compare each slice with the slices from ``low_expr`` to ``high_expr``, inclusive."""
        with_bounds = df.selectExpr(
            *assignments.drop("weight").columns,
            "slice",
            f"{low_expr} AS low",
            f"{high_expr} AS high",
        )
        return _compare_tiles(with_bounds.join(items, "item"), compare)

    if count_links:
        return link_slices(slice_assignments, "0", "slices - 1")
    links = link_slices(
        slice_assignments, "greatest(slice - 1, 0)", "least(slice + 1, slices - 1)"
    )
    pending = write_with_metrics(slice_assignments.where("slices > 2"))
    if not pending.count:
        return links
    reassigned = _split_off_unmerged_items(
        pending.rows.join(items.select("item", "node"), "item"), links
    )
    return links.union(
        link_slices(
            reassigned, "if(slice < slices, slices, 0)", "slices + more_slices - 1"
        )
    )


def with_components(
    rows: DataFrame, items: DataFrame, links: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to the materialized ``rows``. Rows with a null digest are singletons."""
    link_counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("node", "root"))
    clusters = (
        items.join(link_counts, "item", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(root, node) AS component_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    singleton_defaults = {
        "component_id": F.coalesce("component_id", "id"),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return salted_lookup(rows, clusters, ["digest"], spread_by).withColumns(
        singleton_defaults
    )


def _slice_count() -> Column:
    return F.ceil(
        F.sum(F.greatest("weight", F.lit(MAX_SLICE_WEIGHT // SLICE_ITEMS)))
        / MAX_SLICE_WEIGHT
    )


def _split_off_unmerged_items(
    slice_assignments: DataFrame, links: DataFrame
) -> DataFrame:
    """Move items outside their block's current largest cluster into ``more_slices`` new trailing slices.

    Blocks with no such items are dropped.
    """
    roots = connected_components(links.select("node", "root"))
    with_roots = materialize(
        slice_assignments.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    cluster_sizes = with_roots.groupBy("block", "root").count()
    largest = cluster_sizes.groupBy("block").agg(
        F.expr("max_by(root, struct(count, root)) AS largest")
    )
    with_largest = salted_lookup(with_roots, materialize(largest), ["block"], ["item"])
    extra_slices = (
        with_largest.where("root != largest")
        .groupBy("block")
        .agg(_slice_count().alias("more_slices"))
    )
    slice_expr = (
        "if(root = largest, slice, slices + pmod(xxhash64(item, block), more_slices))"
    )
    return salted_lookup(
        with_largest, materialize(extra_slices), ["block"], ["item"], "inner"
    ).withColumn("slice", F.expr(slice_expr))


def _compare_tiles(slice_assignments: DataFrame, compare: CompareFn) -> DataFrame:
    """Replicate each item to the tiles pairing its ``slice`` with slices ``low`` to ``high``, and find their links."""
    register_package_by_value()
    tiles = (
        slice_assignments.withColumn("other", F.explode(F.sequence("low", "high")))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("other")
    )
    partitioned = tiles.repartition(
        task_count(slice_assignments.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    return materialize(
        partitioned.mapInArrow(partial(_link_tiles, compare=compare), _LINK_SCHEMA)
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], compare: CompareFn
) -> Iterator[pa.RecordBatch]:
    for (_, low, high), parts in groupby(
        _split_batches_by_tile(batches), lambda part: part[0]
    ):
        tile = pa.concat_batches([rows for _, rows in parts])
        slices, nodes, copies = (
            tile[name].to_numpy() for name in ("slice", "node", "copies")
        )
        low_rows = np.flatnonzero(slices == low)
        high_rows = np.flatnonzero(slices == high)
        if not (len(low_rows) and len(high_rows)):
            continue
        left, right = compare(tile, low_rows, high_rows)
        if low == high:
            left, right = left[left < right], right[left < right]
        if len(left):
            link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
                right, copies[left], len(tile)
            )
            roots = nodes[find_component_roots(left, right, len(tile))]
            columns = {
                "item": tile["item"],
                "node": nodes,
                "root": roots,
                "n_links": link_counts.astype(np.int64),
            }
            yield pa.record_batch(columns).filter(link_counts > 0)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile boundaries. Most tiles are too small to justify a grouped UDF call each."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _TILE_KEYS]
        starts = np.flatnonzero(np.any([flag_run_starts(key) for key in keys], axis=0))
        for start, end in pairwise([*starts, len(batch)]):
            yield tuple(key[start] for key in keys), batch.slice(start, end - start)
