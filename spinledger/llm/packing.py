"""Pack documents into training sequences of several allowed lengths, using variable-sized best-fit bin packing.

A document is split only if it exceeds the largest capacity. The pieces are hash-partitioned into shards of bounded
size, and each shard is packed in decreasing order of length. Each piece goes into the open sequence, of any capacity,
that it leaves with the least free space. If it fits in none, a new sequence is opened with the capacity that costs
least per token. Finally, each sequence is shrunk to the cheapest capacity that holds its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spinledger.llm.batches import to_list_array, lengths_to_offsets, flag_run_starts
from spinledger.runtime.scratch import WriteResult, materialize, write_with_metrics
from spinledger.runtime.session import register_package_by_value

CAPACITIES = (512, 1024, 2048, 4096, 8192)

# Target pieces per shard, so the shard count scales with the corpus. Smaller shards leave more sequences underfilled.
SHARD_PIECES = 4096

_PIECE_COLUMNS = ("id", "piece_no", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_offset", "sequence_tokens", "capacity")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids array<int>, "
    "keys array<bigint>, token_starts array<bigint>, lengths array<bigint>"
)


def training_cost(capacity: int) -> float:
    """Estimate a sequence's training cost in tokens: fixed overhead, length, and a quadratic attention term."""
    return 256 + capacity + capacity**2 / 65536


def plan_packing(
    documents: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    key: str = "doc_id",
    length: str = "n_tokens",
) -> DataFrame:
    """Return a packing plan with one row per piece, using the token counts in the ``length`` column.

    Piece ``piece_no`` of document ``key`` covers ``n_tokens`` tokens starting at ``token_start``. It is placed at
    ``sequence_offset`` in sequence ``sequence_id``, which holds ``sequence_tokens`` and is padded to ``capacity``.

    A document with a null, zero or negative length gets one row with no tokens and no sequence. Duplicate rows and
    rows with a null key are all packed. Length ties are broken by key, so the plan is independent of input order
    unless a key is so skewed that its rows must be salted across shards. Long documents are split, never truncated.
    Other columns are ignored, and empty input returns an empty plan.
    """
    costs = _compute_capacity_costs(capacities, cost)
    pieces = write_with_metrics(
        _split_documents(documents, key, F.col(length), max(costs))
    )
    schema = ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS + _PLACEMENT_COLUMNS)
    plan = _group_into_shards(pieces).applyInArrow(
        lambda table: _pack_shard(table, costs), schema
    )
    empty_pieces = pieces.rows.where("n_tokens = 0").select(*_PIECE_COLUMNS)
    return plan.unionByName(empty_pieces, allowMissingColumns=True).withColumnRenamed(
        "id", key
    )


def pack_tokens(
    documents: DataFrame,
    padding: int,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    key: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Pack token ``ids`` into training-ready sequences, one per row, using the same layout as ``plan_packing``.

    ``input_ids`` holds the sequence's ``n_tokens`` tokens, padded to capacity with ``padding``. ``keys``,
    ``token_starts`` and ``lengths`` give the source and length of each piece, as needed to build an attention mask.
    Tokens are shuffled along with their pieces, which avoids joining the plan back to the documents.

    Documents with null or empty ids are skipped, and null tokens are dropped. Long documents are split, never
    truncated. Duplicate rows and rows with a null key are all packed, and ties are broken as in ``plan_packing``.
    Other columns are ignored, and empty input returns no sequences.
    """
    costs = _compute_capacity_costs(capacities, cost)
    tokens = F.array_compact(F.col(ids).cast("array<int>")).alias("tokens")
    exploded = _split_documents(
        documents.select(F.col(key).alias("id"), tokens),
        "id",
        F.size("tokens"),
        max(costs),
        "tokens",
    )
    pieces = write_with_metrics(
        exploded.withColumn(
            "tokens", F.expr("slice(tokens, int(token_start) + 1, int(n_tokens))")
        )
    )
    return _group_into_shards(pieces).applyInArrow(
        lambda table: _fill_sequences(_pack_shard(table, costs), padding),
        _SEQUENCE_SCHEMA,
    )


def _compute_capacity_costs(
    capacities: Sequence[int], cost: Callable[[int], float]
) -> dict[int, float]:
    if not capacities or min(capacities) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    return {capacity: cost(capacity) for capacity in sorted(capacities)}


def _split_documents(
    documents: DataFrame, key: str, length: Column, longest: int, *extra_columns: str
) -> DataFrame:
    """Split documents into pieces of at most ``longest`` tokens. Indistinguishable pieces share a ``lot`` hash."""
    totals = documents.select(
        F.col(key).cast("bigint").alias("id"),
        F.greatest(length.cast("bigint"), F.lit(0)).alias("total"),
        *extra_columns,
    )
    return totals.selectExpr(
        "*", f"explode(sequence(0, greatest(total - 1, 0), {longest})) AS token_start"
    ).selectExpr(
        "id",
        f"token_start div {longest} AS piece_no",
        "token_start",
        f"least(total - token_start, {longest}) AS n_tokens",
        "xxhash64(id, total, token_start) AS lot",
        "monotonically_increasing_id() AS slot",
        *extra_columns,
    )


def _group_into_shards(pieces: WriteResult) -> GroupedData:
    """Hash-partition non-empty pieces into shards by ``lot``, salting hot keys per row to avoid skew."""
    register_package_by_value()
    non_empty = pieces.rows.where("n_tokens > 0")
    hot_keys = materialize(
        non_empty.groupBy("lot").count().where(F.col("count") > SHARD_PIECES // 8)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("slot"))
    shard = F.pmod(F.xxhash64("lot", salt), max(ceil(pieces.count / SHARD_PIECES), 1))
    return (
        non_empty.join(hot_keys, "lot", "left")
        .withColumn("shard", shard)
        .drop("lot", "slot", "count")
        .groupBy("shard")
    )


def pack_best_fit(
    lengths: Sequence[int], costs: dict[int, float]
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pack lengths in the given order. Return ``(bin, offset)`` per item and ``(token count, capacity)`` per bin."""
    placements, bin_loads = [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = _select_capacity(costs, length, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return placements, [
        (load, _select_capacity(costs, load, load)) for load in bin_loads
    ]


def _select_capacity(
    costs: dict[int, float], min_capacity: int, available_tokens: int
) -> int:
    """Return the capacity of at least ``min_capacity`` that costs least per token, given ``available_tokens``."""
    return min(
        (size for size in costs if size >= min_capacity),
        key=lambda size: costs[size] / min(size, available_tokens),
    )


def _pack_shard(pieces: pa.Table, costs: dict[int, float]) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("id", "ascending"), ("piece_no", "ascending")]
    )
    placements, bins = pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    bin_ids, offsets = np.array(placements).T
    placement_arrays = (
        pieces["shard"].to_numpy() << 32 | bin_ids,
        offsets,
        *np.array(bins)[bin_ids].T,
    )
    pieces = pieces.drop_columns("shard")
    return pa.table(
        [*pieces.columns, *placement_arrays],
        [*pieces.column_names, *_PLACEMENT_COLUMNS],
    )


def _fill_sequences(plan: pa.Table, padding: int) -> pa.Table:
    plan = plan.sort_by(
        [("sequence_id", "ascending"), ("sequence_offset", "ascending")]
    )
    sequence_ids, offsets, token_counts, capacities = (
        plan[name].to_numpy() for name in _PLACEMENT_COLUMNS
    )
    is_first_piece = flag_run_starts(sequence_ids)
    sequence_bounds = lengths_to_offsets(capacities[is_first_piece])
    input_ids = np.full(sequence_bounds[-1], padding, np.int32)
    for start, tokens in zip(
        sequence_bounds[np.cumsum(is_first_piece) - 1] + offsets,
        plan["tokens"],
        strict=True,
    ):
        input_ids[start : start + len(tokens)] = tokens.values.to_numpy()

    row_offsets = np.append(np.flatnonzero(is_first_piece), len(plan))
    source_columns = {
        "keys": "id",
        "token_starts": "token_start",
        "lengths": "n_tokens",
    }
    return pa.table(
        {
            "sequence_id": sequence_ids[is_first_piece],
            "n_tokens": token_counts[is_first_piece],
            "input_ids": to_list_array(input_ids, sequence_bounds),
        }
        | {
            name: to_list_array(plan[column].combine_chunks(), row_offsets)
            for name, column in source_columns.items()
        }
    )
