"""Tests that sequence packing places each token exactly once, keeps padding low and selects capacities by cost."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.llm import packing, queries
from spinledger.llm.packing import CAPACITIES, pack_best_fit, plan_packing, pack_tokens
from spinledger.llm.vocabularies import resolve_tokenizer_path
from spinledger.runtime.frames import create_literal_df
from tests.llm.corpus import BLANK_ROWS, documents, generate_text
from tests.support.rows import assert_rows


def lengths(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("id", "total", "shard", "capacity"), F.lit("mine")
    )
    return create_literal_df(spark, rows, "doc_id bigint, n_tokens bigint").withColumns(
        conflicting_columns
    )


def test_best_fit_selects_tightest_bin_and_downsizes_bins():
    placements, bins = pack_best_fit([12, 9, 8, 3, 3, 3, 3], {5: 8, 20: 20})
    assert placements == [(0, 0), (1, 0), (0, 12), (1, 9), (1, 12), (1, 15), (2, 0)]
    assert bins == [(20, 20), (18, 20), (3, 5)]
    assert pack_best_fit([11, 11, 11], {12: 15, 20: 20})[1] == [(11, 12)] * 3


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([4] * 4, {8: 8, 16: 20})[1] == [(8, 8), (8, 8)]
    assert pack_best_fit([4] * 4, {8: 12, 16: 20})[1] == [(16, 16)]


@given(st.lists(st.integers(1, 20)), st.tuples(*[st.integers(1, 30)] * 3))
def test_best_fit_matches_brute_force(chunk_sizes, bin_costs):
    costs = dict(zip((5, 12, 20), bin_costs, strict=True))

    def select_capacity(min_capacity, available_tokens):
        return min(
            (costs[size] / min(size, available_tokens), size)
            for size in costs
            if size >= min_capacity
        )[1]

    capacities, loads, placements = [], [], []
    for i, chunk_size in enumerate(chunk_sizes):
        candidates = [
            (size - loads[bin_id], bin_id)
            for bin_id, size in enumerate(capacities)
            if size - loads[bin_id] >= chunk_size
        ]
        best_bin = min(candidates)[1] if candidates else len(capacities)
        if not candidates:
            capacities.append(select_capacity(chunk_size, sum(chunk_sizes[i:])))
            loads.append(0)
        placements.append((best_bin, loads[best_bin]))
        loads[best_bin] += chunk_size
    assert pack_best_fit(chunk_sizes, costs) == (
        placements,
        [(load, select_capacity(load, load)) for load in loads],
    )


def test_planned_token_counts_match_tokenizer(spark, tmp_path):
    rows = [
        *BLANK_ROWS,
        (None, "No id."),
        (1, generate_text(1, 20_000)),
        *((n, generate_text(n, 300)) for n in range(2, 30)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    )
    token_counts_df = (
        queries.packing_plan(spark, str(tmp_path)).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows(
        token_counts_df,
        [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows],
    )


def test_every_token_is_placed_once_with_little_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 400)
    rng = Random(0)
    rows = [(n, int(rng.lognormvariate(6.5, 1)) + 1) for n in range(2000)]
    rows += [
        (-1, 8192),
        (-2, 8193),
        (-3, 100_000),
        (None, 70),
        (None, 70),
        *[(7, 300)] * 1000,
    ]
    plan_rows = plan_packing(
        lengths(spark, [*rows, (-4, 0), (-5, None), (-6, -3)])
    ).collect()
    assert {row.doc_id for row in plan_rows if row.sequence_id is None} == {-4, -5, -6}

    assigned_rows = [row for row in plan_rows if row.sequence_id is not None]
    expected_chunks = [
        (doc_id, start // 8192, start, min(total - start, 8192))
        for doc_id, total in rows
        for start in range(0, total, 8192)
    ]
    assert Counter(row[:4] for row in assigned_rows) == Counter(expected_chunks)
    assert max(Counter(row.sequence_id >> 32 for row in assigned_rows).values()) < 500
    sequences = defaultdict(list)
    for row in sorted(assigned_rows, key=lambda row: row.sequence_offset):
        sequences[row.sequence_id, row.sequence_tokens, row.capacity].append(row)
    for (_, n_tokens, capacity), chunks in sequences.items():
        assert [*(row.sequence_offset for row in chunks), n_tokens] == [
            0,
            *accumulate(row.n_tokens for row in chunks),
        ]
        assert capacity == min(size for size in CAPACITIES if size >= n_tokens)
    assert sum(n_tokens for _, n_tokens, _ in sequences) > 0.98 * sum(
        capacity for *_, capacity in sequences
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(n, 700 + n % 3) for n in range(200)]
    assert_rows(
        plan_packing(lengths(spark, rows)),
        plan_packing(lengths(spark, rows[::-1])).collect(),
    )


def test_packed_sequences_preserve_tokens_and_match_plan(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 80)
    rng = Random(1)
    rows = [(n, rng.choices(range(1000), k=rng.randint(1, 90))) for n in range(200)]
    rows += [
        rows[0],
        (0, rows[0][1][::-1]),
        (None, [5, None, 6]),
        (-1, None),
        (-2, []),
        (-3, list(range(5000))),
    ]
    conflicting_columns = dict.fromkeys(
        ("id", "tokens", "input_ids", "shard"), F.lit("mine")
    )
    encoded_df = create_literal_df(
        spark, rows, "doc_id bigint, ids array<int>"
    ).withColumns(conflicting_columns)

    actual_chunks, placements = [], []
    for row in pack_tokens(encoded_df, padding=-1, capacities=(16, 64)).collect():
        assert row.input_ids[row.n_tokens :] == [-1] * (
            len(row.input_ids) - sum(row.lengths)
        )
        for doc_id, start, length, end in zip(
            row["keys"], row.token_starts, row.lengths, accumulate(row.lengths)
        ):
            actual_chunks.append((doc_id, start, *row.input_ids[end - length : end]))
            placements.append(
                (doc_id, start, row.sequence_id, end - length, len(row.input_ids))
            )
    documents = [
        (doc_id, [token for token in ids or () if token is not None])
        for doc_id, ids in rows
    ]
    expected_chunks = [
        (doc_id, offset, *ids[offset : offset + 64])
        for doc_id, ids in documents
        for offset in range(0, len(ids), 64)
    ]
    assert Counter(actual_chunks) == Counter(expected_chunks)
    plan_df = plan_packing(
        lengths(spark, [(doc_id, len(ids)) for doc_id, ids in documents]), (16, 64)
    ).where("n_tokens > 0")
    assert_rows(
        plan_df.select(
            "doc_id", "token_start", "sequence_id", "sequence_offset", "capacity"
        ),
        placements,
    )


def test_empty_input(spark):
    assert (
        pack_tokens(
            create_literal_df(spark, [], "doc_id bigint, ids array<int>"), padding=0
        ).collect()
        == []
    )
    assert (
        plan_packing(lengths(spark, [])).select("doc_id", "sequence_id").collect() == []
    )
