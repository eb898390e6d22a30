"""Test conversation repair against the reference implementation, using synthetic turns."""

import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.llm import conversations, transfers
from spinledger.llm.conversations import repair_conversations, build_repair_report
from spinledger.llm.re_pair import re_pair
from spinledger.runtime.frames import create_literal_df
from tests.llm import by_hand
from tests.support.rows import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = (
    "conversation",
    "segment",
    "rows",
    "lot",
    "stride",
    "part",
    "cost",
    "messages",
    "echo",
)


def make_turns_df(spark, rows):
    return (
        create_literal_df(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def generate_turns(seed, count, longest):
    rng = Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "\xa0",
        "cut off",
        "Again.",
        "Why? \n",
        "é🙂!",
        ".",
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, turn + 3]),
            rng.choice(roles) if rng.random() < 0.4 else roles[turn % 2],
            rng.choice(edge_case_texts) if rng.random() < 0.4 else f"Turn {turn}.",
        )
        for conv_id in [None, *range(count)]
        for turn in range(rng.randint(1, longest))
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, 3)
    expansions = [[0], [1], [2]]
    for first, second in rules:
        expansions.append(expansions[first] + expansions[second])
    assert [
        [terminal for symbol in symbols for terminal in expansions[symbol]]
        for symbols in compressed
    ] == sequences
    assert (
        max(
            Counter(
                pair for symbols in compressed for pair in pairwise(symbols)
            ).values(),
            default=1,
        )
        == 1
    )


def test_re_pair_shares_rules_across_conversations():
    rules, _ = re_pair([[0, 1] * length for length in range(1, 200)], 2)
    assert len(rules) < 150


def test_repair_matches_reference_for_all_short_sequences():
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    sequences = [
        "".join(symbols)
        for length in range(1, 5)
        for symbols in product(transfers.TURN_SYMBOLS, repeat=length)
    ]
    for symbols, matrix in zip(
        sequences, transfers.build_transition_matrices(sequences), strict=True
    ):
        rows = [(0, roles[symbol.lower()], "") for symbol in symbols]
        faults = [
            "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        assert (
            transfers.get_min_cost_path(matrix, transfers.START, transfers.END)
            == by_hand.find_min_cost_repair(rows, faults)[:2]
        )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi, how can I"),
        (1, 3, "assistant", " "),
        (1, 6, "user", "Bye!"),
        (1, 7, "assistant", "Bye!"),
        (1, 8, "user", "Wait."),
    ]
    messages = [
        ("system", "Be brief.", 0),
        ("user", "Hello?", 1),
        ("assistant", "Hi, how can I", 2),
        ("user", "Bye!", 6),
        ("assistant", "Bye!", 7),
        ("user", "Wait.", 8),
        ("assistant", "", None),
    ]
    assert_rows(
        repair_conversations(make_turns_df(spark, rows)),
        [(1, None, messages, 2, 1, 1, 1, 2, 11, "KKDRDKKKI")],
    )


@pytest.mark.parametrize(
    ("turns", "size"),
    [(1024, 1 << 20), (5, 1 << 20), (1024, 1)],
    ids=["whole", "cut", "single"],
)
def test_report_is_independent_of_segment_boundaries(spark, monkeypatch, turns, size):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", turns)
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", size)
    rows = generate_turns(seed=turns, count=150, longest=25)
    rows += rows[:40] + [(900, 0, "user", "long " * 300_000), (901, None, None, None)]
    assert_rows(
        build_repair_report(repair_conversations(make_turns_df(spark, rows))),
        by_hand.expected_repair_report(rows),
    )


def test_skewed_conversation_is_repaired_in_bounded_parts(spark):
    turns_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS conv_id",
        "if(id < 9000, 0, id) AS turn",
        "if(hash(id) % 5 = 0 OR id % 2 = 0, 'user', 'assistant') AS role",
        "if(id < 9000, 'The same.', concat('Turn ', id, '.')) AS text",
    )
    parts = (
        repair_conversations(turns_df).where("conv_id = -1").orderBy("part").collect()
    )
    assert [part.part for part in parts] == list(range(len(parts))) and len(parts) >= 10
    assert (
        max(len(part.audit.replace("I", "")) for part in parts)
        <= conversations.SEGMENT_TURNS
    )
    assert re.fullmatch(
        "(ua)+", "".join(message.role[0] for part in parts for message in part.messages)
    )
    assert sum(part.duplicate for part in parts) == 3000 - 2


def test_gap_count_is_null_on_bigint_overflow(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert_rows(
        repair_conversations(make_turns_df(spark, rows)).select("gaps", "audit"),
        [(None, "KK")],
    )


def test_handles_empty_input_and_custom_column_names(spark):
    assert (
        build_repair_report(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
    turns_df = create_literal_df(
        spark, [("a", 1, "user", "Hi.")], "chat string, n int, who string, said string"
    )
    report_df = build_repair_report(
        repair_conversations(turns_df, "chat", "n", "who", "said"), "chat"
    )
    assert_rows(report_df.select("chat", "audit"), [("a", "KI")])
