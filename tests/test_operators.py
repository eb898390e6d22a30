"""Test the operators against plain Python, with block, batch and page sizes small enough to exercise boundaries."""

import re
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.operators import components, grids, lookups, patterns
from spinledger.operators.constraints import violations
from spinledger.operators.numbering import number_rows
from spinledger.operators.running import (
    ROWS_PER_BLOCK,
    forward_fill,
    with_running_total,
)
from spinledger.operators.versions import (
    first_per_key,
    latest_per_key,
    latest_with_count,
)
from spinledger.operators.windows import split_date_ranges, split_timestamp_ranges
from spinledger.runtime.frames import create_literal_df
from spinledger.runtime.scratch import write_with_metrics
from tests.support.rows import assert_rows, table, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_deduplication_keeps_one_version_per_key(spark):
    df = create_literal_df(
        spark, [(1, 1), (1, None), (1, 2), (None, 5), (None, 4)], "key int, at int"
    )
    assert_rows(latest_per_key(df, ["key"], ["at"]), [(1, 2), (None, 5)])
    assert_rows(
        latest_per_key(df, ["key"], ["at"], nulls_win=True), [(1, None), (None, 5)]
    )
    assert_rows(first_per_key(df, ["key"], ["at"]), [(1, 1), (None, 4)])
    assert_rows(latest_with_count(df, ["key"], ["at"]), [(1, 2, 3), (None, 5, 2)])


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_contiguous_across_partitions(spark, configure, size):
    configure(NO_COALESCE_CONF)
    codes = ["🙂", "～", None, *(f"code {n}" for n in range(size))][:size]
    numbered_df = number_rows(
        create_literal_df(spark, list(zip(codes)), "code string"), "no", "code"
    )
    assert_rows(
        numbered_df, enumerate(sorted(codes, key=lambda code: (code is None, code)), 1)
    )


def test_forward_fill_and_running_total_cross_block_boundaries(spark):
    rng = Random(1)
    value_by_position = {
        pos: rng.choice([None] * 9 + [pos])
        for pos in sorted(rng.sample(range(-50, 400), 200))
    }
    df = create_literal_df(
        spark,
        [(key, *item) for key in "ab" for item in value_by_position.items()],
        "key string, at int, mark int",
    )
    scan_args = (df, ["key"], "at", F.floor(F.col("at") / 10))
    filled_values = list(
        accumulate(value_by_position.values(), lambda acc, x: acc if x is None else x)
    )
    for result_df, expected in [
        (forward_fill(*scan_args, mark=F.col("mark")), filled_values),
        (
            with_running_total(*scan_args, mark=F.col("at")),
            list(accumulate(value_by_position)),
        ),
    ]:
        assert_rows(
            result_df,
            [
                (key, *row)
                for key in "ab"
                for row in zip(value_by_position, expected, strict=True)
            ],
        )


@pytest.mark.parametrize("broadcast_up_to", ["10MB", "-1"])
def test_lookup_matches_nulls_only_on_null_safe_keys(spark, configure, broadcast_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    df = create_literal_df(
        spark,
        [(1, "a", None), (2, None, None), (3, "a", "x")],
        "id int, kind string, brand string",
    )
    lookup_rows = [("a", None, 10), ("a", None, 11), (None, None, 12)]
    lookup_df = create_literal_df(
        spark, lookup_rows, "kind string, brand string, no int"
    )
    joined_df = lookups.lookup(
        df, lookup_df, ["kind"], null_safe=["brand"], spread_by=["id"]
    )
    assert_rows(joined_df.select("id", "no"), [(1, 10), (1, 11), (2, None), (3, None)])


def test_lookup_matches_int_and_bigint_keys(spark):
    lookup_df = spark.sql(
        "VALUES (1L, 'found'), (3000000000L, 'too wide') AS members (id, name)"
    )
    assert_rows(
        lookups.lookup(spark.sql("SELECT 1 AS id"), lookup_df, ["id"]), [(1, "found")]
    )


@pytest.mark.parametrize("salts", [2, 4096])
def test_range_lookup_matches_each_row_in_range_once(spark, monkeypatch, salts):
    monkeypatch.setattr(lookups, "SALTS", salts)
    ranges = {
        "long": (-ROWS_PER_BLOCK, 5 * ROWS_PER_BLOCK),
        "short": (0, 0),
        "none": (9, -9),
    }
    positions = [
        (file, i * ROWS_PER_BLOCK // 2) for file in ranges for i in range(-4, 14)
    ]
    ranges_df = create_literal_df(
        spark,
        [(file, *bounds) for file, bounds in ranges.items()],
        "file string, low int, high int",
    )
    df = create_literal_df(spark, positions, "file string, at int")
    joined_df = lookups.lookup_by_range(df, ranges_df, ["file"], "at", "low", "high")
    expected = [
        (file, pos, ranges[file][0] <= pos <= ranges[file][1])
        for file, pos in positions
    ]
    assert_rows(joined_df.select("file", "at", F.isnotnull("low")), expected)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_batch_joins_find_existing_and_new_rows_with_or_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(lookups, "BROADCAST_KEYS", broadcast_keys)
    existing_df = create_literal_df(spark, [(1,), (2,), (2,), (3,), (9,)], "id int")
    batch = write_with_metrics(
        create_literal_df(spark, [(2,), (2,), (4,)], "id int"), range_of="id"
    )
    assert_rows(lookups.semi_join_batch(existing_df, batch, ["id"]), [(2,), (2,)])
    assert_rows(lookups.find_new_rows(existing_df, batch, ["id"]), [(4,)])
    assert_rows(
        lookups.semi_join_batch(
            existing_df,
            write_with_metrics(existing_df.where("id < 0"), range_of="id"),
            ["id"],
        ),
        [],
    )


@pytest.mark.parametrize("per_pass", [2, 256])
def test_patterns_are_tried_in_order_over_any_number_of_passes(
    spark, monkeypatch, per_pass
):
    monkeypatch.setattr(patterns, "PATTERNS_PER_PASS", per_pass)
    rule_rows = [
        (None, ""),
        (1, "^a"),
        (2, "b|c"),
        (3, "'\\$\\{x}"),
        (4, "c$"),
        (0, "("),
        (0, "[[:alpha:]]"),
        (0, None),
    ]
    rules_df = create_literal_df(spark, rule_rows, "rank int, pattern string")
    df = create_literal_df(
        spark, [("abc",), ("c",), ("'${x}",), ("A",), (None,)], "text string"
    )
    match_args = (df, "text", rules_df, "pattern", ["rank"], "rule")
    expected_first = [
        ("abc", "^a"),
        ("c", "b|c"),
        ("'${x}", "'\\$\\{x}"),
        ("A", ""),
        (None, None),
    ]
    assert_rows(
        patterns.with_first_match(*match_args).select("text", "rule.pattern"),
        expected_first,
    )
    expected_all = [
        ("abc", [1, 2, 4, None]),
        ("c", [2, 4, None]),
        ("'${x}", [3, None]),
        ("A", [None]),
        (None, []),
    ]
    assert_rows(
        patterns.with_all_matches(*match_args).select("text", "rule.rank"), expected_all
    )


expressions = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "ba ",
            ".",
            r"\b",
            r"\.",
            r"\|",
            r"\\",
            "[a|]",
            "[^]a]",
            r"\x61",
            "^",
            "$",
            "]",
        ]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}|{}", "({}){}", "({})?{}", "{}a*{}", "{}b{{0,2}}{}", "{}a+?{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    pattern=expressions,
    texts=st.lists(st.text("ab .|\\]", max_size=6), min_size=8, max_size=8),
)
def test_literal_prefilter_has_no_false_negatives(pattern, texts):
    literals = patterns.telltale_words(pattern) or [""]
    assert all(
        any(literal in text for literal in literals)
        for text in texts
        if re.search(pattern, text)
    )


def test_extracts_prefilter_literals_only_from_supported_patterns():
    assert patterns.telltale_words(r"\baguas?\b|pro-?labore|guia [0-9]{2}") == [
        "agua",
        "labore",
        "guia ",
    ]
    assert not any(
        map(
            patterns.telltale_words,
            ["(?i)luz", r"\Qa|b\E", r"\b{g}a", r"\p{L}+", "[a-z&&[^e]]x"],
        )
    )


def test_connected_components_of_chain_and_star_graphs(spark, configure, monkeypatch):
    configure(NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    monkeypatch.setattr(components, "EDGES_PER_LOT", 5)
    shuffled = Random(1).sample(range(-100, 100), 200)
    ordered = range(1000, 1040)
    star = range(2000, 2300)
    edges = [
        *pairwise(shuffled),
        *pairwise(ordered),
        *((star[-1], node) for node in star),
        (7000, 7000),
    ]
    components_df = components.connected_components(
        create_literal_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert_rows(
        components_df,
        [
            (node, min(group))
            for group in (shuffled, ordered, star)
            for node in sorted(group)[1:]
        ],
    )


def test_violation_counts_include_duplicate_rows(spark):
    df = create_literal_df(
        spark, [(1, None), (1, "a"), (2, None), (None, "a")], "id int, name string"
    )
    expected = [
        ("id", "duplicate", "1", 2),
        ("id", "null", None, 1),
        ("name", "null", None, 2),
    ]
    assert_rows(violations(df, "id", ["name"]), expected)


def test_date_windows_cover_each_day_once(spark):
    start = date(2023, 12, 14)
    ranges = [
        (length, start, start + timedelta(length - 1))
        for length in (-5, 0, 1, 149, 150, 151, 749)
    ]
    windows = split_date_ranges(
        create_literal_df(
            spark, ranges, "length int, range_start date, range_end date"
        ),
        150,
    ).collect()
    for length, *_ in ranges:
        range_windows = sorted(row[-3:] for row in windows if row.length == length)
        days = [
            day
            for _, first, last in range_windows
            for day in range((first - start).days, (last - start).days + 1)
        ]
        assert days == list(range(length))
        assert [(first - start).days for _, first, _ in range_windows] == [
            150 * window_no for window_no, *_ in range_windows
        ]


def test_timestamp_windows_overlap_until_end_of_day(spark):
    ranges = [(datetime(2024, 4, 1), datetime(2025, 12, 31, 23, 59, 59))]
    ranges_df = create_literal_df(
        spark, ranges, "range_start timestamp_ntz, range_end timestamp_ntz"
    )
    windows = split_timestamp_ranges(ranges_df, 90).collect()
    assert len(windows) == 8
    assert windows[0].window_end == datetime(2024, 6, 29, 23, 59, 59, 999_999)
    assert windows[1].window_start == datetime(2024, 6, 29, 0, 0, 1)


def test_detects_header_at_end_of_block(spark):
    rows = [
        ("f", 1, ["title"]),
        ("f", ROWS_PER_BLOCK - 1, list("abcd")),
        ("f", 5 * ROWS_PER_BLOCK, list("1234")),
    ]
    assert values(
        grids.detect_header_rows(table(spark, "sheet_rows", rows), "file_name"),
        "header_no",
    ) == [ROWS_PER_BLOCK - 1]


def test_each_cleaning_step_can_be_disabled(spark):
    rows = [["a", "Unnamed: 1"], list("1234"), list("5678"), [None], ["9"]]
    grid_df = table(
        spark, "sheet_rows", [("f", row_no, cells) for row_no, cells in enumerate(rows)]
    )
    uncleaned_df = grids.extract_table_records(
        grid_df, "file_name", min_filled=0, cut_footer=False, drop_ghost_columns=False
    )
    expected = [{"a": "1", "unnamed_1": "2"}, {"a": "5", "unnamed_1": "6"}, {"a": "9"}]
    assert values(uncleaned_df.orderBy("row_no"), "record") == expected
