"""Value-level tests for column expressions. Malformed values are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.functions import parsing, text, times
from spinledger.functions.content import canonical_json, cells_hash, content_hash
from spinledger.functions.money import cents, plain_number, total
from spinledger.runtime.frames import create_literal_df
from tests.support import by_hand
from tests.support.rows import values

MARCH_5 = date(2025, 3, 5)

PARSING_CASES = {
    parsing.integer: {
        " +07 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "\t1": None,
        "1\n": None,
    },
    parsing.long_integer: {
        "2147483648": 2**31,
        "9223372036854775808": None,
        "": None,
        "١٢": None,
    },
    parsing.number: {
        "17.90": 17.9,
        "1e3": 1000,
        "17,90": None,
        "NaN": None,
        "1e999": None,
        "1f": None,
        ".5": None,
    },
    parsing.comma_number: {"17,90": 17.9, "-3.5": -3.5, "1.234,56": None},
    parsing.grouped_money: {
        "1.234,56": Decimal("1234.56"),
        "-0,005": Decimal("-0.01"),
        "10.000.000.000,00": None,
    },
    parsing.lenient_money: {
        "1.234,56": 1234.56,
        "1234.56": 1234.56,
        "1,234.56": 1.23456,
        "nan": None,
    },
    parsing.day_first_time: {
        "9/3/2025 2:30": datetime(2025, 3, 9, 2, 30),
        "29/02/2025": None,
        "1/1/2025 24:00": None,
    },
    parsing.day_first_date: {
        "5/3/2025 23:59:59": MARCH_5,
        "05/03/25": None,
        "01/01/0000": None,
    },
    parsing.bare_day_first_date: {"5/3/2025": MARCH_5, "5/3/2025 10:00": None},
    parsing.iso_time: {
        "2025-03-05T01:00:00.5-03:00": datetime(2025, 3, 5, 1, 0, 0, 500_000),
        "2025-3-5": None,
    },
    parsing.local_time: {"2025-03-05T01:00:00Z": datetime(2025, 3, 4, 22), "now": None},
    parsing.any_date: {
        "05/03/2025": MARCH_5,
        "2025-03-05 00:00:00": MARCH_5,
        "5/3/2025": None,
        "NaT": None,
    },
    text.strip: {" \t a b　\n": "a b"},
    text.has_text: {"": False, text.WHITESPACE: False, " x": True},
    text.fold: {
        "AÇÃO, Straße": "acao, strasse",
        "Café ÆŒØǾ": "cafe aeoeoo",
        "Nº\tŁ🙂": "nº\tł🙂",
        "Việt": "viet",
    },
    text.only_words: {" a\tb - c.  1 ": "ab c 1"},
    text.plain_name: {
        "Nº da Parcela": "no_da_parcela",
        "D�bito": "dbito",
        " _A - (b)_ ": "a_b",
        "ﬁ™": "fi",
        "%": "",
    },
    canonical_json: {
        '{"b": 1.0, "a": null, "c": {"z": null, "y": 1e2}}': '{"b":1,"c":{"y":100,"z":null}}',
        '{"a": [1.5E-7, "1.0,", "\\u00e9\\"2.0"]}': '{"a":[0.00000015,"1.0,","é\\"2.0"]}',
        "[1]": None,
    },
}


def apply(spark, function, inputs, kind="string"):
    return values(
        create_literal_df(spark, [(value,) for value in inputs], f"value {kind}"),
        function(F.col("value")),
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parses_and_normalizes_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = PARSING_CASES[function] | {None: None}
    assert dict(zip(cases, apply(spark, function, cases), strict=True)) == cases


def test_numbers_are_formatted_without_exponent_or_trailing_zeros(spark):
    formatted = apply(
        spark,
        plain_number,
        [8.0, 1492.5, 10000000.5, -0.0, -1e-5, 1e21, 0.1 + 0.2],
        "double",
    )
    assert formatted == [
        "8",
        "1492.5",
        "10000000.5",
        "0",
        "-0.00001",
        "1" + "0" * 21,
        "0.30000000000000004",
    ]


def test_amounts_round_half_up_and_sum_exactly(spark):
    assert apply(spark, cents, [1.005, -1.005, 1e30], "double") == [
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
    ]
    assert apply(spark, total, [0.1] * 10 + [None], "double") == [1]
    assert apply(spark, total, [None], "double") == [0]


def test_duplicate_column_names_get_lowest_unused_suffix(spark):
    names = apply(
        spark, text.column_names, [["a", "A", "a_2", "a", "%", ""], []], "array<string>"
    )
    assert names == [["a", "a_2", "a_2_2", "a_3", "", "_2"], []]


def test_truncate_to_hour_preserves_hour_in_session_dst_gap(spark):
    hours = apply(
        spark,
        lambda _: times.truncate_to_hour("value"),
        [datetime(2025, 3, 9, 2, 30)],
        "timestamp_ntz",
    )
    assert hours == [datetime(2025, 3, 9, 2)]


def test_instants_are_stored_in_utc(spark):
    timestamp = datetime(2025, 3, 5, 22, tzinfo=timezone(timedelta(hours=-3)))
    assert values(spark.range(1), times.instant(timestamp)) == [
        timestamp.astimezone(UTC).replace(tzinfo=None)
    ]


json_values = st.recursive(
    st.sampled_from([None, True, 0, 1, 1.0, 1e20, 10**20, 1e-7, "1", "", "é", '1.0,"']),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("aA"), inner),
    max_leaves=3,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.dictionaries(st.sampled_from("ab"), json_values), min_size=10, max_size=40
    )
)
def test_hashes_match_if_and_only_if_content_matches(spark, records):
    payloads = [
        json.dumps(record, **style)
        for record in records
        for style in ({}, {"sort_keys": True, "indent": 2})
    ]
    contents = list(map(by_hand.content, payloads))
    hashes = apply(spark, content_hash, payloads)
    assert (
        len(set(zip(contents, hashes, strict=True)))
        == len(set(contents))
        == len(set(hashes))
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.dictionaries(st.text("ab_2", max_size=3), st.text()),
        min_size=20,
        max_size=20,
    )
)
def test_cells_hash_matches_json_content_hash(spark, records):
    records = [*records, {"b": "".join(map(chr, range(300))), "a": '1.0,"🙂\u2028'}]
    map_hashes = apply(spark, cells_hash, records, "map<string,string>")
    assert map_hashes == apply(spark, content_hash, map(json.dumps, records))
