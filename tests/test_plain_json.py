"""Test that plain JSON batches produce the same text and hashes as VARIANT parsing. All records are synthetic."""

import json
import random

from pyspark.sql import functions as F

from spinledger.functions.content import canonical_json, content_hash
from spinledger.functions.json_text import parse_json_array, read_json
from spinledger.functions.plain_json import parse_plain_json_array, hash_plain_json
from spinledger.runtime.frames import create_literal_df

PLAIN_JSON_VALUES = [
    "17.90",
    "19.0",
    "-0.0",
    "-0",
    "100.00",
    "9" * 38,
    "null",
    '"é\\"\\n🙂"',
    '{"b":null,"a":[1.50],"b":2}',
]
EDGE_CASE_JSON_VALUES = [
    *[
        "1e2",
        "1.50E+10",
        "0.00001",
        "0.1234567890123456789",
        "9" * 39,
        "1." + "0" * 40,
        "NaN",
        "-Infinity",
        "01",
        "1.",
    ],
    *[
        '"\\u001f"',
        '"\\ud800"',
        '"\t"',
        '"\\x"',
        "'a'",
        "[1,]",
        "1}]",
        '{"\uffff":1,"🙂":2}',
        '"\\\\u\u2028\x7f/"',
    ],
    *["[" * depth + "]" * depth for depth in (200, 1100)],
    json.dumps({"k" * 60_000: 1}),
]


def records(seed):
    rng = random.Random(seed)
    alphabet = 'aB0 "\\/\n\x00\x7fé\u2028\ufffd🙂'

    def make_string():
        return json.dumps(
            "".join(rng.choices(alphabet, k=rng.randrange(3))),
            ensure_ascii=rng.random() < 0.5,
        )

    def make_number():
        fraction = "".join(rng.choices("00159", k=rng.choice([1, 2, 6, 17])))
        return f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.choice([0, 2, 15, 20]))}.{fraction}"

    def make_record(depth=0):
        value_factories = [
            make_string,
            make_number,
            lambda: "null",
            lambda: f"[{make_record(depth + 1)}]" if depth < 2 else "true",
        ]
        return (
            "{"
            + " ,".join(
                f"{make_string()}: {rng.choice(value_factories)()}"
                for _ in range(rng.randrange(4))
            )
            + "}"
        )

    return [
        f'{{"z": 1, "a": {value}}}'
        for value in PLAIN_JSON_VALUES + EDGE_CASE_JSON_VALUES
    ] + [make_record() for _ in range(3000)]


def test_plain_json_does_not_need_variant_fallback(spark):
    rows = [(f'{{"z": 1, "a": {value}}}', f"[{value}]") for value in PLAIN_JSON_VALUES]
    df = create_literal_df(spark, rows, "one string, page string")
    assert df.where(
        hash_plain_json(F.col("one")).isNull()
        | parse_plain_json_array(F.col("page")).isNull()
    ).isEmpty()


def test_content_hashes_match_variant_hashes(spark):
    payloads = [
        *records(1),
        *PLAIN_JSON_VALUES,
        "",
        " {}\n",
        "\ufeff{}",
        "{} junk",
        None,
    ]
    text_col = F.col("text")
    df = create_literal_df(spark, [(payload,) for payload in payloads], "text string")
    for excluded_keys in ([], ["a", "é"]):
        expected = F.ifnull(
            F.sha2(F.ifnull(canonical_json(text_col, excluded_keys), text_col), 256),
            F.lit(""),
        )
        assert (
            df.where(content_hash(text_col, excluded_keys) != expected).collect() == []
        )


def test_array_elements_match_variant_parsing(spark):
    payloads = [
        f"[{value}, null]"
        for value in records(2) + PLAIN_JSON_VALUES + EDGE_CASE_JSON_VALUES
    ] + ["", " [ ]\n", "{}", "[1] junk", "null", None]
    text_col = F.col("text")
    expected = F.transform(
        read_json(text_col, "array<variant>"),
        lambda element: F.ifnull(F.to_json(element), F.lit("null")),
    )
    df = create_literal_df(spark, [(payload,) for payload in payloads], "text string")
    assert df.where(~parse_json_array(text_col).eqNullSafe(expected)).collect() == []
