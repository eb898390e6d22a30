"""Payloads and pages must parse fully as JSON; duplicate keys take the last value. Malformed inputs are synthetic."""

import json
import runpy

from pyspark.sql import functions as F

from spinledger.cli import QUERIES
from spinledger.functions import json_text
from spinledger.functions.json_text import read_json, parse_variant
from spinledger.runtime.frames import create_literal_df
from spinledger.runtime.session import ALLOW_DUPLICATE_KEYS_SETTING
from tests.support.rows import assert_rows, landed, values, write_data_folder

PAYLOADS = [
    '{"idVenda":1}',
    '{"idVenda":1} junk',
    '{"idVenda":1}{"idVenda":2}',
    '{"idVenda":9,"a":{"b":1,"b":2},"idVenda":4,"c":1,"c":null}',
    ' {"a":{"b":2},"idVenda":4}\n',
]
PAGES = [
    (1, "vendas", 0, 0, 200, '[{"idVenda":1},{"idVenda":2,"a":1,"a":1}]'),
    (2, "vendas", 0, 0, 200, '[{"idVenda":3}] <html>502'),
]


def test_both_parsers_accept_only_a_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    bodies = [
        '{"a":{"b":1}}',
        '{"a":"text"}',
        '{"a":{"b":tru},"c":1}',
        '{"a":1',
        '{"c":[1,]}',
        "[1]",
        "null",
        "",
    ]
    payloads = [
        body + suffix
        for body in bodies
        for suffix in ("", " \n", "]", "}", ",", ',{"a":2}', "],[", "]] x", " 1")
    ]
    text_col = F.col("text")
    parsed_df = create_literal_df(
        spark, [(payload,) for payload in payloads], "text string"
    ).select(
        text_col,
        read_json(text_col, "struct<a: struct<b: string>>").isNotNull(),
        read_json(text_col, "map<string,string>").isNotNull(),
        parse_variant(text_col).try_cast("map<string,variant>").isNotNull(),
    )
    assert_rows(
        parsed_df, [(payload, *[is_json_object(payload)] * 3) for payload in payloads]
    )


def test_payload_cannot_escape_json_wrapper(spark):
    reloaded_globals = runpy.run_path(json_text.__file__)
    suffixes = [
        "],[],[1,2,3]] junk",
        "],[],[null,null,null]] <html>",
        f'],"{reloaded_globals["_END"]}":[]}} junk',
        f'],"{reloaded_globals["_VALUE"]}":[{{"a":2}}',
        '],"other":[{"a":2}',
        "]}",
    ]
    payloads = [
        body + suffix for body in ('{"a":1}', '[{"a":1}]') for suffix in suffixes
    ]
    valid_json = json.dumps({"a": suffixes[2], reloaded_globals["_END"]: []})
    text_col = F.col("text")
    parsed_cols = (
        read_json(text_col, "struct<a: string>"),
        read_json(text_col, "array<variant>"),
        parse_variant(text_col),
    )
    df = create_literal_df(
        spark, [(payload,) for payload in [*payloads, valid_json]], "text string"
    )
    parsed_df = df.select(text_col, *map(F.isnotnull, parsed_cols))
    assert_rows(
        parsed_df,
        [(payload, False, False, False) for payload in payloads]
        + [(valid_json, True, False, True)],
    )


def test_raw_payloads_with_trailing_content_or_duplicate_keys(
    spark, tmp_path, configure
):
    configure({ALLOW_DUPLICATE_KEYS_SETTING: False})
    data_dir = write_data_folder(tmp_path, raw_pos=landed(*PAYLOADS, basename="vendas"))
    hashes_df = QUERIES["raw_content_hashes"](spark, data_dir)
    assert_rows(
        hashes_df.select("id", "first_id"), [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    )
    assert_rows(
        QUERIES["silver_sales"](spark, data_dir).select("idvenda"),
        [(1,), (None,), (None,), (4,), (4,)],
    )
    drift_df = QUERIES["payload_key_drift"](spark, data_dir).select(
        "field", "rows_with_key", "rows_filled"
    )
    assert_rows(drift_df, [("idVenda", 3, 3), ("a", 2, 2), ("c", 1, 0)])


def test_api_pages_with_trailing_content_or_duplicate_keys(spark, tmp_path, configure):
    configure({ALLOW_DUPLICATE_KEYS_SETTING: False})
    data_dir = write_data_folder(tmp_path, api_pages=PAGES)
    assert sorted(values(QUERIES["scan_api_pages"](spark, data_dir), "record_id")) == [
        1,
        2,
    ]
    assert QUERIES["ingest_pos_api"](spark, data_dir).count() == 2
