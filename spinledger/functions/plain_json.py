"""Canonicalize plain JSON in Arrow batches, exactly matching Spark's variant serialization.

Spark creates a JSON parser for every variant it reads, and a writer for every key and string it writes. Python's
codec is set up once per batch. Where the outputs could differ, the UDFs return null so callers fall back to Spark.
"""

import json
from collections.abc import Callable, Collection, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.runtime.session import register_package_by_value

# Above these limits, Spark parses numbers as doubles, or may reject the input for its key length or nesting depth.
_MAX_DIGITS = 38
_MAX_BYTES = 50_000
_MAX_BRACKETS = 900

_ENCODER = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, sort_keys=True, separators=(",", ":")
)
_JsonParser = Callable[[str], object]


def hash_plain_json(payload: Column, without: Collection[str] = ()) -> Column:
    """Return the ``content_hash`` of a plain JSON object, or null for any other input."""

    def hash_record(text: bytes, parse: _JsonParser) -> str | None:
        if not isinstance(record := parse(_check_size_limits(text).decode()), dict):
            return None
        for key in without:
            record.pop(key, None)
        non_null_fields = {
            key: value for key in sorted(record) if (value := record[key]) is not None
        }
        return sha256(_serialize_json(non_null_fields)).hexdigest()

    @F.arrow_udf("string")
    def hash_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(_convert_texts(payloads, hash_record), pa.string())

    register_package_by_value()
    return hash_batch(payload.cast("binary"))


def parse_plain_json_array(text: Column) -> Column:
    """Return each element of a plain JSON array as a JSON string, or null for any other input."""

    def split_array(array_json: bytes, parse: _JsonParser) -> list[bytes] | None:
        values = parse(array_json.decode())
        return (
            [_check_size_limits(_serialize_json(value)) for value in values]
            if isinstance(values, list)
            else None
        )

    @F.arrow_udf("array<string>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_convert_texts(texts, split_array), pa.list_(pa.string()))

    register_package_by_value()
    return parse_batch(text.cast("binary"))


def _convert_texts[R](
    texts: pa.Array, convert: Callable[[bytes, _JsonParser], R]
) -> Iterator[R | None]:
    parse = json.JSONDecoder(
        parse_float=_parse_float, parse_int=_parse_int, parse_constant=_parse_int
    ).decode
    for text in texts.to_numpy(zero_copy_only=False):
        try:
            yield convert(text, parse) if text else None
        except (ValueError, RecursionError):
            yield None


def _serialize_json(value: object) -> bytes:
    text = _ENCODER.encode(value).encode()
    # Spark escapes control characters in uppercase hex, and sorts code points above U+FFFF before U+E000.
    if b"\\u" in text or (0xEE in text or 0xEF in text) and max(text) >= 0xF0:
        raise ValueError("characters that Spark may write otherwise")
    return text


def _check_size_limits(text: bytes) -> bytes:
    may_exceed_depth = (
        len(text) > 2 * _MAX_BRACKETS
        and text.count(b"[") + text.count(b"{") > _MAX_BRACKETS
    )
    if may_exceed_depth or len(text) > _MAX_BYTES:
        raise ValueError("a size that Spark may refuse")
    return text


def _parse_int(text: str) -> int:
    if len(text) > _MAX_DIGITS:
        raise ValueError(text)
    return int(text)


def _parse_float(text: str) -> int | float:
    """Parse a decimal that round-trips through Python exactly, ignoring trailing zeros, or raise ``ValueError``."""
    if len(text) <= _MAX_DIGITS and "e" not in text and "E" not in text:
        digits = text.rstrip("0")
        if digits[-1] == ".":
            return int(digits[:-1])
        if repr(value := float(digits)) == digits:
            return value
    raise ValueError(text)
