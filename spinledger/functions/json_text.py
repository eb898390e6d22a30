"""Parse a string as exactly one JSON value.

Spark's parsers stop after the first value and ignore trailing content, such as an error page. To detect this, the
input is wrapped in a two-key envelope, which parses intact only if the input is exactly one value.

The keys are random secrets generated per process, so the input cannot spoof the envelope.
"""

from secrets import token_urlsafe

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.plain_json import parse_plain_json_array
from spinledger.runtime.session import ALLOW_DUPLICATE_KEYS_SETTING

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VALUE = token_urlsafe(12)
_END = token_urlsafe(12)


def read_json(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type`` in one pass, or return null if it is not a single JSON value of that type."""
    return _unwrap_json(
        F.from_json(
            _wrap_json(text), f"map<string, array<{data_type}>>", _STRICT_JSON_OPTIONS
        )
    )


def parse_variant(text: Column) -> Column:
    """Parse the text as a variant, or return null if it is not a single JSON value. See ``allow_duplicate_keys``."""
    return _unwrap_json(
        F.try_parse_json(_wrap_json(text)).try_cast("map<string, array<variant>>")
    )


def parse_json_array(text: Column) -> Column:
    """Return each element as a JSON string with sorted keys, or null if the text is not a single JSON array."""
    variants = read_json(text, "array<variant>")
    return F.coalesce(
        parse_plain_json_array(text),
        F.transform(variants, lambda x: F.ifnull(F.to_json(x), F.lit("null"))),
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variants keep the last value of a duplicate key, as structs do. Spark rejects duplicates by default."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, True)


def _wrap_json(text: Column) -> Column:
    return F.concat(F.lit(f'{{"{_VALUE}":['), text, F.lit(f'],"{_END}":[]}}'))


def _unwrap_json(parsed: Column) -> Column:
    def extract_value(envelope: Column) -> Column:
        is_valid = (
            (F.size(envelope) == 2)
            & envelope[_END].isNotNull()
            & (F.array_size(envelope[_VALUE]) == 1)
        )
        return F.when(is_valid, envelope[_VALUE][0])

    # Wrap in a single-element array so the text is parsed once, although the envelope is referenced multiple times.
    return F.transform(F.array(parsed), extract_value)[0]
