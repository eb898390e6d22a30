"""Canonicalize and hash JSON records so that their identity does not depend on formatting."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_text import allow_duplicate_keys, parse_variant
from spinledger.functions.money import plain_number
from spinledger.functions.plain_json import hash_plain_json

# Numbers written with an exponent are parsed as doubles, which print as 100.0 or 1.0E10.
_DOUBLE_SUFFIX_PATTERN = r"\.(?:0|\d+E-?\d+)"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-\d.E]*+|[^-\d"]++'


def canonical_json(payload: Column, without: Collection[str] = ()) -> Column:
    """Serialize a JSON object in canonical form, or return null if the payload is not an object.

    Keys are sorted recursively, and whitespace, escapes and number formats are normalized.
    Top-level fields that are null or listed in ``without`` are dropped.
    """
    fields = parse_variant(payload).try_cast("map<string,variant>")
    text = F.to_json(
        F.map_filter(
            fields, lambda key, value: ~F.is_variant_null(value) & ~key.isin(*without)
        )
    )
    # Wrap in a single-element array so the text is evaluated once, even if referenced multiple times.
    return F.transform(F.array(text), _expand_exponents)[0]


def content_hash(payload: Column, without: Collection[str] = ()) -> Column:
    """Return the SHA-256 of the payload's canonical JSON, or of its raw text if it is not a JSON object.

    Plain objects use a much faster batched path that gives the same hash. The rest fall back to variant parsing.
    """
    fallback_hash = F.sha2(F.coalesce(canonical_json(payload, without), payload), 256)
    # Make the hash non-nullable so joins do not add a null filter, which would compute it twice.
    return F.coalesce(hash_plain_json(payload, without), fallback_hash, F.lit(""))


def with_content_hash(df: DataFrame) -> DataFrame:
    """Add the ``content_hash`` of ``payload`` as ``hashid``. Duplicate keys take their last value, in any session."""
    allow_duplicate_keys(df.sparkSession)
    return df.withColumn("hashid", content_hash(F.col("payload")))


def cells_hash(cells: Column) -> Column:
    """Return the ``content_hash`` of a map of non-null strings as JSON. Skipping parsing makes this much cheaper."""
    return F.sha2(
        F.to_json(F.map_from_entries(F.sort_array(F.map_entries(cells)))), 256
    )


def _expand_exponents(text: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        is_double = token.rlike(rf"^-?\d+{_DOUBLE_SUFFIX_PATTERN}\z")
        return F.when(is_double, plain_number(token.cast("double"))).otherwise(token)

    normalized = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), normalize_token
        ),
        "",
    )
    return F.when(
        text.rlike(rf"{_DOUBLE_SUFFIX_PATTERN}[,}}\]]"), normalized
    ).otherwise(text)
