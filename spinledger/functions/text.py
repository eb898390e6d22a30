"""Normalize text for search, comparison and column naming."""

import json
import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII replacements used when folding letters that have no Unicode decomposition.
TRANSLITERATIONS = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o"}


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def has_text(text: Column) -> Column:
    """Return whether the value contains a non-whitespace character, or null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a code or name for use as a lookup key."""
    return F.lower(F.trim(text))


def join_with_spaces(*parts: Column | str) -> Column:
    """Join trimmed parts with single spaces. Nulls are treated as empty strings and keep their separator."""
    empty = F.lit("")
    return F.concat_ws(" ", *[F.ifnull(F.trim(part), empty) for part in parts])


def fold(text: Column) -> Column:
    """Lowercase the text and remove accents, preserving punctuation and whitespace."""
    lowercased = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lowercased, *_build_accent_mapping()), r"\p{M}+", ""
    )
    for char, replacement in TRANSLITERATIONS.items():
        unaccented = F.replace(unaccented, F.lit(char), F.lit(replacement))
    return F.when(F.length(text) == F.octet_length(text), lowercased).otherwise(
        unaccented
    )


def only_words(folded: Column, alphabet: str = "a-z0-9") -> Column:
    """Keep only the characters in ``alphabet``, with single spaces between words.

    Tabs, line breaks and punctuation are removed rather than replaced with spaces.
    """
    return F.trim(
        F.regexp_replace(F.regexp_replace(folded, f"[^{alphabet} ]+", ""), "  +", " ")
    )


def plain_name(header: Column) -> Column:
    """Convert a header to a snake_case identifier: ``Nº da Parcela`` becomes ``no_da_parcela``."""
    ascii_map = F.from_json(F.lit(_build_ascii_mapping()), "map<string,string>")
    ascii_tokens = F.transform(
        F.regexp_extract_all(F.lower(header), F.lit(r"\p{ASCII}+|\P{ASCII}"), 0),
        lambda token: F.when(F.ascii(token) < 128, token).otherwise(
            F.try_element_at(ascii_map, token)
        ),
    )
    sanitized = F.regexp_replace(F.array_join(ascii_tokens, ""), "[^a-z0-9_ -]+", "")
    return F.btrim(F.regexp_replace(sanitized, "[_ -]+", "_"), F.lit("_"))


def make_names_unique(names: Column) -> Column:
    """Make an array of names unique from left to right, using the lowest unused suffix ``_2``, ``_3``, ..."""

    def append_unique(seen: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(2), F.size(seen) + 2), lambda n: F.concat_ws("_", name, n)
        )
        unique_name = F.when(
            F.array_contains(seen, name), F.array_except(candidates, seen)[0]
        ).otherwise(name)
        return F.array_append(seen, unique_name)

    return F.aggregate(names, F.expr("cast(array() as array<string>)"), append_unique)


def column_names(headers: Column) -> Column:
    """Convert an array of non-null headers to unique column names."""
    return make_names_unique(F.transform(headers, plain_name))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented lowercase characters and their base characters as parallel strings for ``translate``."""
    base_chars = {}
    for char in map(chr, range(0x80, 0x3100)):
        if unicodedata.decomposition(char) and char == char.lower():
            decomposed = unicodedata.normalize("NFD", char)
            base = "".join(
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            )
            if len(base) == 1 and base != char:
                base_chars[char] = base
    return "".join(base_chars), "".join(base_chars.values())


@cache
def _build_ascii_mapping() -> str:
    """Return a JSON map from each character to the part of its NFKD decomposition that is usable in identifiers."""
    ascii_map = {}
    for char in map(chr, range(0x80, 0x20000)):
        if unicodedata.decomposition(char):
            ascii_map[char] = re.sub(
                "[^a-z0-9_ -]", "", unicodedata.normalize("NFKD", char)
            )
    return json.dumps(
        {char: replacement for char, replacement in ascii_map.items() if replacement},
        ensure_ascii=False,
    )
