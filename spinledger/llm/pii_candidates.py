"""Generate candidate PII spans and the features used to classify them.

The patterns use possessive quantifiers and only match from the start of a character run. They therefore take linear
time and constant stack space, regardless of how long a run of digits or letters is.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.llm.columns import let, prefix_scan, slice_utf32

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

# Context window sizes, in characters, before and after a span. A preceding list of numbers is skipped, looking back
# at most REACH characters, so that every item in the list gets the introductory words as its context.
BEFORE, AFTER, REACH = 40, 16, 240
_NUMBER_LIST_PATTERN = (
    r"(?i)(?<![\w+(])[+(]*+[0-9](?:[0-9 ().,;/+-]|\b(?:and|or)\b)*+\z"
)


class CandidateGenerator(NamedTuple):
    """A pattern whose leftmost non-overlapping matches are candidates. Matches from different generators may overlap.

    A generator with a ``proof`` validator is a base rule: matches that pass are PII, and the rest are dropped.
    """

    kind: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.(?!$)|$)){4}$")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn_check(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(digits, -position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved to the end, the value must be 1 modulo 97."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return (
            acc * F.when(character > "9", 100).otherwise(10)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    characters = F.regexp_extract_all(
        F.regexp_replace(value, "^(....)(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.when(
        value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}$"),
        F.aggregate(characters, F.lit(0), update_remainder) == 1,
    )


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_UNICODE_EMAIL_LOCAL_CHARS = r"[\p{L}0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| @ |@)"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_UNICODE_EMAIL_LOCAL_CHARS}){_UNICODE_EMAIL_LOCAL_CHARS}++{_AT_PATTERN}[\p{{L}}0-9-]++(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\w)(?:\d{13,19}+|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])\+?(?:[0-9]{1,3} ?)?\([0-9]{2,5}\) ?[0-9]{3,5}[ .-]?[0-9]{3,5}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?=[0-9 .+-]{8})\+?[0-9]{1,13}+(?:[ .-][0-9]{2,8}+(?!\w)){0,5}(?!\w|[.-][0-9])",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w.-])\d{3}(?:[ -]?\d{2}[ -]?\d{4}|\.?\d{3}\.?\d{3}-?\d{2})(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{20,}+={0,2}",
    ),
    CandidateGenerator(
        "secret", r"""(?<=(?i:password|passwd|pwd)["']? ?[:=] ?["']?)[^\s"']{6,}+"""
    ),
)

# Every generator requires one of these characters, so texts without any are scanned only once.
_PREFILTER_PATTERN = r"[0-9@:=\[({]"

# Context keywords that precede a span. The first six groups indicate PII and the rest indicate non-PII.
_CONTEXT_PATTERNS = (
    r"e?mail|contact|write|reach",
    r"(?:tele|cell)?phone|tel|t[eé]l[eé](?:ph|f)on[eo]?|call|dial|mobile|cell|fax|whatsapp|hotline",
    r"(?:master)?card|visa|amex|credit|debit|cart[aã]o|tarjeta|(?:kredit)?karte",
    r"ssn|social security|cpf|tax id|iban|account",
    r"token|secret|(?:api)?key|password|passwd|pwd|bearer|credential",
    r"ip|ipv6|host|server|client|address",
    r"order|invoice|tracking|ticket|serial|sku|isbn|ean|ref|reference|item|product|part",
    r"commit|sha[0-9]*+|md5|hash|checksum|digest|uuid|revision|build|version|file",
    r"time|timestamp|date|updated|total|price|amount|population|score|[$€£]",
)
# A word starts after any non-letter, or at a camelCase boundary as in apiKey.
_WORD_START_PATTERN = r"(?:(?<!\p{L})|(?<=[a-z])(?=[A-Z]))"
# A keyword directly introduces a span if only non-alphanumeric characters and these filler words separate them.
_CONTEXT_GAP_PATTERN = r"(?i:[^\p{L}0-9]|(?:numbers?|no|nr|id|is|are|me|us|him|her|them|on|at|to|of)(?!\p{L}))*+\z"
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"^[2-6]",
    r"\(",
    r"^[0-9a-fA-F]+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-",
    r"^(?:(?:19|20)[0-9]{2}[ .-][0-9]{2}|[0-3]?[0-9][.-][01][0-9][.-](?:19|20)[0-9]{2}\b)",
    r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    r"^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})$",
    r"^(?:[a-z]{2,4}[_-]|AKIA)[\w-]*[A-Z]",
    r"\p{L}{2}$",
)
_COUNT_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", ":", "_", "[0-9]+")


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text. The ``text`` expression is evaluated many times.

    Each candidate has ``kind_no``, its index in ``PII_KINDS``; zero-based ``start`` and exclusive ``end`` offsets in
    code points; ``base``, whether a base rule validated it; its ``value``; and, for non-base candidates, the context
    ``before`` and ``after`` it.
    """
    all_candidates = F.concat(
        *[_generate_candidates(text, generator) for generator in GENERATORS]
    )

    def add_context(span: Column, utf32: Column) -> Column:
        prefix = F.regexp_replace(
            slice_utf32(
                utf32, F.greatest(span["start"] - REACH, F.lit(0)), span["start"]
            ),
            _NUMBER_LIST_PATTERN,
            "",
        )
        before = F.substring(prefix, -BEFORE, BEFORE)
        after = slice_utf32(utf32, span["end"], span["end"] + AFTER)
        return span.withField("before", F.when(~span["base"], before)).withField(
            "after", F.when(~span["base"], after)
        )

    def add_context_to_spans(spans: Column) -> Column:
        encoded = F.when(
            F.array_contains(spans["base"], False), F.encode(text, "UTF-32")
        )
        return let(
            encoded,
            lambda utf32: F.transform(spans, lambda span: add_context(span, utf32)),
        )

    return F.when(
        text.rlike(_PREFILTER_PATTERN), let(all_candidates, add_context_to_spans)
    ).otherwise(F.array())


def extract_candidate_features(candidate: Column) -> Column:
    """Return a numeric feature vector describing a candidate's format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    features = [
        *(candidate["kind_no"] == i for i in range(len(PII_KINDS))),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        *map(value.rlike, _FORMAT_PATTERNS),
        *(
            validator(value)
            for validator in (_is_ipv4_address, _is_card_number, _is_iban)
        ),
        *(
            before.rlike(rf"{_WORD_START_PATTERN}(?i:{keywords})s?(?!\p{{L}}){suffix}")
            for keywords in _CONTEXT_PATTERNS
            for suffix in ("", _CONTEXT_GAP_PATTERN)
        ),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"[/#]\z"),
        after.rlike(r"^(?:\.\w|[/%]| (?i:usd|eur|km|kg|ms|bytes|people|units)\b)"),
    ]
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(PII_KINDS.index(generator.kind)).alias("kind_no"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(bool(generator.proof)).alias("base"),
                matches[i].alias("value"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        spans = F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span
        )
        return (
            F.filter(spans, lambda span: generator.proof(span["value"]))
            if generator.proof
            else spans
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_if_matched
    )
