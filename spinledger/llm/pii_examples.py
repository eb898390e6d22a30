"""Generate synthetic labelled sentences to bootstrap a PII model when no annotated text is available.

All values are randomly generated. Each format appears both with and without context keywords that identify it.
Formats that can only be distinguished from non-PII by context are labelled as PII only after such keywords.
The surrounding filler words come from a corpus if one is available.
"""

import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.llm.columns import nested_literal, sanitize_utf8


class _ExampleTemplate(NamedTuple):
    """A template for synthetic values. Masks use # (digit), ~ (hex), ? (lowercase), ^ (uppercase), * (alphanumeric)."""

    kind: str | None
    masks: tuple[str, ...]
    cues: tuple[str, ...]
    needs_cue: bool = False


# Number of leading characters per document to take filler words from.
_PREFIX_LENGTH = 300

_MASK_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_EMAIL_PREFIXES = ("e-mail: ", "contact ", "write to ", "reach me at ")
_PHONE_PREFIXES = (
    "phone: ",
    "Tel. ",
    "call ",
    "mobile ",
    "fax ",
    "WhatsApp ",
    "telefone ",
    "call me on ",
    "cell no. is ",
)
_CARD_PREFIXES = (
    "card number ",
    "Visa ",
    "credit card: ",
    "cartão ",
    "paid by debit card ",
)
_NATIONAL_ID_PREFIXES = ("SSN ", "social security number: ", "CPF ", "tax id ")
_SECRET_PREFIXES = (
    'token = "',
    "API_KEY=",
    "secret: ",
    "Bearer ",
    "access key ",
    'TOKEN = "',
    "credentials '",
)
_ORDER_PREFIXES = ("order ", "order #", "invoice no. ", "tracking number ")
_PRODUCT_PREFIXES = (
    *_ORDER_PREFIXES,
    "serial ",
    "SKU ",
    "ticket ",
    "ref: ",
    "item ",
    "EAN ",
)
_HASH_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5 ",
    'checksum = "',
    "revision ",
    "file hash ",
    "build ",
)
_NUMBER_PREFIXES = ("total ", "price: ", "population of ", "amount ", "$", "score ")
_TIME_PREFIXES = ("date: ", "timestamp ", "at time ", "updated ")
# Hard negatives: phrases that only resemble a PII keyword, or where the keyword does not introduce the number.
_HARD_NEGATIVE_PREFIXES = (
    "call volume rose to ",
    "mobile homes sold: ",
    "each cell holds ",
    "the account grew by ",
    "a hotel with ",
)

_CARD_MASKS = (
    "#" * 16,
    "#" * 16,
    "4" + "#" * 15,
    "37" + "#" * 13,
    "#### #### #### ####",
    "####-####-####-####",
)
_NUMBER_MASKS = ("#" * 8, "#" * 9, "#" * 10, "#" * 11, "#" * 12)
_HASH_MASKS = ("~" * 32, "~" * 40, "~" * 64)
_IDENTIFIER_MASKS = (
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "?????_??????_20##_?????",
    "???-????-#-???????-?????",
)
_IPV6_MASKS = (
    "2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~",
    "2a0~:~~~~:~~~::~~~~",
    "fe80::~~~~:~~~~:~~~~",
)
_IBAN_MASKS = (
    "DE" + "#" * 20,
    "GB## ^^^^ #### #### #### ##",
    "ES## #### #### #### #### ####",
)

_TEMPLATES = (
    _ExampleTemplate(
        "email",
        ("????? [at] ?????? [dot] com", "???.????(at)?????.org", "????## @ ?????.net"),
        _EMAIL_PREFIXES,
    ),
    _ExampleTemplate(
        "email",
        (
            "???é?@?????.fr",
            "??ü???.##@????#.???????.com",
            "?????@??????.com",
            "?.????@??ö??.de",
        ),
        _EMAIL_PREFIXES,
    ),
    _ExampleTemplate("ip", _IPV6_MASKS, ("IP ", "host ")),
    _ExampleTemplate(
        "card",
        (*_CARD_MASKS, "####.####.####.####", "3### ###### #####"),
        _CARD_PREFIXES,
    ),
    _ExampleTemplate(
        "phone",
        (
            "(###) ###-####",
            "+# (###) ###-####",
            "(##) #####-####",
            "###-###-####",
            "###.###.####",
        ),
        _PHONE_PREFIXES,
    ),
    _ExampleTemplate(
        "phone",
        (
            "0## #### ####",
            "0# ## ## ## ##",
            "+## ## ########",
            "+###########",
            "0### #######",
        ),
        _PHONE_PREFIXES,
    ),
    _ExampleTemplate(
        "phone",
        ("##########", "0##########", "### ### ###", "####-####", "###-####"),
        _PHONE_PREFIXES,
        needs_cue=True,
    ),
    _ExampleTemplate(
        "national_id", ("###-##-####", "###.###.###-##"), _NATIONAL_ID_PREFIXES
    ),
    _ExampleTemplate(
        "national_id",
        ("#" * 9, "#" * 11, "### ## ####"),
        _NATIONAL_ID_PREFIXES,
        needs_cue=True,
    ),
    _ExampleTemplate("iban", _IBAN_MASKS, ("IBAN ", "account ")),
    _ExampleTemplate(
        "secret",
        (
            "AKIA^^#^^^^#^^^#^^^^",
            "???_#" + "*" * 35,
            "??-#" + "*" * 31,
            "??_live_#" + "*" * 23,
        ),
        _SECRET_PREFIXES,
    ),
    _ExampleTemplate(
        "secret",
        (*_HASH_MASKS, "#" + "*" * 31, "#" + "*" * 42 + "=", "#^" * 20),
        _SECRET_PREFIXES,
        needs_cue=True,
    ),
    _ExampleTemplate(
        "secret",
        ("*" * 8, "^?????##!", "??????####"),
        ("password: ", 'password = "', "PWD="),
        needs_cue=True,
    ),
    _ExampleTemplate(
        None,
        (*_CARD_MASKS, *_NUMBER_MASKS, "###-###-####", "###-##-####", "#^" * 10),
        _PRODUCT_PREFIXES,
        needs_cue=True,
    ),
    _ExampleTemplate(
        None,
        (
            *_NUMBER_MASKS,
            "978#" + "#" * 9,
            "978-#-###-#####-#",
            "^^" + "#" * 14,
            "#####-####",
        ),
        _PRODUCT_PREFIXES,
    ),
    _ExampleTemplate(None, _NUMBER_MASKS, _HARD_NEGATIVE_PREFIXES, needs_cue=True),
    _ExampleTemplate(None, (*_HASH_MASKS, *_IDENTIFIER_MASKS), _HASH_PREFIXES),
    _ExampleTemplate(
        None,
        (
            "## ### ###",
            "#.###.###",
            "### ### ###",
            "######.##",
            "#.########",
            "## ## ## ##",
        ),
        _NUMBER_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "20##-0#-1#",
            "1#.0#.20##",
            "19##-20##",
            "1#:##:##",
            "16" + "#" * 8,
            "17" + "#" * 11,
        ),
        _TIME_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "?????@#.##.#",
            "## @ #.##",
            "##.##.####.##",
            "1##.##.1##.##",
            "~~:~~:~~:~~:~~:~~",
        ),
        ("version ",),
    ),
)


def generate_seed_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0, words: Sequence[str] = ()
) -> DataFrame:
    """Generate ``count`` labelled sentences for ``fit_pii``. Add or substitute your own rows to suit your corpus.

    Values are surrounded by filler taken from ``words``, or by random letter strings if ``words`` is empty.
    """
    rng = Random(seed)
    words = words or [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]
    rows = [
        _generate_sentence(_TEMPLATES[i % len(_TEMPLATES)], words, rng)
        for i in range(count)
    ]
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, schema))
    )


def generate_corpus_examples(
    documents: DataFrame,
    count: int = 4000,
    max_documents: int = 500,
    text: str = "text",
) -> DataFrame:
    """Run ``generate_seed_examples`` with the leading words of up to ``max_documents`` documents, sampled by hash.

    Only alphabetic words are used, so no unlabelled numbers or addresses leak in. Null and empty texts are skipped.
    """
    prefixes_df = documents.select(
        sanitize_utf8(F.left(text, F.lit(_PREFIX_LENGTH))).alias("opening")
    ).where("opening != ''")
    sampled_df = prefixes_df.where(
        F.pmod(F.xxhash64("opening"), max(documents.count(), 1)) < max_documents
    ).distinct()
    sampled_rows = sampled_df.orderBy(F.xxhash64("opening"), "opening").take(
        max_documents
    )
    words = [
        word
        for row in sampled_rows
        for word in row.opening.split()
        if word.rstrip(".,!?").isalpha()
    ]
    return generate_seed_examples(documents.sparkSession, count, words=words)


def _generate_sentence(
    template: _ExampleTemplate, words: Sequence[str], rng: Random
) -> dict:
    def sample_filler() -> str:
        start = int(rng.random() * len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randint(0, 6)])

    text = sample_filler() + (
        rng.choice(template.cues) if template.needs_cue or rng.random() < 0.5 else ""
    )
    terminator = (
        text[-1] if text.endswith(("'", '"')) else rng.choice(("", "", ".", ","))
    )
    mask, spans = rng.choice(template.masks), []
    is_list = set(mask) <= set("0#-") and rng.random() < 0.3
    for separator in (*rng.choices((", ", " or "), k=2 * is_list), f"{terminator} "):
        value = "".join(
            rng.choice(_MASK_ALPHABETS.get(character, character)) for character in mask
        )
        spans += (
            [{"kind": template.kind, "start": len(text), "end": len(text + value)}]
            if template.kind
            else []
        )
        text += value + separator
    return {"text": text + sample_filler(), "spans": spans}
