"""Tests for PII detection against reference regexes and unseen examples. All addresses, numbers and keys are fake."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinledger.llm.boosting import fit_boosted_trees
from spinledger.llm.pii import find_pii, fit_pii
from spinledger.llm.pii_examples import generate_corpus_examples, generate_seed_examples
from spinledger.runtime.frames import create_literal_df
from tests.llm.corpus import BLANK_ROWS, assert_native_plan, documents, generate_text
from tests.support.rows import assert_rows, values


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        generate_corpus_examples(
            documents(
                spark, [*BLANK_ROWS, *((n, generate_text(n, 60)) for n in range(50))]
            )
        )
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    fragments = [
        *"@..--+ _()\né🙂a",
        "b.c",
        "1",
        "0",
        "25",
        "255",
        "256",
        "0007",
        "1.2.3",
        "+1",
        "4111 1111 1111 1111",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(1000)]
    rows += [*BLANK_ROWS, (None, "a@b.c_d@e.f"), rows[0]]
    result = find_pii(documents(spark, rows), model)
    base_spans = F.expr(
        "transform(filter(pii_spans, span -> span.base), span -> (span.kind, span.start, span.end))"
    )
    assert_rows(
        result.select("doc_id", base_spans, "id"),
        [(doc_id, find_base_spans(text), "mine") for doc_id, text in rows],
    )
    assert_native_plan(result)


def test_redacts_pii_and_preserves_other_text(spark, model):
    redactions = {
        "🙂 ana@example.com,\ufeff +1 (017) 555-7713 at 10.0.0.7\n": "🙂 [EMAIL],\ufeff [PHONE] at [IP]\n",
        "write to ana [at] example [dot] org today": "write to [EMAIL] today",
        "of señ.34@mail7.example.com the": "of [EMAIL] the",
        "call me on 2025550143, or (202) 555-0199": "call me on [PHONE], or [PHONE]",
        "my SSN 000-12-3456.": "my SSN [NATIONAL_ID].",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "credit card: 4111111111111112": "credit card: [CARD]",
        "phone: 2025550143, 2025550144, 2025550145": "phone: [PHONE], [PHONE], [PHONE]",
        "SSN 123456789 and 987654321": "SSN [NATIONAL_ID] and [NATIONAL_ID]",
        "é 10.0.0.7, " * 5000: "é [IP], " * 5000,
    }
    non_pii_texts = [
        *(
            None,
            "",
            generate_text(0, 30_000),
            "7" * 100_000,
            "1 " * 50_000,
            "a" * 100_000 + "@",
        ),
        "order #2025550143 of 2025-03-07 at 12:30:45",
        "We recall that 20250307 was cold. The automobile sold 10000000 times.",
        "The cell count was 12345678",
        "monkey 0123456789abcdef0123456789abcdef01234567",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "a population of 12 345 678 in 1990-2020. Licensed under CC BY-NC 4.0.",
    ]
    cases = list((redactions | dict(zip(non_pii_texts, non_pii_texts))).items())
    result = find_pii(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]), model
    )
    assert_rows(
        result.select("doc_id", "redacted"),
        [(n, redacted) for n, (_, redacted) in enumerate(cases)],
    )


def test_accuracy_on_unseen_examples(spark, model):
    result = find_pii(generate_seed_examples(spark, 1000, seed=1), model)
    all_spans_covered = "forall(spans, s -> exists(pii_spans, p -> p.start <= s.start AND p.end >= s.end))"
    # Non-PII numbers that match a base rule are redacted by design, so only model-added spans count as false positives.
    only_base_spans = "forall(pii_spans, p -> p.base)"
    outcomes = result.selectExpr(
        "size(spans) > 0",
        f"if(size(spans) > 0, {all_spans_covered}, {only_base_spans})",
    ).collect()
    for has_pii in (True, False):
        assert (
            np.mean(
                [
                    is_correct
                    for has_spans, is_correct in outcomes
                    if has_spans == has_pii
                ]
            )
            > 0.98
        )


def test_precision_and_recall_on_unseen_formats_and_contexts(spark, model):
    pii_templates = [
        "Please dial ########### after six",
        "Her cellphone is ### ### ####.",
        "Telefon: 0### ### ####",
        "Hotline ####-###-###",
        "Téléphone : 0#.##.##.##.##",
        "Mastercard #### #### #### ####",
        "His tax id is #########.",
        'apiKey: "a#b#c#d#e#f#a#b#c#d#e#f#"',
        "We moved. (###) ### #### reaches us.",
        "Phone numbers: ########; ########",
    ]
    non_pii_templates = [
        "The microphone sampled ######## frames",
        "A phone survey reached ######### households",
        "They discard ########### rows",
        "Product ###-###-#### is sold out",
        "The distance is ### ### ### km",
        "Digest a#b#c#d#e#f#a#b#c#d#e#f#a#b#c#d#",
        "Intel shipped ########## chips",
        "Pi is about 3.#########",
        "Reference no. #########",
        "An excellent ######## votes",
    ]
    rng = Random(0)
    texts = [
        re.sub("#", lambda _: str(rng.randrange(10)), template)
        for template in (pii_templates + non_pii_templates) * 10
    ]
    flagged_df = find_pii(documents(spark, list(enumerate(texts))), model).where(
        "size(pii_spans) > 0"
    )
    is_true_positive = [doc_id % 20 < 10 for doc_id in values(flagged_df, "doc_id")]
    assert np.mean(is_true_positive) >= 0.9 and sum(is_true_positive) >= 80


def test_empty_input(spark, model):
    assert (
        find_pii(documents(spark, []), model).select("pii_spans", "redacted").collect()
        == []
    )
    with pytest.raises(ValueError, match="no candidate"):
        fit_pii(generate_corpus_examples(documents(spark, []), count=0))


def test_boosted_trees_are_calibrated_on_xor_and_spark_scores_match_training(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (4000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 0) ^ (features[:, 1] > 1), 0.9, 0.2)
    trees, predicted_probs = fit_boosted_trees(
        features, rng.random(4000) < true_probs, np.arange(4000) % 4 == 0, count=20
    )
    assert abs(predicted_probs - true_probs).mean() < 0.05
    features_df = create_literal_df(
        spark, [(row,) for row in features[:50].tolist()], "features array<double>"
    )
    assert values(features_df, trees.probability(F.col("features"))) == pytest.approx(
        predicted_probs[:50]
    )
