"""Tests for the positive-unlabelled quality classifier, evaluated on held-out labels. Low-quality text is synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spinledger.llm import familiarity, quality
from spinledger.llm.inputs import read_table, read_trusted_documents
from spinledger.llm.positive_unlabelled import minimize_risk
from spinledger.llm.quality import fit_quality
from spinledger.llm.queries import QUALITY_THRESHOLD, quality_scores
from spinledger.llm.text_features import FEATURES, measure
from tests.llm.corpus import BLANK_ROWS, documents, generate_text
from tests.support.rows import assert_rows, values

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:12] * 80,
]


def to_gibberish(text):
    """Replace lowercase ASCII letters with random consonants, preserving the text's structure."""
    rng = Random(text)
    return re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    """Return the scored sample documents, a mask of the trusted ones and the fitted model."""
    corpus_df = read_table(spark, sample_dir, "documents")
    trusted_df = read_trusted_documents(spark, sample_dir)
    model = fit_quality(corpus_df, trusted_df)
    rows = model.score(corpus_df).collect()
    return (
        rows,
        np.isin([row.doc_id for row in rows], values(trusted_df, "doc_id")),
        model,
    )


def test_estimates_prior_and_rejects_low_quality_text_using_only_positive_labels(spark):
    clean_rows = [(n, generate_text(n, 100 + n)) for n in range(300)]
    low_quality_rows = [
        (1000 + n, TEXT_CORRUPTIONS[n % 3](generate_text(-n, 150))) for n in range(100)
    ]
    trusted_df = documents(
        spark, [*clean_rows[::2], clean_rows[0], (None, ""), (9999, ""), *BLANK_ROWS]
    )
    model = fit_quality(
        documents(spark, [*clean_rows, *low_quality_rows, *BLANK_ROWS]), trusted_df
    )
    assert model.prior == pytest.approx(0.75, abs=0.03)

    accepted = [
        (1, generate_text("new", 300)),
        (1, generate_text("new", 300)),
        (None, generate_text("long", 30_000)),
        (2, generate_text("short", 3)),
    ]
    rejected = [
        *(
            (n, corrupt(generate_text("new", 300)))
            for n, corrupt in enumerate(TEXT_CORRUPTIONS)
        ),
        *BLANK_ROWS,
    ]
    rejected += [(5, to_gibberish(generate_text("new", 300))), (6, "404 Not Found")]
    scored_df = model.score(documents(spark, accepted + rejected))
    expected = [(*row, row in accepted, "mine") for row in accepted + rejected]
    assert_rows(
        scored_df.select("doc_id", "text", F.col("score") >= QUALITY_THRESHOLD, "id"),
        expected,
    )


def test_accepts_non_blank_text_when_no_documents_are_trusted(spark):
    model = fit_quality(documents(spark, []), documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    scored_df = model.score(documents(spark, [(1, "!!!"), (2, "")]))
    assert_rows(
        scored_df.select("doc_id", F.col("score") >= QUALITY_THRESHOLD),
        [(1, True), (2, False)],
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = (
        quality_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[1] > 0.98 and recalls[0] > 0.9


def test_rejects_well_formed_text_with_unfamiliar_vocabulary(spark, sample):
    rows, is_trusted, model = sample
    texts = [to_gibberish(rows[i].text) for i in np.flatnonzero(is_trusted)] + [
        "buy now buy now",
        "404 Not Found",
    ]
    assert (
        max(values(model.score(documents(spark, list(enumerate(texts)))), "score"))
        < QUALITY_THRESHOLD
    )


def test_scores_and_risk_match_row_level_reference(sample):
    rows, is_trusted, model = sample
    raw_features = np.array(
        measure(pa.array([row.text for row in rows]), model.surprisals).to_pylist()
    )
    word_counts = raw_features[:, -1:]
    deviations = (
        (raw_features[:, :-1] - model.centres)
        / model.spreads
        * np.sqrt(word_counts / (word_counts + quality._SHRINKAGE_WORD_COUNTS))
    )
    lower_deviations = np.where(
        np.isin(FEATURES, familiarity.SURPRISAL_FEATURES), 0, -deviations
    )
    feature_matrix = np.log(
        np.maximum(np.dstack([deviations, lower_deviations]), 1)
    ).reshape(len(rows), -1)

    def compute_scores(bias, weights):
        return 1 / (1 + np.exp(feature_matrix @ weights - bias))

    def compute_risk(scores):
        positive_term = model.prior * scores[is_trusted].mean()
        return model.prior - positive_term + max(scores.mean() - positive_term, 0)

    fitted_scores = compute_scores(model.bias, model.weights)
    assert [row.score for row in rows] == pytest.approx(fitted_scores)
    reference_scores = compute_scores(
        *minimize_risk(
            feature_matrix, is_trusted.astype(float), np.ones(len(rows)), model.prior
        )
    )
    assert compute_risk(fitted_scores) == pytest.approx(
        compute_risk(reference_scores), abs=5e-4
    )


def test_surprisal_features_avoid_self_leakage_and_are_batch_independent():
    texts = pa.array(
        [generate_text(n, 50) for n in range(20)] + ["", None, "q", "xyzzy qwq"]
    )
    surprisals = familiarity.counts_to_surprisals(familiarity.count_ngrams(texts))
    batch_features = np.transpose(
        familiarity.compute_surprisal_features(texts, surprisals)
    )
    per_text_features = [
        np.ravel(familiarity.compute_surprisal_features(texts[i : i + 1], surprisals))
        for i in range(len(texts))
    ]
    assert batch_features == pytest.approx(np.array(per_text_features))
    assert batch_features[-1, -1] == 1 and batch_features[:20, -1].max() < 0.2
