"""Suggest categories for unlabelled transactions, using manual overrides as training labels.

The model is a decision list (Yarowsky, 1994). Each feature (the ``clue`` column), such as a word or a word
crossed with an amount bucket, predicts its most frequent label, and a transaction takes the label of its
highest-confidence feature. The model is a table with one row per feature, so training and inference need
only aggregations and a join, and scale to any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize

# Labelled fingerprints that start with these digits are held out of training for evaluation.
HOLDOUT_PATTERN = "^[012]"

# Added to the denominator of each feature's confidence to down-weight rare features.
CONFIDENCE_SMOOTHING = 2

# Every transaction has this feature. It predicts the most frequent label, which serves as the fallback.
_WILDCARD = "*"


def suggest_categories(
    transactions: DataFrame, *, holdout: str = HOLDOUT_PATTERN
) -> DataFrame:
    """Return a ``suggested`` label and its ``confidence`` for each holdout or unlabelled fingerprint."""
    role = (
        F.when(F.isnull("override"), F.when(~F.col("by_rule"), "unlabelled"))
        .when(F.col("cd_transacao").rlike(holdout), "holdout")
        .otherwise("training")
    )
    examples = materialize(
        transactions.groupBy("cd_transacao", "override")
        .agg(
            F.expr("any(rule.ds_categoria IS NOT NULL) AS by_rule"),
            F.min("texto_busca").alias("text"),
            F.max(F.abs("vl_transacao")).alias("amount"),
        )
        .select("cd_transacao", role.alias("role"), "override", "text", "amount")
        .where("role IS NOT NULL")
    )
    features = _extract_features(examples)
    model = materialize(_fit_decision_list(features.where("role = 'training'")))
    best_prediction = F.max(F.struct("confidence", "suggested"))
    # Every row has the wildcard feature, so apply it as a scalar subquery instead of joining on it.
    fallback = model.where(F.col("clue") == _WILDCARD).agg(best_prediction).scalar()
    to_score = features.where("role != 'training'").selectExpr(
        "cd_transacao", "role", f"nullif(clue, '{_WILDCARD}') AS clue"
    )
    return (
        salted_lookup(to_score, model, ["clue"], ["cd_transacao"])
        .groupBy("cd_transacao", "role")
        .agg(best_prediction.alias("best"))
        .withColumn("best", F.greatest("best", fallback))
        .select("cd_transacao", "role", "best.suggested", "best.confidence")
    )


def _extract_features(examples: DataFrame) -> DataFrame:
    """Return one row per example and distinct feature: unigrams, bigrams, word-amount crosses and the wildcard."""
    tokenized = examples.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit("[a-z]+"), 0),
            "size": F.floor(F.log2(F.col("amount") + 1)),
        }
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    amount_crosses = F.transform("words", lambda word: F.concat_ws(" ", word, "size"))
    return tokenized.withColumn(
        "clue",
        F.explode(
            F.array_distinct(
                F.concat("words", bigrams, amount_crosses, F.lit([_WILDCARD]))
            )
        ),
    )


def _fit_decision_list(training: DataFrame) -> DataFrame:
    """Return each feature's most frequent label, with its smoothed relative frequency as the confidence."""
    return (
        training.groupBy("clue", "override")
        .count()
        .groupBy("clue")
        .agg(
            F.max(F.struct("count", "override"))["override"].alias("suggested"),
            (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )
