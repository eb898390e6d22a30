"""A quality classifier trained on trusted documents and an unlabelled corpus, with no negative examples.

Each text is represented by how far its features deviate above or below the mean of the trusted texts. The features
cover its structure and the surprisal of its word and character n-grams (see ``familiarity``).

Spark groups all texts into cells by their two largest deviations and averages each cell. The number of cells is
bounded regardless of corpus size, so the class prior and the weights are fitted on all documents without sampling
(see ``positive_unlabelled``).
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.batches import apply_in_chunks
from spinledger.llm.columns import let
from spinledger.llm.familiarity import SURPRISAL_FEATURES, fit_surprisals, no_surprisals
from spinledger.llm.positive_unlabelled import estimate_prior, minimize_risk
from spinledger.llm.text_features import FEATURES, measure
from spinledger.operators.lookups import salted_lookup
from spinledger.runtime.scratch import materialize, scratch_scope, write_with_metrics

# Deviations are quantized to this many levels. With 19 features there are at most (38 * 6) ** 2 = 51,984 cells.
QUANTIZATION_LEVELS = 6

# Lower bound on a feature's scale, which is otherwise two standard deviations over the trusted texts.
_MIN_SCALE = 0.04
# Word count at which each feature is considered half reliable. A few words are enough to identify a language.
_SHRINKAGE_WORD_COUNTS = [5 if name in SURPRISAL_FEATURES else 100 for name in FEATURES]


@dataclass(frozen=True)
class QualityModel:
    """A linear model that weights deviations above and below the mean. ``prior`` is the fraction of good texts."""

    centres: tuple[float, ...] = (0.0,) * len(FEATURES)
    spreads: tuple[float, ...] = (1.0,) * len(FEATURES)
    weights: tuple[float, ...] = (0.0,) * (2 * len(FEATURES))
    bias: float = 3.0
    prior: float = 1.0
    surprisals: np.ndarray = field(
        default_factory=no_surprisals, repr=False, compare=False
    )

    def score(
        self, documents: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a quality score from 0 to 1 computed over the full text. Null texts and texts without words score 0.

        The score depends only on the text, so duplicate rows and identical texts score the same. No shuffle is needed.
        An existing ``output`` column is overwritten and all others are preserved, even for empty input.
        """
        return documents.withColumn(output, self.score_of(F.col(text)))

    def score_of(self, text: Column) -> Column:
        def score_features(features: Column) -> Column:
            penalties = F.zip_with(
                _compute_deviations(features, self.centres, self.spreads),
                F.lit(list(self.weights)),
                _multiply,
            )
            margin = F.aggregate(
                penalties, F.lit(self.bias), lambda acc, penalty: acc - penalty
            )
            return F.when(
                features[len(FEATURES)] > 0, 1 / (1 + F.exp(-margin))
            ).otherwise(0.0)

        return let(_extract_features(text, self.surprisals), score_features)


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_ngram_documents: int = 100_000,
) -> QualityModel:
    """Fit a model with the ``documents`` whose ``key`` is in ``trusted`` as positives and all documents as unlabelled.

    The trusted documents should be a representative sample of the good ones. Trusted keys are deduplicated, and a
    null key is never trusted. Texts without words are excluded. If no trusted text remains, there is no evidence
    against any text, so the model accepts every text that has words.

    N-grams are counted over at most about ``max_ngram_documents`` trusted keys, sampled by hash. That is few enough to
    broadcast, which avoids shuffling the texts. The prior and the weights are fitted on all documents.
    """
    spark = documents.sparkSession
    texts_df = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    with scratch_scope(spark):
        trusted_keys = write_with_metrics(
            trusted.select(
                F.col(key).alias("id"), F.lit(True).alias("trusted")
            ).distinct()
        )
        sampled_keys_df = trusted_keys.rows.where(
            F.pmod(F.xxhash64("id"), max(trusted_keys.count, 1)) < max_ngram_documents
        )
        surprisals = fit_surprisals(
            texts_df.join(F.broadcast(sampled_keys_df), "id", "left_semi")
        )
        features_df = materialize(
            texts_df.select(
                "id", _extract_features(F.col("text"), surprisals).alias("measures")
            )
        )
        training_df = materialize(
            salted_lookup(
                features_df.where(F.col("measures")[len(FEATURES)] > 0),
                trusted_keys.rows,
                ["id"],
            )
        )
        feature_cols = [F.col("measures")[i] for i in range(len(FEATURES))]
        scales = [
            F.greatest(2 * F.stddev_pop(column), F.lit(_MIN_SCALE))
            for column in feature_cols
        ]
        means, scales = (
            training_df.where("trusted")
            .agg(F.array(*map(F.avg, feature_cols)), F.array(*scales))
            .first()
        )
        if None in means:
            return QualityModel()
        cells = _aggregate_cells(
            training_df.select(
                "trusted",
                _compute_deviations(F.col("measures"), means, scales).alias("point"),
            )
        )
    positive_counts = cells[:, 0]
    unlabelled_counts = cells[:, 1]
    centroids = cells[:, 2:]
    prior = estimate_prior(centroids, positive_counts, unlabelled_counts)
    bias, weights = minimize_risk(centroids, positive_counts, unlabelled_counts, prior)
    return QualityModel(
        tuple(means), tuple(scales), tuple(weights.tolist()), bias, prior, surprisals
    )


def _extract_features(text: Column, surprisals: np.ndarray) -> Column:
    return apply_in_chunks(
        partial(measure, surprisals=surprisals), "array<double>", text
    )


def _compute_deviations(
    features: Column, means: tuple[float, ...], scales: tuple[float, ...]
) -> Column:
    """Return the log of each feature's scaled deviation above and below its mean, or 0 within one scale unit.

    Features of short texts are noisy, so they are shrunk towards the mean. Low surprisal is never penalized.
    """
    word_count = features[len(FEATURES)]

    def compute_deviation_pair(mean: Column, i: Column) -> Column:
        reliability = F.sqrt(
            word_count / (word_count + F.lit(_SHRINKAGE_WORD_COUNTS)[i])
        )
        deviation = (features[i] - mean) / F.lit(list(scales))[i] * reliability
        shortfall = F.when(
            ~i.isin(*map(FEATURES.index, SURPRISAL_FEATURES)), -deviation
        )
        return F.array(
            *[F.log(F.greatest(side, F.lit(1.0))) for side in (deviation, shortfall)]
        )

    return F.flatten(F.transform(F.lit(list(means)), compute_deviation_pair))


def _aggregate_cells(df: DataFrame) -> np.ndarray:
    """Return the trusted text count, total text count and mean ``point`` for each cell."""
    quantized_sql = f"transform(point, (x, at) -> struct(int(least(2 * x, {QUANTIZATION_LEVELS - 1})) AS level, at AS measure))"
    cell_key = F.expr(
        f"filter(slice(sort_array({quantized_sql}, false), 1, 2), each -> each.level > 0)"
    ).cast("string")
    means = [F.avg(F.col("point")[i]) for i in range(2 * len(FEATURES))]
    cells = (
        df.groupBy(cell_key.alias("cell"))
        .agg(F.count("trusted"), F.count("*"), *means)
        .toArrow()
        .sort_by("cell")
    )
    # Round off floating-point differences caused by Spark's nondeterministic summation order.
    return np.column_stack([column.to_numpy() for column in cells.columns[1:]]).round(6)


def _multiply(left: Column, right: Column) -> Column:
    return left * right
