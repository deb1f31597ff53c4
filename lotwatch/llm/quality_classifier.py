"""Score quality with regularised quadratic discriminant analysis over document statistics.

Good and bad documents are each modelled as a Gaussian over a few transformed statistics. Each class
covariance is shrunk toward the pooled covariance, then toward the pooled diagonal (Friedman, 1989).
The score is the posterior probability of the good class, from the difference in log-densities.

Fitting is a single aggregation of sums and products over all labelled rows. Scoring is map-only.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, lit

from lotwatch.llm import statistics
from lotwatch.llm.batches import Columns, map_texts_to_struct
from lotwatch.llm.statistics import (
    count_character_classes,
    count_duplicate_lines,
    count_repeated_words,
)
from lotwatch.llm.words import split_words
from lotwatch.operators.skew import fits_broadcast

FEATURES = (
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "echoed_word_share",
    "repeated_word_share",
    "repeated_line_share",
)
THRESHOLD = 0.7

# Keeps the covariance positive definite when a feature is constant across all labelled rows.
_MIN_VARIANCE = 1e-4
# Additive smoothing: pseudo-counts of plain words and letters added to every text.
# Without them, sampling noise would turn very short texts into outliers.
_PRIOR_WORDS, _PRIOR_CHARS = 8, 40


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: its prior, mean, and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to an additive constant."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = (whitened**2).sum(axis=0)
        return (
            np.log(self.prior) - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted class distributions. A class with no examples is None and is never predicted."""

    good: Gaussian | None
    bad: Gaussian | None

    def score(self, features: Column) -> Column:
        """Return the probability that a document is good, given its ``quality_features``.

        The score is always 1 if there were no bad training examples, and 0 if all were bad.
        """
        if self.bad is None or self.good is None:
            return lit(float(self.bad is None))

        def compute_posterior(batch: pa.Array) -> pa.Array:
            matrix = batch.flatten().to_numpy().reshape(len(batch), -1)
            log_odds = self.good.log_density(matrix) - self.bad.log_density(matrix)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(compute_posterior, "double")(features)


def quality_features() -> Column:
    """Compute ``FEATURES`` from the full ``text``. Values are finite for any text, including null."""
    return map_texts_to_struct("text", _extract_features, "features array<double>")[
        "features"
    ]


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the discriminant on the ``docs`` that have a match in ``labels`` (doc_id, quality)."""
    if fits_broadcast(labels):
        # Pre-filter only when the labels can be broadcast. Otherwise, computing features for every
        # text is cheaper than shuffling the texts for the join.
        docs = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    return fit_discriminant(
        docs.select("doc_id", quality_features().alias("features")), labels
    )


def fit_discriminant(
    features: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on the rows of ``features`` (doc_id, features) labelled with a ``quality`` of 1 or 0.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight then given to the pooled diagonal. Rows with any other label or a null id are
    ignored. Rows and labels are not deduplicated, so every occurrence counts.
    """
    moments = _compute_class_moments(
        features.join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)"), "doc_id"
        )
    )
    n_rows = sum(n for n, _, _ in moments.values())
    pooled = sum(n / n_rows * covariance for n, _, covariance in moments.values())
    classes = {}
    for quality, (n, mean, covariance) in moments.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(pooled) + _MIN_VARIANCE
        )
        classes[quality] = Gaussian(n / n_rows, mean, np.linalg.cholesky(shrunk))
    return QualityModel(good=classes.get(1), bad=classes.get(0))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    features: Column | None = None,
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    The score depends only on the row's full text or precomputed ``features``, so duplicate rows get
    the same score. Null text is treated as an empty string. Empty input produces empty output.
    """
    score = model.score(quality_features() if features is None else features)
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``score_quality`` predicts 1."""
    return docs.filter(model.score(quality_features()) >= threshold)


def _compute_class_moments(
    labelled_df: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the row count, mean and covariance of each class."""
    feature_exprs = [col("features")[index] for index in range(len(FEATURES))]
    pairs = combinations_with_replacement(feature_exprs, 2)
    stats_df = labelled_df.groupBy("quality").agg(
        F.count("*"),
        array(*map(avg, feature_exprs)),
        array(*(avg(a * b) for a, b in pairs)),
    )
    moments = {}
    for quality, n, mean, second_moments in stats_df.collect():
        upper = np.zeros((len(mean), len(mean)))
        upper[np.triu_indices(len(mean))] = second_moments
        moments[quality] = (
            n,
            np.array(mean),
            upper + np.triu(upper, 1).T - np.outer(mean, mean),
        )
    return moments


def _extract_features(texts: pa.Array) -> Columns:
    words = split_words(texts)
    char_counts = count_character_classes(texts).T
    n_words = words.per_text + _PRIOR_WORDS
    non_space_chars = (
        char_counts.sum(axis=0) - char_counts[statistics.SPACE] + _PRIOR_CHARS
    )
    fingerprints = words.sketches(1)
    text_indices = words.owner
    consecutive_repeats = text_indices[1:][
        (fingerprints[1:] == fingerprints[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ]
    columns = [
        np.log(n_words),
        np.log(non_space_chars / n_words),
        _arcsine_proportion(char_counts[statistics.CAPITAL], non_space_chars),
        _arcsine_proportion(char_counts[statistics.DIGIT], non_space_chars),
        _arcsine_proportion(char_counts[statistics.PUNCTUATION], non_space_chars),
        _arcsine_proportion(char_counts[statistics.SYMBOL], non_space_chars),
        _arcsine_proportion(
            np.bincount(consecutive_repeats, minlength=len(texts)), n_words
        ),
        _arcsine_proportion(count_repeated_words(words), n_words),
        _arcsine_proportion(
            count_duplicate_lines(texts)[1],
            pc.binary_length(texts).to_numpy() + _PRIOR_CHARS,
        ),
    ]
    return {"features": list(np.column_stack(columns))}


def _arcsine_proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``count / total``."""
    return np.arcsin(np.sqrt(count / total))
