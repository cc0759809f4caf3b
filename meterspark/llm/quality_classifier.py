"""Score document quality with regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over log-transformed quality metrics. Spark aggregates the per-class means
and covariances from all labelled rows. The model stores the Cholesky factors of the shrunk
covariances and scores with a native column expression.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
)

from meterspark.llm.quality_rules import compute_quality_metrics
from meterspark.sources.storage import Location

# Each feature is the log ratio of a (numerator, denominator) pair of metrics.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "bullets": ("n_bullet_lines", "n_lines"),
}
FEATURES = ("length", "brevity", *RATIO_FEATURES)
# Added before taking the log, so smaller ratios score about the same as a ratio of 0.
RATIO_FLOOR = 0.05
# Added to every variance, so a constant training feature cannot make the covariance singular.
VARIANCE_FLOOR = 1e-3


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``FEATURES`` for each row; values are finite even for null text."""
    n_words = col("n_words")
    log_ratios = [
        log(col(numerator) / greatest(denominator, lit(1)) + RATIO_FLOOR).alias(name)
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    ]
    length_features = log1p(n_words).alias("length"), (1 / sqrt(n_words + 1)).alias(
        "brevity"
    )
    return compute_quality_metrics(docs).select("doc_id", *length_features, *log_ratios)


@dataclass(frozen=True)
class Gaussian:
    """A class distribution, defined by its mean and the lower Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self) -> Column:
        """Return the log density of a row's ``FEATURES``, up to a class-independent constant."""
        centered = [
            col(name) - mean for name, mean in zip(FEATURES, self.mean.tolist())
        ]
        whitened = [
            _total([weight * value for weight, value in zip(row[: i + 1], centered)])
            for i, row in enumerate(np.linalg.inv(self.factor).tolist())
        ]
        squared_distance = _total([F.pow(value, 2) for value in whitened])
        return -squared_distance / 2 - float(np.log(np.diag(self.factor)).sum())


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A QDA model: low- and high-quality Gaussians, and the prior log odds of high quality."""

    low: Gaussian
    high: Gaussian
    prior_odds: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.02,
    ) -> "QuadraticDiscriminant":
        """Fit the model on ``features`` and ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards
        its own diagonal by ``shrinkage``. Labels are deduplicated; null, invalid and conflicting
        labels are ignored. If either class has no examples, every document gets the same score:
        the smoothed fraction of high-quality examples, or 0.5 if there are no examples at all.
        """
        valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        valid_labels = valid_labels.agg(avg("quality").alias("quality")).filter(
            col("quality").isin(0, 1)
        )
        triu = np.triu_indices(len(FEATURES))
        moments = (
            features.join(valid_labels, "doc_id")
            .groupBy("quality")
            .agg(
                count("*").alias("examples"),
                array(*[avg(name) for name in FEATURES]).alias("mean"),
                array(
                    *[avg(col(FEATURES[i]) * col(FEATURES[j])) for i, j in zip(*triu)]
                ),
            )
        )

        counts = np.zeros(2)
        means = np.zeros((2, len(FEATURES)))
        covariances = np.zeros((2, len(FEATURES), len(FEATURES)))
        for quality, n_examples, mean, second_moments in moments.collect():
            label = int(quality)
            counts[label], means[label] = n_examples, mean
            covariances[label][triu] = covariances[label].T[triu] = second_moments
            covariances[label] -= np.outer(mean, mean)
        pooled = np.tensordot(counts, covariances, 1) / max(counts.sum(), 1)

        def fit_gaussian(label: int) -> Gaussian:
            blended = (1 - pooling) * covariances[label] + pooling * pooled
            diagonal = np.diag(shrinkage * np.diag(blended) + VARIANCE_FLOOR)
            return Gaussian(
                means[label], np.linalg.cholesky((1 - shrinkage) * blended + diagonal)
            )

        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        return cls(
            fit_gaussian(0), fit_gaussian(1 if counts.all() else 0), prior_log_odds
        )

    def score(self) -> Column:
        """Return the probability of high quality given a row's ``FEATURES``."""
        log_odds = self.high.log_density() - self.low.log_density() + self.prior_odds
        return 1 / (1 + exp(-log_odds))

    def save(self, file: Location) -> None:
        """Save the means and Cholesky factors to a new file, for scoring unlabelled corpora."""
        classes = [
            [dist.mean.tolist(), dist.factor.tolist()] for dist in (self.low, self.high)
        ]
        with file.publishing() as temp_file:
            temp_file.write_json(
                {"features": FEATURES, "classes": classes, "odds": self.prior_odds}
            )

    @classmethod
    def load(cls, file: Location) -> "QuadraticDiscriminant":
        """Load a saved model; raise ``ValueError`` if it was fitted on different features."""
        saved = file.read_json()
        if tuple(saved["features"]) != FEATURES:
            raise ValueError(f"{file} was fitted on other features; fit it again.")
        low, high = (Gaussian(*map(np.array, params)) for params in saved["classes"])
        return cls(low, high, saved["odds"])


def _total(terms: list[Column]) -> Column:
    return reduce(operator.add, terms)
