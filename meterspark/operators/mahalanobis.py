"""Squared Mahalanobis distances for scale-invariant multivariate outlier detection."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterspark.operators.covariance import (
    DEPENDENCE_TOLERANCE,
    compute_covariances,
    entry_column_name,
    mean_name,
    sweep,
    upper_triangle,
)
from meterspark.operators.joins import lookup
from meterspark.sources.storage import materialize

# During trimming, rows within this fraction of the distance threshold form the core set.
CORE_SHARE_OF_LIMIT = 0.5


class SingularCovarianceError(ValueError):
    """Raised when a covariance matrix is not invertible, so the distance is undefined."""


@dataclass(frozen=True)
class Baseline:
    """The mean and sample covariance of ``columns`` over ``row_count`` complete rows."""

    columns: Sequence[str]
    row_count: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def precision(self) -> np.ndarray:
        """The inverse covariance matrix; raises ``SingularCovarianceError`` if not invertible."""
        variances = self.covariance.diagonal()
        if (variances > 0).all():
            scale = np.outer(np.sqrt(variances), np.sqrt(variances))
            if np.linalg.eigvalsh(self.covariance / scale).min() > DEPENDENCE_TOLERANCE:
                return np.linalg.inv(self.covariance / scale) / scale
        raise SingularCovarianceError(
            f"The covariance of {list(self.columns)} over {self.row_count} complete rows is "
            "singular: a column is constant or a combination of the others."
        )

    def with_covariance(self, covariance: ArrayLike) -> "Baseline":
        """Return a copy with the same mean and the given covariance matrix."""
        covariance = np.asarray(covariance, dtype=float)
        if covariance.shape != self.covariance.shape or not np.allclose(
            covariance, covariance.T
        ):
            raise ValueError(
                f"Expected a symmetric covariance matrix of {list(self.columns)}."
            )
        if not self.row_count:
            raise ValueError("The baseline has no complete row to take the mean from.")
        return replace(self, covariance=covariance)

    def pooled_with(self, other: "Baseline") -> "Baseline":
        """Return the baseline for the combined rows of this baseline and ``other``."""
        count = self.row_count + other.row_count
        delta = other.mean - self.mean
        other_weight = other.row_count / max(count, 1)
        scatter = (
            self.covariance * (self.row_count - 1)
            + other.covariance * (other.row_count - 1)
            + np.outer(delta, delta) * self.row_count * other_weight
        )
        mean = self.mean + delta * other_weight
        return Baseline(self.columns, count, mean, scatter / max(count - 1, 1))

    def bound_on_distance(self, other: "Baseline", threshold: float) -> float:
        """Return an upper bound on the distance of any row within ``threshold`` of ``other``."""
        delta = other.mean - self.mean
        max_eigenvalue = np.linalg.eigvals(self.precision @ other.covariance).real.max()
        return float(
            (
                np.sqrt(abs(delta @ self.precision @ delta))
                + np.sqrt(threshold * max_eigenvalue)
            )
            ** 2
        )

    def distance(self) -> Column:
        """Return each row's squared distance from the mean, or null if any input is null."""
        return _quadratic_form(
            self.columns,
            lambda i: float(self.mean[i]),
            lambda i, j: float(self.precision[i, j]),
        )


def fit_baseline(df: DataFrame, columns: Sequence[str]) -> Baseline:
    """Fit a baseline to the complete rows of ``df`` in a single aggregation."""
    row = compute_covariances(df, [], columns).first()
    indexes = range(len(columns))
    mean = np.array([row[mean_name(i)] or 0.0 for i in indexes])
    covariance = np.array(
        [[row[entry_column_name(i, j)] for j in indexes] for i in indexes]
    )
    return Baseline(
        columns,
        row.row_count,
        mean,
        covariance * row.row_count / max(row.row_count - 1, 1),
    )


def trim_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float, max_fits: int
) -> Iterator[tuple[Baseline, int]]:
    """Iteratively fit a baseline and permanently drop rows whose distance exceeds ``threshold``.

    Yields each baseline with the number of rows it drops, until none are dropped or ``max_fits``
    is reached.

    Most rows belong to a core set so far below the threshold that a small change in the baseline
    cannot make them outliers. The core is aggregated once, and only the remaining boundary rows are
    rescanned for each fit. The split is recomputed whenever the core could contain an outlier.
    """
    core_df = materialize(df.select(*columns).dropna())
    boundary_df = core_df.limit(0)
    core_threshold = threshold * CORE_SHARE_OF_LIMIT
    baseline = fit_baseline(core_df, columns)
    split_baseline = None
    for _ in range(max_fits):
        distance = baseline.distance()
        if (
            split_baseline is None
            or baseline.bound_on_distance(split_baseline, core_threshold) >= threshold
        ):
            boundary_df = boundary_df.union(core_df.filter(distance > core_threshold))
            core_df = core_df.filter(distance <= core_threshold)
            split_baseline = baseline
            core_baseline = fit_baseline(core_df, columns)
        boundary_df = materialize(boundary_df.filter(distance <= threshold))
        next_baseline = core_baseline.pooled_with(fit_baseline(boundary_df, columns))
        dropped_count = baseline.row_count - next_baseline.row_count
        yield baseline, dropped_count
        if not dropped_count:
            return
        baseline = next_baseline


def score_by_group(
    df: DataFrame,
    baseline_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    min_determinant: float = 1e-9,
) -> DataFrame:
    """Add ``score``: each row's squared distance from its group's complete ``baseline_df`` rows.

    Rows are dropped if their group's baseline has too few rows or a near-singular covariance.
    """
    num_columns = len(columns)
    row_count = col("row_count")
    precision = [
        (-col(entry_column_name(i, j)) * (row_count - 1) / row_count).alias(
            entry_column_name(i, j)
        )
        for i, j in upper_triangle(num_columns)
    ]
    models_df = (
        sweep(compute_covariances(baseline_df, keys, columns), num_columns, num_columns)
        .filter((row_count > num_columns) & (col("determinant") >= min_determinant))
        .select(*keys, *map(mean_name, range(num_columns)), *precision)
    )
    score = _quadratic_form(
        columns, lambda i: col(mean_name(i)), lambda i, j: col(entry_column_name(i, j))
    )
    joined_df = lookup(df, materialize(models_df), keys, "inner", spread_by=columns[0])
    return joined_df.select(*df.columns, score.alias("score"))


def _quadratic_form(
    columns: Sequence[str],
    mean: Callable[[int], Column | float],
    precision: Callable[[int, int], Column | float],
) -> Column:
    deviations = [col(name) - mean(i) for i, name in enumerate(columns)]
    terms = [
        deviations[i] * deviations[j] * (precision(i, j) * (1 if i == j else 2))
        for i, j in upper_triangle(len(columns))
    ]
    # Near the mean, floating-point error can make the sum slightly negative.
    return F.abs(sum(terms))
