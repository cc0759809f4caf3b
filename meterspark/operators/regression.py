"""Linear models that are fitted and evaluated from precomputed moments.

The moments are computed in a single pass. Any feature subset, penalty or union of periods can then
be fitted and evaluated without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterspark.operators.covariance import DEPENDENCE_TOLERANCE
from meterspark.operators.moments import Moments


@dataclass(frozen=True)
class LinearFit:
    """A linear model that predicts the last column of a ``Moments`` from the other columns.

    ``centre`` holds the training means of all columns. Null features are imputed with their mean.
    """

    centre: np.ndarray
    weights: np.ndarray

    @property
    def intercept(self) -> float:
        """The prediction when all features are 0."""
        return float(self.centre[-1] - self.weights @ self.centre[:-1])

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error on the rows summarised by ``moments``."""
        residual_weights = np.append(self.weights, -1.0)
        return float(
            np.sqrt(
                max(
                    residual_weights
                    @ moments.products_about(self.centre)
                    @ residual_weights,
                    0.0,
                )
            )
        )


def fit_ridge_regression(
    moments: Moments,
    penalty: float = 0.0,
    standardize: bool = False,
    features: Sequence[int] | None = None,
) -> LinearFit:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared weights.

    The intercept is not penalised. With ``standardize``, the penalty applies to the weights of
    features scaled to unit variance. ``features`` lists the feature indexes to fit (all by
    default). If the solution is not unique, the minimum-norm solution is returned.
    """
    covariance = moments.products_about(moments.means)
    variances = covariance.diagonal()[:-1]
    active_features = [
        i
        for i in (range(len(variances)) if features is None else features)
        if variances[i] > 0
    ]
    weights = np.zeros_like(variances)
    if active_features:
        penalties = penalty * (
            variances[active_features] if standardize else np.ones(len(active_features))
        )
        normal_matrix = covariance[np.ix_(active_features, active_features)] + np.diag(
            penalties
        )
        # Scale to a unit diagonal so that the collinearity check is independent of feature units.
        scale = np.sqrt(normal_matrix.diagonal())
        inverse = np.linalg.pinv(
            normal_matrix / np.outer(scale, scale), DEPENDENCE_TOLERANCE, True
        )
        weights[active_features] = (
            inverse @ (covariance[active_features, -1] / scale) / scale
        )
    return LinearFit(moments.means, weights)
