"""Per-group covariance matrices of a few columns, and linear algebra built on them.

Everything is an aggregation or a column expression, so the cost per row does not depend on the
number of groups, and even heavily skewed groups are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, greatest, lit, sqrt, when

# A column is collinear with earlier ones if less than this fraction of its variance is unexplained.
DEPENDENCE_TOLERANCE = 1e-12


def mean_name(i: int) -> str:
    """Return the column name for the mean of variable ``i``."""
    return f"mean_{i}"


def entry_column_name(i: int, j: int) -> str:
    """Return the column name for entry ``(i, j)`` of the symmetric matrix."""
    return f"entry_{min(i, j)}_{max(i, j)}"


def upper_triangle(size: int) -> list[tuple[int, int]]:
    """Return the index pairs of a matrix's upper triangle, including the diagonal."""
    return list(combinations_with_replacement(range(size), 2))


def compute_covariances(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, means and population covariances per group, over complete rows.

    Variables are indexed by position in ``columns``. All covariances of a constant are exactly 0.
    """
    has_variance = [F.min(name) < F.max(name) for name in columns]
    covariances = [
        when(has_variance[i] & has_variance[j], covar_pop(columns[i], columns[j]))
        .otherwise(0.0)
        .alias(entry_column_name(i, j))
        for i, j in upper_triangle(len(columns))
    ]
    means = [
        when(has_variance[i], avg(name)).otherwise(F.min(name)).alias(mean_name(i))
        for i, name in enumerate(columns)
    ]
    complete_df = df.dropna(subset=list(columns))
    return complete_df.groupBy(*keys).agg(
        count("*").alias("row_count"), *means, *covariances
    )


def sweep(matrices_df: DataFrame, size: int, num_pivots: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to each matrix's first ``num_pivots`` variables.

    In the result, the submatrix of swept variables holds its negated inverse, entries between a
    swept and an unswept variable hold least-squares weights, and the rest hold residual
    covariances. A variable that is collinear with earlier ones gets weight 0. ``determinant`` is
    the determinant of the swept variables' correlation matrix.
    """
    variances = {
        f"variance_{k}": col(entry_column_name(k, k)) for k in range(num_pivots)
    }
    matrices_df = matrices_df.withColumns({**variances, "determinant": lit(1.0)})
    for k in range(num_pivots):
        pivot = col(entry_column_name(k, k))
        variance = col(f"variance_{k}")
        is_independent = pivot > DEPENDENCE_TOLERANCE * variance
        inverse = when(is_independent, 1 / pivot).otherwise(0.0)
        swept_columns = {
            "determinant": when(
                is_independent, col("determinant") * pivot / variance
            ).otherwise(0.0)
        }
        for i, j in upper_triangle(size):
            entry = col(entry_column_name(i, j))
            if i == j == k:
                entry = -inverse
            elif k in (i, j):
                entry *= inverse
            else:
                entry -= (
                    col(entry_column_name(i, k))
                    * col(entry_column_name(k, j))
                    * inverse
                )
            swept_columns[entry_column_name(i, j)] = entry
        matrices_df = matrices_df.withColumns(swept_columns)
    return matrices_df.drop(*variances)


def least_squares_by_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit one linear model per group: ``row_count``, ``intercept``, a weight per feature, ``rmse``.

    Each weight is named after its feature, and is 0 if the feature is collinear with earlier ones.
    """
    num_features = len(features)
    swept_df = sweep(
        compute_covariances(df, keys, [*features, label]),
        num_features + 1,
        num_features,
    )
    weights = [col(entry_column_name(i, num_features)) for i in range(num_features)]
    weighted_mean_sum = sum(
        weight * col(mean_name(i)) for i, weight in enumerate(weights)
    )
    return swept_df.select(
        *keys,
        "row_count",
        (col(mean_name(num_features)) - weighted_mean_sum).alias("intercept"),
        *[weight.alias(name) for weight, name in zip(weights, features)],
        sqrt(greatest(entry_column_name(num_features, num_features), lit(0.0))).alias(
            "rmse"
        ),
    )
