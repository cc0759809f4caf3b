"""Second moments of many nullable columns, for correlation matrices and linear models.

One aggregate expression per column pair does not scale to hundreds of pairs, so each task reduces
its rows to a few small matrices with NumPy. These partial aggregates merge exactly (Chan, Golub and
LeVeque, 1979): first into a fixed number of buckets on the executors, then on the driver.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE_BUCKETS = 64
ROWS_PER_CHUNK = 100_000
PARTIAL_SCHEMA = "lane int, groups binary"

# Maps each group key to the four ``Moments`` matrices, stacked in one array.
_Groups = dict[tuple, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Pairwise statistics, where entry [a, b] covers the rows with non-null columns a and b.

    ``count`` is the row count, ``mean`` the mean of a, ``squares`` the sum of squared deviations
    of a, and ``products`` the sum of products of the deviations of a and b. ``squares`` is exactly
    0 for a column that is constant on those rows.
    """

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(*_merge_moments(self._stacked(), other._stacked()))

    @property
    def row_count(self) -> int:
        """The number of rows, assuming at least one column has no nulls."""
        return int(self.count.max())

    @property
    def means(self) -> np.ndarray:
        """The mean of each column, or 0 for an all-null column."""
        return self.mean.diagonal()

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        denominator = np.sqrt(self.squares) * np.sqrt(self.squares.T)
        matrix = np.divide(
            self.products,
            denominator,
            out=np.full_like(denominator, np.nan),
            where=denominator > 0,
        )
        np.fill_diagonal(matrix, np.sign(matrix.diagonal()))
        return matrix.clip(-1, 1)

    def products_about(self, centre: np.ndarray) -> np.ndarray:
        """Return the mean products of deviations from ``centre``, imputing nulls as ``centre``."""
        shift = self.mean - centre[:, None]
        return (self.products + self.count * shift * shift.T) / self.row_count

    def _stacked(self) -> np.ndarray:
        return np.stack([self.count, self.mean, self.squares, self.products])


def collect_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    pool_size: str | None = None,
    pool_variance: str | None = None,
) -> dict[tuple, Moments]:
    """Collect the moments of ``columns`` per group. ``group_by`` must have low cardinality.

    A pre-aggregated row can represent ``pool_size`` rows that differ only in the first column.
    That column then holds their mean, and ``pool_variance`` holds their population variance.
    """
    input_df = df.select(
        *group_by,
        (col(pool_size) if pool_size else lit(1)).cast("double").alias("_size"),
        (zeroifnull(pool_variance) if pool_variance else lit(0.0)).alias("_variance"),
        *[col(name).cast("double").alias(f"_{i}") for i, name in enumerate(columns)],
    )
    partials_df = (
        input_df.mapInArrow(
            partial(_summarise_partition, key_count=len(group_by)), PARTIAL_SCHEMA
        )
        .repartition("lane")
        .mapInArrow(_merge_partition, PARTIAL_SCHEMA)
    )
    groups = _merge_all(pickle.loads(row.groups) for row in partials_df.collect())
    return {key: Moments(*matrices) for key, matrices in groups.items()}


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], key_count: int
) -> Iterator[pa.RecordBatch]:
    partials = (
        groups
        for chunk in _iter_chunks(batches)
        for groups in _summarise_chunk(chunk, key_count)
    )
    yield _serialize_groups(_merge_all(partials))


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    serialized = (groups for batch in batches for groups in batch["groups"].to_pylist())
    yield _serialize_groups(_merge_all(map(pickle.loads, serialized)))


def _serialize_groups(groups: _Groups) -> pa.RecordBatch:
    bucket = TaskContext.get().partitionId() % MERGE_BUCKETS
    return pa.record_batch(
        {"lane": pa.array([bucket], pa.int32()), "groups": [pickle.dumps(groups)]}
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _summarise_chunk(chunk: pa.Table, key_count: int) -> Iterator[_Groups]:
    """Yield partial moments for each combination of group key and null pattern."""
    keys = chunk.columns[:key_count]
    columns = [column.to_numpy() for column in chunk.columns[key_count:]]
    key_codes = [
        key.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in keys
    ]
    sort_keys = np.vstack(
        [*key_codes, np.packbits([np.isnan(column) for column in columns], axis=0)]
    )
    order = np.lexsort(sort_keys)
    values = np.empty((len(columns), len(order)))
    for column, row in zip(columns, values):
        column.take(order, out=row, mode="clip")
    boundaries = np.flatnonzero(np.diff(sort_keys[:, order]).any(axis=0)) + 1
    for start, stop in pairwise([0, *boundaries, len(order)]):
        key = tuple(column[order[start]].as_py() for column in keys)
        segment = values[:, start:stop]
        yield {
            key: _compute_moment_matrices(
                segment[2:], sizes=segment[0], variances=segment[1]
            )
        }


def _compute_moment_matrices(
    values: np.ndarray, sizes: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute the stacked moments of ``values``: one variable per row, all NaN or without NaNs."""
    present = ~np.isnan(values[:, 0])
    values[~present] = 0
    # Shift by the first value so that the deviations of a constant variable are exactly 0.
    origin = values[:, :1]
    deviations = values - origin
    offset = deviations @ sizes[:, None] / sizes.sum()
    deviations -= offset
    deviations *= np.sqrt(sizes)
    products = deviations @ deviations.T
    products[0, 0] += variances @ sizes
    stats = sizes.sum(), origin + offset, products.diagonal()[:, None], products
    return np.stack([stat * np.outer(present, present) for stat in stats])


def _merge_all(partials: Iterable[_Groups]) -> _Groups:
    merged: _Groups = {}
    for groups in partials:
        for key, matrices in groups.items():
            merged[key] = (
                _merge_moments(merged[key], matrices) if key in merged else matrices
            )
    return merged


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_count, left_mean, left_squares, left_products = left
    right_count, right_mean, right_squares, right_products = right
    count = left_count + right_count
    right_weight = right_count / np.maximum(count, 1)
    delta = right_mean - left_mean
    delta_weight = left_count * right_weight
    return np.stack(
        [
            count,
            left_mean + delta * right_weight,
            left_squares + right_squares + delta * delta * delta_weight,
            left_products + right_products + delta * delta.T * delta_weight,
        ]
    )
