"""Bin numeric values into fixed bands or quantile bins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from meterspark.functions import ColumnOrName, as_column

NULL_BIN_LABEL = "none"


@dataclass(frozen=True)
class Band:
    """A labelled half-open interval ``[low, high)``, or a single value if the bounds are equal."""

    label: str
    low: float
    high: float = math.inf

    def holds(self, value: Column) -> Column:
        """Return whether ``value`` falls within the band."""
        if self.low == self.high:
            return value == self.low
        return (value >= self.low) & (value < self.high)


# Hourly precipitation in millimetres, used as a model feature. Stations report -1 on error.
PRECIPITATION_BANDS = (
    Band("-1 error", -1, -1),
    Band("0 mm", 0, 0),
    Band("1-19 mm", 1, 20),
    Band("20-99 mm", 20, 100),
    Band("100+ mm", 100),
)
# The same bands with the zero-padded labels that the profile tables use.
PRECIPITATION_PROFILE_BANDS = (
    Band("-1 error", -1, -1),
    Band("00 mm", 0, 0),
    Band("01-19 mm", 1, 20),
    Band("20-99 mm", 20, 100),
    Band("100+ mm", 100),
)
# Number of floors in a building.
FLOOR_COUNT_BANDS = (
    Band("01 flr", 1, 1),
    Band("02-4 flr", 2, 5),
    Band("05-9 flr", 5, 10),
    Band("10-20 flr", 10, 20),
    Band("20+ flr", 20),
)


def band_label(
    value: ColumnOrName,
    bands: Sequence[Band],
    missing: str | None = NULL_BIN_LABEL,
    outside: str | None = NULL_BIN_LABEL,
) -> Column:
    """Return the first matching band's label, ``missing`` for null, or ``outside`` if no match."""
    value = as_column(value)
    label = when(value.isNull(), missing)
    for band in bands:
        label = label.when(band.holds(value), band.label)
    return label.otherwise(outside)


def quantile_bin(
    value: ColumnOrName, edges: Sequence[float], include_top: bool = True
) -> Column:
    """Return the 0-based bin index among ascending quantile ``edges`` as a string; 'none' for null.

    Duplicate edges are merged, so ties always share a bin. Bins are right-closed, and the first
    also includes the minimum. If ``include_top`` is false, values above the second-to-last edge
    are also labelled 'none'.
    """
    if not edges:
        return lit(NULL_BIN_LABEL)
    value = as_column(value)
    is_unbinned = (
        value.isNull() if include_top else value.isNull() | (value > edges[-2])
    )
    label = when(is_unbinned, NULL_BIN_LABEL)
    inner_edges = sorted(set(edges))[1:-1]
    for bin_index, edge in enumerate(inner_edges):
        label = label.when(value <= edge, str(bin_index))
    return label.otherwise(str(len(inner_edges)))
