"""Numeric feature transforms. Values outside a transform's domain return null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    floor,
    lit,
    log,
    signum,
    sin,
    sqrt,
    try_subtract,
    when,
)

from meterspark.functions import ColumnOrName, as_column

# Reference year for computing building age.
AGE_REFERENCE_YEAR = 2019
# The outdoor temperature, in degrees Celsius, at which a building needs no heating or cooling.
BALANCE_TEMPERATURE = 18.0


def building_age(
    year_built: ColumnOrName = "year_built", as_of_year: int = AGE_REFERENCE_YEAR
) -> Column:
    """Return a building's age in ``as_of_year``, regardless of the reading date."""
    return try_subtract(lit(as_of_year), as_column(year_built))


def safe_sqrt(value: ColumnOrName) -> Column:
    """Return the square root, or null for a negative value."""
    return when(as_column(value) >= 0, sqrt(value))


def cyclic_encoding(name: str, period: float) -> dict[str, Column]:
    """Encode a periodic column as ``<name>_sin`` and ``<name>_cos`` so the cycle wraps around."""
    angle = col(name) * math.tau / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def degree_hours(
    temperature: ColumnOrName = "air_temperature",
    balance_point: float = BALANCE_TEMPERATURE,
) -> dict[str, Column]:
    """Return heating and cooling degrees relative to the balance point; null for null input."""
    delta = as_column(temperature) - balance_point
    return {
        "heating_degrees": when(delta >= 0, 0.0).otherwise(-delta),
        "cooling_degrees": when(delta <= 0, 0.0).otherwise(delta),
    }


def log_scale_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Map finite numbers to order-preserving integer buckets without knowing their range.

    Buckets have equal width on a log scale, with ``resolution`` buckets per factor of e.
    """
    # No positive double has a logarithm below -745, so the shifted bucket is always positive.
    bucket = floor(log(F.abs(value)) * resolution) + 750 * resolution
    return coalesce(signum(value).cast("bigint") * bucket, lit(0))
