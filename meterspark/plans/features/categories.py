"""Quantile binning and ordinal encoding of categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from meterspark.functions.bands import quantile_bin
from meterspark.operators.meters import join_building_metadata
from meterspark.operators.ordering import with_row_index
from meterspark.operators.quantiles import compute_quantile_edges

FLOOR_AREA_BINS = 8


def build_category_index(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with its ``level_code`` (sort rank) and ``row_count``."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    indexed_df = with_row_index(counts_df, [column], "level_code")
    return indexed_df.select(column, col("level_code").cast("int"), "row_count")


def bin_by_floor_area(
    readings: DataFrame, buildings: DataFrame, num_bins: int = FLOOR_AREA_BINS
) -> DataFrame:
    """Add ``square_feet`` and its equal-frequency ``bin``, computed over all readings.

    ``bin_without_top`` leaves the top quantile unbinned. All readings of a building have the same
    area, so the bin edges are computed from one row per building, weighted by its reading count.
    """
    weighted_areas = join_building_metadata(
        readings.groupBy("building_id").count(), buildings, "square_feet"
    )
    bin_edges = compute_quantile_edges(
        weighted_areas, {"square_feet": num_bins}, "count"
    )["square_feet"]
    return join_building_metadata(readings, buildings, "square_feet").withColumns(
        {
            "bin": quantile_bin("square_feet", bin_edges),
            "bin_without_top": quantile_bin(
                "square_feet", bin_edges, include_top=False
            ),
        }
    )
