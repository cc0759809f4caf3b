"""Profile individual meters and compare a suspected outlier with its peers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    isnotnull,
    when,
)

from meterspark.concurrency import run_concurrently
from meterspark.functions.meters import METER_TYPES, meter_code
from meterspark.functions.timestamps import date_of
from meterspark.operators.meters import (
    join_building_metadata,
    decode_meter,
    filter_valid_readings,
)
from meterspark.operators.ordering import top_k
from meterspark.operators.quantiles import (
    HALF,
    compute_box_plot_stats,
    compress_for_medians,
    aggregate_value_buckets,
    exact_quantiles,
)
from meterspark.schemas import METER_KEY
from meterspark.sources.storage import materialize

TOP_N = 10
# Means are rounded to this many decimal places for ranking, so near-equal values tie.
RANKING_DECIMALS = 6


@dataclass(frozen=True)
class SuspectMeter:
    """A suspected outlier meter, its site, and the floor area threshold for larger buildings."""

    building_id: int
    meter_type: str
    site_id: int
    square_feet: int


# The meter that dominates the steam readings.
STEAM_SUSPECT = SuspectMeter(
    building_id=1099, meter_type="steam", site_id=13, square_feet=332884
)


def build_meter_inventory(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return the metadata, meter types and row count of each building that has readings."""
    meter_type_exprs = [
        when(bool_or(col("meter") == meter_code(name)), name)
        for name in sorted(METER_TYPES)
    ]
    inventory_df = readings.groupBy("building_id").agg(
        array_compact(array(*meter_type_exprs)).alias("meter_types"),
        count("*").alias("row_count"),
    )
    return join_building_metadata(inventory_df, buildings).select(
        *buildings.columns, "meter_types", "row_count"
    )


def compute_summary_statistics(readings: DataFrame) -> DataFrame:
    """Compute each meter's count, exact median, mean and maximum, plus its type's exact median.

    The readings are scanned twice: once to aggregate them into value buckets, and once to expand
    the buckets that contain a median.
    """
    valid_df = filter_valid_readings(readings)
    value_col = "meter_reading"
    buckets_df = materialize(aggregate_value_buckets(valid_df, METER_KEY, value_col))
    compressed_df = materialize(
        compress_for_medians(valid_df, buckets_df, [METER_KEY, ["meter"]], value_col)
    )
    meter_medians, type_medians = run_concurrently(
        readings.sparkSession,
        lambda: exact_quantiles(
            compressed_df, METER_KEY, value_col, {"median_reading": HALF}, "rows"
        ),
        lambda: exact_quantiles(
            compressed_df, ["meter"], value_col, {"type_median": HALF}, "rows"
        ),
    )
    basic_stats = buckets_df.groupBy(*METER_KEY).agg(
        F.sum("rows").alias("reading_count"),
        (F.sum("total") / F.sum("rows")).alias("mean_reading"),
        F.max("highest").alias("max_reading"),
    )
    # Safe to broadcast: one median per meter type, so at most four rows.
    joined_df = basic_stats.join(meter_medians, METER_KEY).join(
        broadcast(type_medians), "meter"
    )
    stat_columns = [
        "reading_count",
        "median_reading",
        "mean_reading",
        "max_reading",
        "type_median",
    ]
    return decode_meter(joined_df.select(*METER_KEY, *stat_columns))


def get_top_buildings(
    readings: DataFrame, meter_type: str = "steam", top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` buildings by mean reading for one meter type."""
    building_means = (
        _filter_by_meter_type(readings, meter_type)
        .groupBy("building_id")
        .agg(avg("meter_reading").alias("mean_reading"))
    )
    top_buildings = top_k(
        building_means, top_n, F.round("mean_reading", RANKING_DECIMALS), "building_id"
    )
    return top_buildings.select("building_id", "place", "mean_reading")


def get_larger_building_readings(
    readings: DataFrame, buildings: DataFrame, suspect: SuspectMeter = STEAM_SUSPECT
) -> DataFrame:
    """Return readings of the suspect's meter type from buildings with a larger floor area."""
    larger_buildings = buildings.filter(
        col("square_feet") > suspect.square_feet
    ).select("building_id")
    return join_building_metadata(
        _filter_by_meter_type(readings, suspect.meter_type),
        larger_buildings,
        how="left_semi",
    )


def compare_with_other_meters(
    readings: DataFrame, suspect: SuspectMeter = STEAM_SUSPECT
) -> DataFrame:
    """Compare the suspect meter's daily mean with that of all other meters of the same type."""
    is_suspect = col("building_id") == suspect.building_id
    reading = col("meter_reading")
    return (
        readings.filter(
            (col("meter") == meter_code(suspect.meter_type)) & isnotnull("ts")
        )
        .groupBy(date_of().alias("dt"))
        .agg(
            avg(when(is_suspect, reading)).alias("building_mean"),
            avg(when(~is_suspect, reading)).alias("rest_mean"),
        )
    )


def compare_with_peers(
    readings: DataFrame, buildings: DataFrame, suspect: SuspectMeter = STEAM_SUSPECT
) -> DataFrame:
    """Compute box plot statistics for the suspect meter, its site peers and larger buildings."""
    is_suspect = col("building_id") == suspect.building_id
    cohort_conditions = {
        "building": is_suspect,
        "site_peers": ~is_suspect & (col("site_id") == suspect.site_id),
        "larger_buildings": col("square_feet") > suspect.square_feet,
    }
    cohort_readings = (
        join_building_metadata(
            _filter_by_meter_type(readings, suspect.meter_type),
            buildings,
            "site_id",
            "square_feet",
        )
        .withColumns(cohort_conditions)
        .unpivot("meter_reading", list(cohort_conditions), "cohort", "is_member")
        .filter("is_member")
    )
    return compute_box_plot_stats(
        materialize(cohort_readings), ["cohort"], "meter_reading"
    )


def _filter_by_meter_type(readings: DataFrame, meter_type: str) -> DataFrame:
    return readings.filter(
        (col("meter") == meter_code(meter_type)) & isnotnull("meter_reading")
    )
