"""Screen all meters and sites for the faults first found by manually inspecting a few of them."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    median,
    nullifzero,
    row_number,
    transform,
    unix_date,
    when,
)

from meterspark.functions.meters import METER_TYPES, meter_type
from meterspark.functions.timestamps import date_of
from meterspark.operators.joins import lookup
from meterspark.operators.meters import (
    join_building_metadata,
    clean_rows,
    decode_meter,
    filter_valid_readings,
)
from meterspark.operators.quantiles import HALF, exact_quantiles
from meterspark.plans.datasets.combining import join_weather
from meterspark.plans.weather.preparation import impute
from meterspark.schemas import METER_KEY
from meterspark.sources.storage import materialize

# A site-day is a dropout if more than this share of its readings is zero ...
DROPOUT_ZERO_SHARE = 0.5
# ... or if the site's median daily mean is more than this many times that day's mean.
DROPOUT_SHORTFALL_FACTOR = 10
# Ratio to the meter type's baseline at which a meter is flagged as an outlier.
OUTLIER_RATIO = 4
# Floating-point tolerance when comparing a daily ratio with the threshold.
RATIO_TOLERANCE = 1e-9
# A meter that reports a constant value for this many hours is considered stuck.
MIN_FLAT_HOURS = 24

# Feature columns used for the multivariate outlier score of a reading.
SCORING_COLUMNS = (
    "reading_log1p",
    "square_feet_log1p",
    "air_temperature",
    "dew_temperature",
)
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
TRIM_SCORE_THRESHOLD = 18.47
MAX_TRIM_ITERATIONS = 20


def find_site_dropout_days(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return the days on which a site's clean readings are mostly zero or far below its median."""
    building_daily = (
        clean_rows(readings)
        .dropna(subset=["ts", "meter_reading"])
        .groupBy("building_id", date_of().alias("dt"))
        .agg(
            count("*").alias("rows"),
            count_if(col("meter_reading") == 0).alias("zeros"),
            F.sum("meter_reading").alias("total"),
        )
    )
    site_daily = (
        join_building_metadata(building_daily, buildings, "site_id", how="inner")
        .groupBy("site_id", "dt")
        .agg(
            F.sum("rows").alias("reading_count"),
            (F.sum("zeros") / F.sum("rows")).alias("zero_share"),
            (F.sum("total") / F.sum("rows")).alias("mean_reading"),
        )
    )
    # Each site has only one row per day here, so the window partitions stay small.
    site_median = median("mean_reading").over(Window.partitionBy("site_id"))
    return site_daily.withColumn("typical_mean", site_median).filter(
        (col("zero_share") > DROPOUT_ZERO_SHARE)
        | (col("mean_reading") < col("typical_mean") / DROPOUT_SHORTFALL_FACTOR)
    )


def compute_intensity_ratios(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compare each meter's median reading per square foot with the median of its type."""
    medians = exact_quantiles(
        filter_valid_readings(readings), METER_KEY, "meter_reading", {"median": HALF}
    )
    buildings_with_area = buildings.filter(col("square_feet") > 0)
    intensities = materialize(
        join_building_metadata(
            medians, buildings_with_area, "square_feet", how="inner"
        ).select(*METER_KEY, (col("median") / col("square_feet")).alias("intensity"))
    )
    type_medians = exact_quantiles(
        intensities, ["meter"], "intensity", {"type_intensity": HALF}
    )
    ratio = when(col("type_intensity") > 0, col("intensity") / col("type_intensity"))
    # Safe to broadcast: there is one row per meter type, so four at most.
    ratios = intensities.join(broadcast(type_medians), "meter").select(
        *intensities.columns,
        "type_intensity",
        ratio.alias("ratio"),
        coalesce(ratio >= OUTLIER_RATIO, lit(False)).alias("is_suspect"),
    )
    return decode_meter(ratios)


def find_high_usage_days(
    readings: DataFrame, buildings: DataFrame, ratio: float = OUTLIER_RATIO
) -> DataFrame:
    """Return meter-days whose mean per square foot is at least ``ratio`` times their type's daily median."""
    daily_means = (
        filter_valid_readings(readings)
        .filter(isnotnull("ts"))
        .groupBy(*METER_KEY, date_of().alias("dt"))
    )
    daily_means = daily_means.agg(avg("meter_reading").alias("mean"))
    means_with_area = join_building_metadata(
        daily_means,
        buildings.filter(col("square_feet") > 0),
        "square_feet",
        how="inner",
    )
    intensity = (col("mean") / col("square_feet")).alias("intensity")
    daily_intensities = materialize(means_with_area.select(*METER_KEY, "dt", intensity))
    type_medians = exact_quantiles(
        daily_intensities, ["meter", "dt"], "intensity", {"norm": HALF}
    )
    type_medians = materialize(type_medians.filter(col("norm") > 0).drop("value_count"))
    ratios = lookup(
        daily_intensities,
        type_medians,
        ["meter", "dt"],
        "inner",
        spread_by="building_id",
    )
    ratios = ratios.select(
        *METER_KEY, "dt", (col("intensity") / col("norm")).alias("ratio")
    )
    return ratios.filter(col("ratio") >= ratio - RATIO_TOLERANCE)


def find_high_usage_episodes(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Group each meter's consecutive high-usage days into episodes, with their peak ratio."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive days.
    run_id = unix_date("dt") - row_number().over(
        Window.partitionBy(*METER_KEY).orderBy("dt")
    )
    episodes = (
        find_high_usage_days(readings, buildings)
        .withColumn("run", run_id)
        .groupBy(*METER_KEY, "run")
        .agg(
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
            count("*").alias("day_count"),
            F.max("ratio").alias("peak_ratio"),
        )
    )
    return decode_meter(episodes.drop("run"))


def remove_outliers_iteratively(
    readings: DataFrame, ratio: float = OUTLIER_RATIO
) -> DataFrame:
    """Remove the meters above ``ratio`` times their type's mean, again and again until none is.

    Every pass only lowers a type's ceiling, so its state is one number per type: each pass is one
    aggregation over the stored per-meter totals, and no plan grows with the number of passes.
    """
    meter_totals = materialize(
        filter_valid_readings(readings)
        .groupBy("meter", "building_id")
        .agg(F.sum("meter_reading").alias("total"), count("*").alias("rows"))
        .withColumn("mean_reading", col("total") / col("rows"))
    )
    threshold_history = {code: [] for code in range(len(METER_TYPES))}
    thresholds = dict.fromkeys(threshold_history, math.inf)
    while thresholds:
        type_stats = (
            meter_totals.filter(
                col("mean_reading") <= _lookup_by_meter_code(thresholds)
            )
            .groupBy("meter")
            .agg(
                (F.sum("total") / F.sum("rows")).alias("mean"),
                F.max("mean_reading").alias("top"),
            )
        )
        thresholds = {
            row.meter: ratio * row.mean
            for row in type_stats.collect()
            if 0 < ratio * row.mean < row.top
        }
        for code, threshold in thresholds.items():
            threshold_history[code].append(threshold)
    exceeded = transform(
        _lookup_by_meter_code(threshold_history),
        lambda threshold: col("mean_reading") > threshold,
    )
    removed_in_round = (
        nullifzero(array_position(exceeded, True)).cast("int").alias("removed_in_round")
    )
    return meter_totals.select(
        meter_type().alias("meter_type"),
        "building_id",
        "mean_reading",
        removed_in_round,
    )


def build_scoring_features(
    readings: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the decoded readings with ``SCORING_COLUMNS``, imputing only the required weather."""
    temperatures = materialize(impute(weather, ["air_temperature", "dew_temperature"]))
    with_metadata = join_building_metadata(
        readings, buildings, "site_id", "square_feet"
    )
    with_weather = join_weather(with_metadata, temperatures)
    log_columns = {
        "reading_log1p": log1p("meter_reading"),
        "square_feet_log1p": log1p("square_feet"),
    }
    return decode_meter(
        with_weather.withColumns(log_columns).select(
            *readings.columns, *SCORING_COLUMNS
        )
    )


def _lookup_by_meter_code(values_by_code: Mapping[int, float | list[float]]) -> Column:
    return coalesce(
        *[
            when(col("meter") == code, lit(value))
            for code, value in values_by_code.items()
        ]
    )
