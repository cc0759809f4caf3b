"""Reports on the completeness, staleness and drift of the weather data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from meterspark.functions.timestamps import HOURS_PER_DAY, date_of, to_epoch_hour
from meterspark.operators.distributions import compute_ks_distance
from meterspark.operators.mahalanobis import score_by_group
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import (
    forward_fill,
    build_hourly_grid,
    get_full_day_span,
)
from meterspark.plans.weather.preparation import (
    WARMEST_LOCAL_HOUR,
    compute_initial_values,
    compute_temperature_curves,
)
from meterspark.schemas import SITE_KEY, WEATHER_MEASURES

OUTLIER_MEASURES = ("air_temperature", "dew_temperature", "sea_level_pressure")
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 16.27


def null_profile(table: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls in each column of any table."""
    counts = table.agg(
        count("*").alias("_rows"),
        *[count_if(isnull(name)).alias(name) for name in table.columns],
    )
    return counts.unpivot("_rows", table.columns, "column_name", "null_count").select(
        "column_name",
        "null_count",
        try_divide(100 * col("null_count"), "_rows").alias("null_percent"),
    )


def compute_site_coverage(weather: DataFrame) -> DataFrame:
    """Return each site's count of timestamped reports and its first and last timestamps."""
    return weather.groupBy(*SITE_KEY).agg(
        count("ts").alias("report_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compute_raw_and_local_curves(imputed: DataFrame) -> DataFrame:
    """Return each site's temperature curve by raw hour and by local hour (shifted to peak at 14:00)."""
    peak_hour = F.min(when(col("is_peak"), col("hour"))).over(
        Window.partitionBy(*SITE_KEY)
    )
    local_hour = pmod(col("hour") - peak_hour + WARMEST_LOCAL_HOUR, lit(HOURS_PER_DAY))
    return (
        compute_temperature_curves(imputed)
        .select(
            *SITE_KEY,
            "mean_air_temperature",
            col("hour").alias("raw"),
            local_hour.alias("local"),
        )
        .unpivot([*SITE_KEY, "mean_air_temperature"], ["raw", "local"], "clock", "hour")
        .select(*SITE_KEY, "clock", "hour", "mean_air_temperature")
    )


def compare_daily_means(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the daily mean of every measure across sites, for each named imputed weather dataset."""
    return (
        union_with_label("dataset", datasets)
        .groupBy("dataset", date_of().alias("dt"))
        .agg(*[avg(name).alias(name) for name in WEATHER_MEASURES])
        .unpivot(["dataset", "dt"], list(WEATHER_MEASURES), "measure", "mean_value")
    )


def imputation_sources(weather: DataFrame) -> DataFrame:
    """Count the observed, forward-filled, fallback and null hours per site and measure."""
    span = get_full_day_span(weather)
    grid = build_hourly_grid(weather, SITE_KEY, WEATHER_MEASURES, span).withColumn(
        "hour", to_epoch_hour()
    )
    # Forward-fill the hour of each observation instead of its value, to derive the value's age.
    hour = col("hour")
    observed_hours = grid.withColumns(
        {name: when(isnotnull(name), hour) for name in WEATHER_MEASURES}
    )
    initial_values = compute_initial_values(weather, WEATHER_MEASURES, span)

    def count_sources(measure: str) -> Column:
        age = hour - col(measure)
        unfilled_count = count_if(age.isNull())
        zero = lit(0).cast("bigint")
        return struct(
            lit(measure).alias("measure"),
            count_if(age == 0).alias("observed_hours"),
            count_if(age > 0).alias("carried_hours"),
            (unfilled_count if measure in initial_values else zero).alias(
                "fallback_hours"
            ),
            (zero if measure in initial_values else unfilled_count).alias("null_hours"),
            zeroifnull(F.max(age)).alias("longest_carry"),
        )

    return (
        forward_fill(observed_hours, SITE_KEY, WEATHER_MEASURES)
        .groupBy(*SITE_KEY)
        .agg(array(*map(count_sources, WEATHER_MEASURES)).alias("tallies"))
        .select(*SITE_KEY, inline("tallies"))
    )


def compute_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the Kolmogorov-Smirnov distance between raw train and test values, per site and measure."""
    values = union_with_label("split", {"train": train, "test": test}).unpivot(
        [*SITE_KEY, "split"], list(WEATHER_MEASURES), "measure", "value"
    )
    sample_filters = {
        "train_count": col("split") == "train",
        "test_count": col("split") == "test",
    }
    return compute_ks_distance(values, [*SITE_KEY, "measure"], "value", sample_filters)


def find_outlier_reports(
    reports: DataFrame, baseline: DataFrame, min_score: float = OUTLIER_SCORE_THRESHOLD
) -> DataFrame:
    """Return reports that are outliers from their site's baseline in temperature, dew point and pressure."""
    candidates = reports.select(*SITE_KEY, "ts", *OUTLIER_MEASURES)
    scored = score_by_group(candidates, baseline, SITE_KEY, OUTLIER_MEASURES)
    return scored.filter(col("score") > min_score)
