"""Build the full profiling report in a single resumable run."""

from pyspark.sql import DataFrame

from meterspark.operators.reshaping import union_with_label
from meterspark.plans.datasets.combining import join_weather, hourly_weather
from meterspark.plans.datasets.splitting import summarize_split
from meterspark.plans.profiling import daily, meters, rollups, shapes
from meterspark.plans.profiling.weather_effects import (
    find_most_common_values,
    compute_lag_correlations,
    compute_variable_correlations,
)
from meterspark.plans.quality.tagging import compute_faulty_share
from meterspark.plans.weather import audits
from meterspark.plans.weather.preparation import (
    EXPLORED_LAG_MEASURES,
    clock_offsets,
    impute,
)
from meterspark.schemas import SITE_HOUR_KEY, SPLITS, WEATHER_MEASURES
from meterspark.sources.tables import TRAIN_TABLES, Tables


def build_profiling_report(tables: Tables, output: str | None) -> dict[str, DataFrame]:
    """Write each profile to its own table under ``output`` and return the profiles by name.

    Shared intermediates (the imputed weather, the clock offsets and the two rollups) are built
    once, in ``output/shared``. Rerunning after an interruption builds only the missing tables,
    and fails if an input table has changed in the meantime.
    """
    output_dir = tables.output(output, *TRAIN_TABLES, "weather_test")
    readings, buildings, weather = tables.inputs("train")

    shared_dir = output_dir / "shared"
    lagged_weather, building_days, site_hours = shared_dir.stages(
        hourly_weather=lambda: hourly_weather(weather, EXPLORED_LAG_MEASURES),
        building_days=lambda: rollups.aggregate_by_building_day(readings, buildings),
        site_hours=lambda: rollups.aggregate_by_site_hour(readings, buildings),
    ).values()
    offsets, weather_hours = shared_dir.stages(
        site_offsets=lambda: clock_offsets(lagged_weather),
        weather_hours=lambda: join_weather(
            site_hours, lagged_weather.select(*SITE_HOUR_KEY, *WEATHER_MEASURES)
        ),
    ).values()

    def build_null_profile() -> DataFrame:
        return union_with_label(
            "split",
            {split: audits.null_profile(tables.weather(split)) for split in SPLITS},
        )

    def build_weather_comparison() -> DataFrame:
        return audits.compare_daily_means(
            {"train": lagged_weather, "test": impute(tables.weather("test"))}
        )

    # Submit the slowest stages first so that shorter ones can use the remaining idle cores.
    profiles = output_dir.stages(
        daily_mean_by_quantile_bin=lambda: daily.compute_means_by_quantile_bin(
            building_days, weather_hours
        ),
        building_vs_peers=lambda: meters.compare_with_peers(readings, buildings),
        correlation_matrix=lambda: compute_variable_correlations(
            readings, buildings, lagged_weather
        ),
        lag_correlation=lambda: compute_lag_correlations(
            readings, buildings, lagged_weather
        ),
        compare_weather_daily=build_weather_comparison,
        floor_area_by_age_bin=lambda: daily.compute_floor_area_by_age(building_days),
        feature_histograms=lambda: shapes.compute_variable_histograms(
            building_days, weather_hours
        ),
        reading_histogram=lambda: shapes.compute_reading_histograms(readings),
        histogram_by_meter=lambda: shapes.compute_meter_type_histograms(readings),
        split_summary=lambda: summarize_split(readings),
        daily_mean=lambda: daily.compute_daily_means(readings),
        daily_mean_by_meter=lambda: daily.compute_means_by_meter_type(readings),
        daily_mean_by_use=lambda: daily.compute_means_by_primary_use(
            readings, buildings
        ),
        daily_mean_by_site=lambda: daily.by_site(building_days),
        daily_mean_by_segment=lambda: daily.compute_means_by_time_segment(
            site_hours, offsets
        ),
        daily_mean_by_day_type=lambda: daily.compute_means_by_day_type(
            site_hours, offsets
        ),
        daily_mean_by_band=lambda: daily.compute_means_by_band(
            building_days, weather_hours
        ),
        top_steam_buildings=lambda: meters.get_top_buildings(readings),
        top_precipitation_values=lambda: find_most_common_values(
            weather_hours, "precip_depth_1_hr"
        ),
        building_vs_rest_daily=lambda: meters.compare_with_other_meters(readings),
        problem_share=lambda: compute_faulty_share(readings),
        weather_null_profile=build_null_profile,
        weather_coverage_by_site=lambda: audits.compute_site_coverage(weather),
        hourly_temperature_profile=lambda: audits.compute_raw_and_local_curves(
            lagged_weather
        ),
    )
    return profiles | output_dir.stages(
        box_stats=lambda: shapes.compute_overview_box_stats(
            profiles["daily_mean_by_meter"], buildings
        ),
        daily_mean_density=lambda: daily.compute_time_segment_densities(
            profiles["daily_mean_by_segment"]
        ),
    )
