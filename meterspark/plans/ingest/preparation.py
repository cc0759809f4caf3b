"""End-to-end pipeline from raw files to feature tables; reruns skip completed stages."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently_by_name
from meterspark.operators.meters import clean_rows
from meterspark.operators.narrowing import narrowed_alike
from meterspark.plans.datasets.combining import enrich_readings, hourly_weather
from meterspark.plans.features.settings import FeatureSettings
from meterspark.plans.features.transformers import KEYS_AND_LABEL, FeaturePreparation
from meterspark.plans.ingest.loading import (
    SOURCE_FILES,
    deduplicate_buildings,
    get_output_location,
    ingest_table,
)
from meterspark.plans.weather.preparation import clock_offsets
from meterspark.schemas import SPLITS
from meterspark.sources.deliveries import Source
from meterspark.sources.storage import Location


def prepare_features(
    spark: SparkSession,
    source: Source,
    output: str | None,
    settings: FeatureSettings = FeatureSettings(),
) -> dict[str, DataFrame]:
    """Build ``features_train`` and ``features_test`` in ``output`` from the files in ``source``.

    The ingested tables, rejected lines, hourly weather and site offsets are written alongside them.
    Each table is written atomically, so rerunning after an interruption builds only the missing
    ones. A rerun fails if a source file has been added or modified, or if the settings differ.
    """
    output_dir = get_output_location(
        spark, source, output, *SOURCE_FILES, **asdict(settings)
    )
    tables = run_concurrently_by_name(
        spark, SOURCE_FILES, lambda table: ingest_table(source, table, output_dir)
    )
    lag_args = settings.lagged, settings.lag_hours
    buildings, train_weather, test_weather = output_dir.stages(
        register=lambda: deduplicate_buildings(tables["buildings"]),
        hourly_weather_train=lambda: hourly_weather(tables["weather_train"], *lag_args),
        hourly_weather_test=lambda: hourly_weather(tables["weather_test"], *lag_args),
    ).values()
    offsets = (output_dir / "site_offsets").stage(lambda: clock_offsets(train_weather))

    def build_features(readings: DataFrame, weather: DataFrame) -> DataFrame:
        enriched_df = enrich_readings(
            readings.drop("folder"), buildings, weather, offsets, in_time_order=True
        )
        return FeaturePreparation(skip=settings.skip, keep=KEYS_AND_LABEL).transform(
            enriched_df
        )

    train_readings = clean_rows(tables["readings_train"], settings.faulty).drop(
        "row_id"
    )
    test_readings = tables["readings_test"].drop("meter_reading")
    builders = {
        "features_train": lambda: build_features(train_readings, train_weather),
        "features_test": lambda: build_features(test_readings, test_weather),
    }
    with Location.scratch_scope():
        feature_tables = output_dir.stages(
            **narrowed_alike(builders) if settings.narrow_integers else builders
        )
    return dict(zip(SPLITS, feature_tables.values()))
