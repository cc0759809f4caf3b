"""Modeling jobs that run on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently
from meterspark.operators.meters import is_meter_type
from meterspark.plans.datasets.combining import build_wide_table, hourly_weather
from meterspark.plans.forecasting import linear, load_shapes
from meterspark.plans.forecasting.importance import rank_features
from meterspark.plans.forecasting.model import ForecastModel
from meterspark.plans.weather.preparation import impute, estimate_hour_offsets
from meterspark.sources.storage import materialize, summary_job
from meterspark.sources.tables import TEST_TABLES, TRAIN_TABLES, Tables

READING_KEY = ["building_id", "meter_type", "ts"]


@summary_job
def meter_temperature_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-meter model that separates base load from heating and cooling load."""
    readings, buildings, weather = Tables(spark, data_dir).inputs()
    temperatures = materialize(impute(weather, ["air_temperature"]))
    return linear.fit_temperature_models(readings, buildings, temperatures)


def predict_test_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all clean readings, save the model, and write a prediction for every test row."""
    tables = Tables(spark, data_dir)
    output_dir = tables.output(output, *TRAIN_TABLES, *TEST_TABLES)

    def load_inputs(split: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        readings, buildings, weather = tables.inputs(split)
        return readings, buildings, materialize(hourly_weather(weather))

    (output_dir / "model").ensure(
        lambda staging_dir: ForecastModel.fit(*load_inputs("train")).write(staging_dir)
    )
    model = ForecastModel.load(output_dir / "model")
    return (output_dir / "predictions").stage(
        lambda: model.predict(*load_inputs("test")).select(
            "row_id", *READING_KEY, "prediction"
        )
    )


@summary_job
def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings by their daily electricity load shape in local time."""
    readings, buildings, weather = Tables(spark, data_dir).inputs()
    profiles = load_shapes.compute_daily_profiles(
        readings, buildings, estimate_hour_offsets(weather)
    )
    return load_shapes.cluster_profiles(profiles)
