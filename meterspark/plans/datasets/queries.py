"""Entry points for the dataset jobs."""

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently
from meterspark.operators.ordering import deterministic_sample, with_row_index
from meterspark.operators.reshaping import union_with_label
from meterspark.plans.datasets.combining import build_wide_table, build_wide_test_table
from meterspark.sources.storage import Location
from meterspark.sources.tables import TEST_TABLES, TRAIN_TABLES, Tables

SAMPLE_SIZE = 1000
READING_SORT_COLUMNS = ("ts", "building_id", "meter", "meter_reading")


def combine_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training readings with building metadata, weather, weather lags and local time."""
    tables = Tables(spark, data_dir)
    location = tables.output(output, *TRAIN_TABLES) / "combined_train"
    return location.stage(
        lambda: build_wide_table(*tables.inputs("train"), in_time_order=True)
    )


def combine_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the wide test table, using hour offsets estimated from the training weather."""
    tables = Tables(spark, data_dir)
    location = tables.output(output, *TEST_TABLES) / "combined_test"
    return location.stage(lambda: build_wide_test_table(tables, in_time_order=True))


def sort_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the readings sorted by time, with a row index for looking up order statistics."""
    tables = Tables(spark, data_dir)
    location = tables.output(output, "readings_train") / "sorted_readings"
    return location.stage(
        lambda: with_row_index(tables.readings(), READING_SORT_COLUMNS, "row_position")
    )


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 test rows for inspection and plotting."""
    return deterministic_sample(
        Tables(spark, data_dir).readings("test"), SAMPLE_SIZE, "row_id"
    )
