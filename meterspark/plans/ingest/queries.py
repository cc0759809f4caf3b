"""Ingestion jobs that run on a data directory whose ``csv_lines`` table archives the raw files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently_by_name
from meterspark.operators.reshaping import union_with_label
from meterspark.plans.ingest import loading
from meterspark.plans.ingest.preparation import prepare_features
from meterspark.schemas import DOUBLE, SPLITS, STRING, build_schema
from meterspark.sources.storage import summary_job
from meterspark.sources.summaries import create_summary_df
from meterspark.sources.tables import Tables

NARROWING_REPORT_SCHEMA = build_schema(
    table_name=STRING,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    narrow_type=STRING,
)


def load_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw readings for both splits, quarantining invalid lines."""
    return _load_splits(spark, data_dir, output, loading.load_reading_files)


def load_buildings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw building metadata, quarantining invalid lines."""
    return loading.load_building_files(
        spark, _get_archive_path(spark, data_dir), output
    )


def load_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw weather observations for both splits, quarantining invalid lines."""
    return _load_splits(spark, data_dir, output, loading.load_weather_files)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source line the loaders would reject, for reporting to the data provider."""
    source = _get_archive_path(spark, data_dir)
    files_by_table = run_concurrently_by_name(
        spark, loading.SOURCE_FILES, partial(loading.delivery, spark, source)
    )
    return union_with_label(
        "table_name",
        {table: files.rejected() for table, files in files_by_table.items()},
    )


def _as_float(value: float | None) -> float | None:
    return None if value is None else float(value)


def _get_archive_path(spark: SparkSession, data_dir: str) -> str:
    return Tables(spark, data_dir).path("csv_lines")


def _load_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    loader: Callable[..., DataFrame],
) -> DataFrame:
    source = _get_archive_path(spark, data_dir)
    dfs_by_split = run_concurrently_by_name(
        spark, SPLITS, lambda split: loader(spark, source, split, output)
    )
    return union_with_label("split", dfs_by_split).select(
        "folder", "split", *dfs_by_split["train"].columns[1:]
    )
