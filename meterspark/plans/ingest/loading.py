"""Load raw CSV files into typed tables, quarantining invalid lines.

Every loader takes a ``source``: a directory of files, a glob pattern of directories, a list of
either, or a ``.parquet`` archive of the raw lines. Valid rows are written to ``<output>/<table>``,
and rejected lines, with their folder and file name, to ``<output>/rejected/<table>``. A rerun with
the same output resumes any unfinished work, and fails if the source files have changed.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterspark import schemas
from meterspark.concurrency import run_concurrently_by_name
from meterspark.operators.meters import decode_meter
from meterspark.operators.narrowing import narrow
from meterspark.sources.deliveries import (
    Delivery,
    FileFormat,
    Source,
    resolve_source_paths,
    read_delivery,
)
from meterspark.sources.storage import Location
from meterspark.sources.tables import Tables

# The 'ts' column is named 'timestamp' in the CSV headers.
TIMESTAMP_HEADER_NAMES = {"ts": "timestamp"}
READINGS_FORMAT = FileFormat(
    StructType(
        [schemas.READINGS_TEST_SCHEMA["row_id"], *schemas.READINGS_TRAIN_SCHEMA]
    ),
    ["building_id"],
    TIMESTAMP_HEADER_NAMES,
)
BUILDINGS_FORMAT = FileFormat(schemas.BUILDINGS_SCHEMA, ["building_id", "site_id"])
WEATHER_FORMAT = FileFormat(schemas.WEATHER_SCHEMA, ["site_id"], TIMESTAMP_HEADER_NAMES)

# Name and format of the five source files, keyed by target table.
SOURCE_FILES = {
    "readings_train": ("train.csv", READINGS_FORMAT),
    "readings_test": ("test.csv", READINGS_FORMAT),
    "buildings": ("building_metadata.csv", BUILDINGS_FORMAT),
    "weather_train": ("weather_train.csv", WEATHER_FORMAT),
    "weather_test": ("weather_test.csv", WEATHER_FORMAT),
}


def load_reading_files(
    spark: SparkSession, source: Source, split: str, output: str | None
) -> DataFrame:
    """Load the readings for the 'train' or 'test' split, decoding meter codes to type names."""
    schemas.require_one_of("split", split, schemas.SPLITS)
    return _load_table(spark, source, f"readings_{split}", output)


def load_building_files(
    spark: SparkSession, source: Source, output: str | None
) -> DataFrame:
    """Load the building metadata shared by both splits."""
    return _load_table(spark, source, "buildings", output)


def load_weather_files(
    spark: SparkSession, source: Source, split: str, output: str | None
) -> DataFrame:
    """Load the weather observations for the 'train' or 'test' split."""
    schemas.require_one_of("split", split, schemas.SPLITS)
    return _load_table(spark, source, f"weather_{split}", output)


def read_split(
    spark: SparkSession, source: Source, split: str, narrow_integers: bool = False
) -> tuple[DataFrame, ...]:
    """Read a split's readings, building metadata and weather from source without persisting them.

    ``narrow_integers`` downcasts each integer column to the smallest type that fits its values.
    """
    schemas.require_one_of("split", split, schemas.SPLITS)
    table_names = f"readings_{split}", "buildings", f"weather_{split}"
    readings, buildings, weather = [
        delivery(spark, source, name).rows() for name in table_names
    ]
    readings = decode_meter(readings.drop("folder"))
    weather = weather.drop("folder")
    tables = readings, deduplicate_buildings(buildings), weather
    return (
        tuple(narrow(df, integers_only=True) for df in tables)
        if narrow_integers
        else tables
    )


def delivery(spark: SparkSession, source: Source, table: str) -> Delivery:
    """Read the source files for one table."""
    return read_delivery(spark, source, *SOURCE_FILES[table])


def get_output_location(
    spark: SparkSession,
    source: Source,
    output: str | None,
    *tables: str,
    **settings: Any,
) -> Location:
    """Return an output location whose stages are tied to the current source files of ``tables``."""
    file_names = [SOURCE_FILES[table][0] for table in tables]
    paths = {
        path
        for name in file_names
        for path in resolve_source_paths(spark, source, name)
    }
    return Location.output(spark, output, sorted(paths), **settings)


def ingest_table(
    source: Source,
    table: str,
    output_dir: Location,
    output_name: str | None = None,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a table's typed rows and rejected lines to ``output_dir``, unless already present."""
    with Location.scratch_scope():
        source_files = delivery(output_dir.spark, source, table)
        return source_files.store(
            output_dir / (output_name or table), output_dir / "rejected" / table, shape
        )


def deduplicate_buildings(buildings: DataFrame) -> DataFrame:
    """Deduplicate on ``building_id``, taking the maximum of every other column."""
    non_key_columns = [
        name for name in schemas.BUILDINGS_SCHEMA.names if name != "building_id"
    ]
    return buildings.groupBy("building_id").agg(
        *[F.max(name).alias(name) for name in non_key_columns]
    )


def import_tables(spark: SparkSession, source: Source, data_dir: str) -> Tables:
    """Import the source files into a data directory that all other jobs can run on."""
    output_dir = get_output_location(spark, source, data_dir, *SOURCE_FILES)

    def import_table(table: str) -> None:
        if table == "buildings":
            raw_buildings = ingest_table(source, table, output_dir, "listed_buildings")
            (output_dir / "buildings.parquet").stage(
                lambda: deduplicate_buildings(raw_buildings)
            )
        else:
            unused_columns = set(READINGS_FORMAT.schema.names) - set(
                schemas.TABLE_SCHEMAS[table].names
            )
            ingest_table(
                source,
                table,
                output_dir,
                f"{table}.parquet",
                lambda df: df.drop(*unused_columns),
            )

    run_concurrently_by_name(spark, SOURCE_FILES, import_table)
    return Tables(spark, data_dir)


def _load_table(
    spark: SparkSession, source: Source, table: str, output: str | None
) -> DataFrame:
    return ingest_table(
        source,
        table,
        get_output_location(spark, source, output, table),
        shape=decode_meter,
    )
