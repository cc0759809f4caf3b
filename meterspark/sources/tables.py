"""Batch and streaming readers for the input tables in a data directory."""

import posixpath
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterspark import schemas
from meterspark.sources.storage import Location

# With the default maxFileAge, a stream skips files moved in over a week after they were written.
MAX_FILE_AGE = "36500d"
# Source tables for each split's wide table.
TRAIN_TABLES = ("readings_train", "buildings", "weather_train")
TEST_TABLES = ("readings_test", "buildings", "weather_test", "weather_train")


@dataclass(frozen=True)
class Tables:
    """A data directory with each input table stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        schemas.require_one_of("table", name, schemas.TABLE_SCHEMAS)
        return posixpath.join(self.folder, f"{name}.parquet")

    def output(self, path: str | None, *inputs: str, **settings: Any) -> Location:
        """Return an output location whose stages are tagged with a fingerprint of the input tables."""
        input_paths = [self.path(name) for name in sorted(set(inputs))]
        return Location.output(self.spark, path, input_paths, **settings)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = self.path(name)
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)

    def stream(self, name: str, max_batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into size-limited micro-batches."""
        parent_dir, file_name = posixpath.split(self.path(name))
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).options(
            maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = posixpath.join(parent_dir, f"{{{file_name}}}")
        return reader.parquet(pattern)

    def readings(self, split: str = "train") -> DataFrame:
        """Read the meter readings for a split."""
        return self.read(f"readings_{split}")

    def weather(self, split: str = "train") -> DataFrame:
        """Read the raw weather reports for a split."""
        return self.read(f"weather_{split}")

    def buildings(self) -> DataFrame:
        """Read the building metadata."""
        return self.read("buildings")

    def inputs(self, split: str = "train") -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the readings, buildings and weather for a split."""
        return self.readings(split), self.buildings(), self.weather(split)
