"""Base class for micro-batch streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterspark.sources.storage import Location
from meterspark.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``.

    The checkpoint determines the rows in each micro-batch, and the tables track committed batch
    IDs. Replaying an incomplete batch after a restart on the same directory is therefore idempotent.
    """

    def __init__(self, output: Location):
        self.output = output
        self.tables: list[VersionedTable] = []

    def table(self, name: str, schema: StructType, **options: Any) -> VersionedTable:
        """Open a versioned table under ``output`` and register it with the job."""
        self.tables.append(VersionedTable(self.output / name, schema, **options))
        return self.tables[-1]

    def fixed(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a static table that is built on the job's first start and reused afterwards."""
        return Location(
            self.output.spark, (self.output / name).path, "first start"
        ).stage(build_fn)

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply ``batch_df`` to the job's tables, unless ``batch_id`` is already committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        keep_versions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, or with ``availableNow`` if unset.

        If ``keep_versions`` is set, files written by this run are deleted once a table's last
        ``keep_versions`` versions no longer reference them. Set it high enough for all readers
        to finish first.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Location.scratch_scope():
                self.apply_batch(batch_df, batch_id)
            for table in self.tables if keep_versions else ():
                table.expire(keep_versions)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, stream_df: DataFrame, keep_versions: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df, keep_versions=keep_versions).awaitTermination()
        return self.result()
