"""A versioned Parquet table with exactly-once batch appends.

Each commit writes only its own rows to a new version directory, with a manifest listing the current
runs of every partition. A run is the set of files one commit wrote to one partition. The directory
is published by an atomic rename, so an interrupted batch leaves the table unchanged. Concurrent
writers are not supported.

    00000001/part=2016-01-01/   00000001/part=2016-02-01/   00000001/_manifest.json
    00000002/part=2016-02-01/                               00000002/_manifest.json
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterspark.functions.timestamps import date_of
from meterspark.schemas import DATE, require_one_of, build_schema
from meterspark.sources.storage import Location
from meterspark.sources.summaries import create_summary_df

MANIFEST_FILE = "_manifest.json"
PERIODS = ("day", "week", "month")
# When a partition exceeds this many runs, its newest runs are compacted.
MAX_RUNS = 8

# Maps each partition name to the (version, size in bytes) of its runs, oldest first.
Runs = Mapping[str, Sequence[Sequence[int]]]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by the day, week or month of the ``time`` column and a hash bucket of ``keys``."""

    time: str | None = None
    period: str = "month"
    keys: Sequence[str] = ()
    buckets: int = 1

    def __post_init__(self) -> None:
        require_one_of("period", self.period, PERIODS)

    def day(self) -> Column:
        """Return the row's date. Files are sorted by it to enable data skipping."""
        return date_of(self.time or lit(None))

    def bucket(self) -> Column:
        """Return the row's hash bucket number as a string."""
        return pmod(xxhash64(*self.keys), lit(self.buckets)).cast("string")

    def partition(self) -> Column:
        """Return the row's partition name: the period start date, plus ``_<bucket>`` if bucketed."""
        period_start = (
            self.day() if self.period == "day" else trunc(self.day(), self.period)
        )
        bucket_cols = [self.bucket()] if self.keys else []
        return concat_ws(
            "_", coalesce(period_start.cast("string"), lit("undated")), *bucket_cols
        )


@dataclass(frozen=True)
class _Manifest:
    definition: dict
    version: int = 0
    last_batch: int = -1
    runs: Runs = field(default_factory=dict)


class VersionedTable:
    """A stored table that refuses to be opened with another layout or origin than it was made with.

    ``resolve`` merges rows of several batches that stand for the same thing, for example by keeping
    the latest. It is applied on reading and on compacting, so a change never rewrites old rows.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        layout: PartitionLayout = PartitionLayout(),
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.location = location
        self.schema = schema
        self.layout = layout
        self.resolve = resolve
        definition = {
            "layout": asdict(layout),
            "columns": schema.names,
            "inputs": location.origin,
        }
        self._newest = _Manifest(json.loads(json.dumps(definition)))
        self._own_runs: dict[int, set[str]] = {}

    def version(self) -> int:
        """Return the current version, which starts at 0 and increases with every commit."""
        return self._manifest().version

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is committed. Batch IDs must increase, as they do in a stream."""
        return batch <= self._manifest().last_batch

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each partition, keyed by name."""
        return {
            name: sum(size for _, size in runs)
            for name, runs in self._manifest().runs.items()
        }

    def read(
        self, partitions: Iterable[str] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), unaffected by later commits.

        ``predicate`` may reference ``_day``. It is applied before ``resolve``, so it must give the
        same result for all rows that are merged together.
        """
        runs = self._manifest().runs
        partition_names = (
            runs.keys() if partitions is None else runs.keys() & set(partitions)
        )
        return self._read(
            {name: runs[name] for name in sorted(partition_names)}, predicate
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the days and buckets present in ``rows``."""
        if not self._manifest().runs:
            return self.read()
        day_col = self.layout.day().cast("string")
        partition_days = (
            rows.groupBy(self.layout.partition()).agg(collect_set(day_col)).collect()
        )
        days_sql = ", ".join(
            {"NULL", *[f"DATE '{day}'" for _, days in partition_days for day in days]}
        )
        return self.read(
            dict(partition_days), expr(f"_day IS NULL OR _day IN ({days_sql})")
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append already resolved ``rows`` unless ``batch`` is committed, then compact if needed."""
        if batch is None or not self.has_batch(batch):
            self._commit(rows, batch, self._manifest().runs)
        self.compact(MAX_RUNS)

    def replace(self, partitions: Iterable[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``."""
        self._commit(
            rows, None, {**self._manifest().runs, **dict.fromkeys(partitions, ())}
        )

    def compact(self, max_runs: int = 1) -> None:
        """Merge runs until no partition has more than ``max_runs``.

        Compaction is size-tiered: an older run is included only if the newer runs add up to a
        comparable size, so each row is rewritten a logarithmic number of times.
        """
        current_runs = self._manifest().runs
        runs_to_merge = {}
        for name, runs in current_runs.items():
            if len(runs) > max_runs:
                start = max_runs - 1
                while start and runs[start - 1][1] <= 2 * sum(
                    size for _, size in runs[start:]
                ):
                    start -= 1
                runs_to_merge[name] = runs[start:]
        if runs_to_merge:
            retained_runs = {
                name: current_runs[name][: -len(runs)]
                for name, runs in runs_to_merge.items()
            }
            self._commit(
                self._read(runs_to_merge), None, {**current_runs, **retained_runs}
            )

    def expire(self, keep_versions: int = 1) -> None:
        """Delete files this instance wrote that the last ``keep_versions`` versions don't reference."""
        min_version = self.version() - max(keep_versions, 1) + 1
        if not self._folder(min_version).exists():
            return
        referenced_runs = (self._folder(min_version) / MANIFEST_FILE).read_json()[
            "runs"
        ]
        for version in [version for version in self._own_runs if version < min_version]:
            partitions = self._own_runs[version]
            for name in [
                name
                for name in partitions
                if version not in dict(referenced_runs.get(name, ()))
            ]:
                (self._folder(version) / f"part={name}").discard()
                partitions.remove(name)
            if not partitions:
                self._folder(version).discard()
                del self._own_runs[version]

    def superseded_folders(self) -> list[str]:
        """List partition directories from any writer that the current version doesn't reference."""
        referenced = {
            tuple(path.split("/")[-2:]) for path in self._paths(self._manifest().runs)
        }
        all_paths = (self.location / "[0-9]*" / "part=*").matches()
        return [
            path for path in all_paths if tuple(path.split("/")[-2:]) not in referenced
        ]

    def _read(self, runs: Runs, predicate: Column | None = None) -> DataFrame:
        reader = self.location.spark.read.schema(
            StructType([*self.schema, *build_schema(_day=DATE)])
        )
        result_df = create_summary_df(self.location.spark, [], self.schema)
        for needs_merge in (False, True):
            selected_runs = {
                name: run_list
                for name, run_list in runs.items()
                if (len(run_list) > 1) == needs_merge
            }
            if selected_runs:
                df = reader.parquet(*self._paths(selected_runs))
                df = (df if predicate is None else df.filter(predicate)).select(
                    *self.schema.names
                )
                result_df = result_df.unionByName(
                    self.resolve(df) if needs_merge else df
                )
        return result_df

    def _commit(self, rows: DataFrame, batch: int | None, retained_runs: Runs) -> None:
        previous = self._manifest()
        version = previous.version + 1
        runs = {name: run_list for name, run_list in retained_runs.items() if run_list}
        layout_cols = self.layout.partition().alias("part"), self.layout.day().alias(
            "_day"
        )
        rebalanced_df = rows.select(*self.schema.names, *layout_cols).hint(
            "rebalance", "part", "_day"
        )
        with self._folder(version).publishing() as temp_dir:
            writer = rebalanced_df.sortWithinPartitions("part", "_day").write
            writer.partitionBy("part").parquet(temp_dir.path)
            written_partitions = {
                path.rpartition("part=")[2] for path in (temp_dir / "part=*").matches()
            }
            for name in sorted(written_partitions):
                runs[name] = [
                    *runs.get(name, ()),
                    (version, (temp_dir / f"part={name}").size()),
                ]
            last_batch = previous.last_batch if batch is None else batch
            manifest = _Manifest(previous.definition, version, last_batch, runs)
            (temp_dir / MANIFEST_FILE).write_json(asdict(manifest))
        self._newest, self._own_runs[version] = manifest, written_partitions

    def _manifest(self) -> _Manifest:
        version_dirs = (self.location / "[0-9]*").matches()
        version = max(
            (int(path.rpartition("/")[2]) for path in version_dirs), default=0
        )
        if version != self._newest.version:
            manifest_data = (self._folder(version) / MANIFEST_FILE).read_json()
            if (
                stored_definition := manifest_data.get("definition")
            ) != self._newest.definition:
                raise ValueError(
                    f"{self.location} has another layout or other inputs: {stored_definition}"
                )
            self._newest = _Manifest(**manifest_data)
        return self._newest

    def _folder(self, version: int) -> Location:
        return self.location / f"{version:08d}"

    def _paths(self, runs: Runs) -> list[str]:
        return [
            f"{self._folder(run[0])}/part={name}" for name in runs for run in runs[name]
        ]
