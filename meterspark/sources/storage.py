"""Storage on the cluster's shared file system: outputs, resumable stages and scratch tables.

Writes are atomic: a table is written to a hidden sibling directory and then renamed into place.
Data from earlier runs or other writers is never overwritten or deleted.
"""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, format_string, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from meterspark.concurrency import run_concurrently_by_name

log = logging.getLogger(__name__)

ORIGIN_FILE = "_origin.json"
# Parquet size statistics add per-value write overhead and Spark never reads them. The min/max and
# null count statistics used for predicate pushdown are still written.
PARQUET_OPTIONS = {"parquet.size.statistics.enabled": "false"}


@dataclass
class ScratchScope:
    """The scratch directories and cached statistics that live until a ``scratch_scope`` exits."""

    folders: list["Location"] = field(default_factory=list)
    figures: dict = field(default_factory=dict)


_scope: ContextVar[ScratchScope] = ContextVar("scope")


def get_current_scope() -> ScratchScope:
    """Return the innermost ``scratch_scope``, or a throwaway scope if none is active."""
    return _scope.get(ScratchScope())


class Location:
    """A path on any file system that Spark can access. ``location / name`` returns a child path.

    ``origin`` identifies the inputs used to build the stages at and under this path.
    """

    def __init__(self, spark: SparkSession, path: str, origin: Any = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.origin = origin

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name), self.origin)

    def __str__(self) -> str:
        return self.path

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Location":
        """Create a scratch directory under the shared checkpoint directory.

        It is deleted when the enclosing ``scratch_scope`` exits, or otherwise when Spark exits.
        """
        scratch_dir = (
            cls(spark, ensure_checkpoint_dir(spark)) / f"meterspark-{uuid.uuid4().hex}"
        )
        scratch_dir._file_system.mkdirs(scratch_dir._hadoop_path)
        scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
        get_current_scope().folders.append(scratch_dir)
        return scratch_dir

    @staticmethod
    @contextmanager
    def scratch_scope() -> Iterator[None]:
        """On exit, delete the scratch directories created inside the block."""
        scope = ScratchScope(figures=dict(get_current_scope().figures))
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)
            for scratch_dir in scope.folders:
                scratch_dir.discard()
                scratch_dir._file_system.cancelDeleteOnExit(scratch_dir._hadoop_path)

    @classmethod
    def output(
        cls,
        spark: SparkSession,
        path: str | None,
        inputs: Sequence[str] = (),
        **settings: Any,
    ) -> "Location":
        """Return the output location at ``path``, or a scratch directory if ``path`` is None.

        Its stages are tagged with ``settings`` and a fingerprint of the files matching the paths or
        globs in ``inputs``, so a later run never reuses results built from different inputs.
        """
        if path is None:
            return cls.scratch(spark)
        origin = (
            {"files": compute_fingerprint(spark, inputs), **settings}
            if inputs
            else None
        )
        return cls(spark, path, json.loads(json.dumps(origin)))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._file_system.globStatus(self._hadoop_path)
        jvm = self.spark._jvm
        if not statuses:
            return []
        # Fetch the paths as a single string to avoid two Py4J calls per path.
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return (
            jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0").split("\0")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_json(self) -> Any:
        """Read a small JSON file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, which must not exist yet."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(json.dumps(content).encode())

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not publish {target}; is another run writing it?")

    def discard(self) -> None:
        """Recursively delete this directory. Only use on directories the caller created this run."""
        self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def drafting(self) -> Iterator["Location"]:
        """Yield a hidden temporary sibling location, and delete anything left in it on exit."""
        parent, name = posixpath.split(self.path)
        temp_dir = Location(
            self.spark, posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
        )
        try:
            yield temp_dir
        finally:
            temp_dir.discard()

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a temporary location to write to, and rename it to this path on success."""
        if self.exists():
            raise FileExistsError(
                f"{self} already exists; choose another output folder."
            )
        with self.drafting() as temp_dir:
            yield temp_dir
            temp_dir.move_to(self)

    def ensure(self, write_fn: Callable[["Location"], None]) -> None:
        """Create this directory with ``write_fn``, unless it was already built from the same inputs.

        Without an ``origin`` the inputs cannot be compared, so any existing directory is an error.
        """
        if self.origin is None or not self.exists():
            with Location.scratch_scope(), self.publishing() as temp_dir:
                write_fn(temp_dir)
                (temp_dir / ORIGIN_FILE).write_json(self.origin)
        elif (self / ORIGIN_FILE).exists() and (
            self / ORIGIN_FILE
        ).read_json() == self.origin:
            log.info("Reusing the finished stage %s", self)
        else:
            raise FileExistsError(
                f"{self} was made from other inputs; choose another folder."
            )

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table at this path."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back."""
        with self.publishing() as temp_dir:
            df.write.parquet(temp_dir.path)
        return self.read_table(df.schema)

    def stage(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build or reuse a table via ``ensure``. Scratch tables from ``build_fn`` are deleted."""
        schema = None

        def write_stage(temp_dir: Location) -> None:
            nonlocal schema
            df = build_fn()
            df.write.options(**PARQUET_OPTIONS).parquet(temp_dir.path)
            schema = df.schema

        self.ensure(write_stage)
        return self.read_table(schema)

    def stages(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run independent stages concurrently, each in a subdirectory named after it."""
        return run_concurrently_by_name(
            self.spark, builders, lambda name: (self / name).stage(builders[name])
        )

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file under the given paths or globs."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(format_string("%d:%x", count("*"), zeroifnull(digest))).first()[
        0
    ]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, made ready for ``checkpoint()``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = Location(
            spark, checkpoint_dir := tempfile.mkdtemp(prefix="meterspark-")
        )
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that it is computed once and survives executor loss."""
    location = Location.scratch(df.sparkSession) / "rows"
    df.write.options(**PARQUET_OPTIONS).parquet(location.path)
    return location.read_table(df.schema)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    outer_scope = get_current_scope()
    with Location.scratch_scope():
        result_df = build_fn()
        if not result_df.isLocal():
            result_df = materialize(result_df)
            outer_scope.folders.append(get_current_scope().folders.pop())
    return result_df


def summary_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose result is much smaller than its scratch tables to keep only the result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        return materialize_result(spark, lambda: job(spark, *args, **kwargs))

    return wrapper
