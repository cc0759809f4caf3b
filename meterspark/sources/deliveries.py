"""Read delivered CSV files whose column order differs from file to file.

Spark's CSV source maps columns by position, assuming the same order in all files. This module
reads the files as splittable text instead, and parses each line using its own file's header.
"""

import io
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from meterspark import schemas
from meterspark.functions import all_not_null
from meterspark.functions.text import split_csv_line, parse_as
from meterspark.operators.joins import lookup
from meterspark.sources.storage import Location, materialize

Source = str | Sequence[str]


@dataclass(frozen=True)
class FileFormat:
    """The schema of one type of file and the columns required for a line to be valid.

    ``header_names`` maps a column name to its name in the header, where the two differ.
    """

    schema: StructType
    required: Sequence[str]
    header_names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Delivery:
    """The raw ``lines`` of all files named ``file_name``, with each file's first line in ``headers``.

    Both have a ``line`` column and an ``origin`` column that identifies the source file.
    ``headers`` is materialized and also has the name of each file's ``folder``.
    """

    file_name: str
    file_format: FileFormat
    lines: DataFrame
    headers: DataFrame

    def parse(self) -> DataFrame:
        """Return every line with its ``folder``, its typed fields and a ``usable`` flag.

        Missing columns, missing fields and unparseable values become null; unknown columns and
        extra fields are ignored. A line is usable if all required values are non-null.
        """
        columns = self.file_format.schema.fields
        header_names = self.file_format.header_names
        positions = [
            array_position("names", header_names.get(column.name, column.name)) - 1
            for column in columns
        ]
        file_layouts = self.headers.withColumn("names", split_csv_line("line")).select(
            "origin", "folder", array(*positions).alias("positions")
        )
        typed_columns = {
            column.name: parse_as(
                get("fields", get("positions", index)), column.dataType
            )
            for index, column in enumerate(columns)
        }
        parsed = (
            lookup(self.lines, file_layouts, ["origin"], spread_by="line")
            # Explode a one-element array so that filter pushdown cannot re-evaluate the split.
            .withColumn("fields", explode(array(split_csv_line("line")))).withColumns(
                typed_columns
            )
        )
        is_usable = all_not_null(self.file_format.required).alias("usable")
        return parsed.select(
            coalesce("folder", "origin").alias("folder"),
            *typed_columns,
            "line",
            is_usable,
        )

    def rows(self) -> DataFrame:
        """Return the valid lines as typed rows with their folder."""
        return self.parse().filter("usable").drop("line", "usable")

    def rejected(self, invalid_lines: DataFrame | None = None) -> DataFrame:
        """Return ``invalid_lines`` (by default, all of them), excluding empty lines and headers."""
        invalid_lines = (
            self.parse().filter(~col("usable"))
            if invalid_lines is None
            else invalid_lines
        )
        # A header has column names instead of values, so it appears once among the invalid lines.
        lines = invalid_lines.select("folder", "line").exceptAll(
            self.headers.select("folder", "line")
        )
        file_name_col = lit(self.file_name).alias("file_name")
        return lines.filter(col("line") != "").select("folder", file_name_col, "line")

    def store(
        self,
        table: Location,
        rejected: Location,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write the valid rows, with ``transform`` applied to their columns, and the rejects in one pass."""

        def write(staging_dir: Location) -> None:
            # A write has a single schema, so encode each invalid line as JSON in the folder column.
            reject_json = to_json(struct("folder", "line"))
            folder = when(col("usable"), col("folder")).otherwise(reject_json)
            all_rows = transform(self.parse().withColumn("folder", folder).drop("line"))
            empty_df = all_rows.drop("usable").limit(0)
            with table.drafting() as partitioned_dir:
                all_rows.write.partitionBy("usable").parquet(partitioned_dir.path)
                valid_dir = partitioned_dir / "usable=true"
                invalid_dir = partitioned_dir / "usable=false"
                encoded_rejects = (
                    invalid_dir.read_table(empty_df.schema)
                    if invalid_dir.exists()
                    else empty_df
                )
                decoded_rejects = encoded_rejects.select(
                    from_json("folder", "folder string, line string")
                )
                rejected.stage(
                    lambda: self.rejected(
                        decoded_rejects.toDF("parcel").select("parcel.*")
                    )
                )
                if not valid_dir.exists():
                    empty_df.write.parquet(valid_dir.path)
                valid_dir.move_to(staging_dir)

        table.ensure(write)
        return table.read_table()


def is_archive(source: Source) -> bool:
    """Return whether ``source`` refers to ``.parquet`` archives, which store one row per CSV line."""
    paths = _as_list(source)
    return bool(paths) and all(path.rstrip("/").endswith(".parquet") for path in paths)


def resolve_source_paths(
    spark: SparkSession, source: Source, file_name: str
) -> list[str]:
    """Return paths or glob patterns that match each file named ``file_name`` in ``source`` exactly once.

    ``source`` is a folder of files, a glob pattern of such folders, a list of either or an archive.
    """
    if is_archive(source):
        return _as_list(source)
    patterns = [Location(spark, folder) / file_name for folder in _as_list(source)]
    files_by_pattern = {
        pattern.path: files for pattern in patterns if (files := pattern.matches())
    }
    if not files_by_pattern:
        raise FileNotFoundError(f"There is no {file_name} in {source}.")
    files = set().union(*files_by_pattern.values())
    has_overlap = len(files) < sum(map(len, files_by_pattern.values()))
    return (
        [escape_glob(path) for path in sorted(files)]
        if has_overlap
        else list(files_by_pattern)
    )


def read_delivery(
    spark: SparkSession, source: Source, file_name: str, file_format: FileFormat
) -> Delivery:
    """Read every file named exactly ``file_name`` from ``source``; see ``resolve_source_paths``."""
    paths = resolve_source_paths(spark, source, file_name)
    if is_archive(source):
        lines, headers = read_archived_lines(
            spark.read.schema(schemas.CSV_LINES_SCHEMA).parquet(*paths)
        )
    else:
        lines, headers = read_file_lines(spark, paths)
    matches_file_name = col("file_name") == file_name
    lines = lines.filter(matches_file_name) if is_archive(source) else lines
    return Delivery(
        file_name, file_format, lines, materialize(headers.filter(matches_file_name))
    )


def read_archived_lines(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines and the headers of archived files, both with their ``file_name``."""
    lines = archive.withColumn("origin", col("folder"))
    headers = lines.filter(col("line_no") == 1).select(
        "origin", "file_name", "line", "folder"
    )
    return lines.select("origin", "file_name", "line"), headers


def read_file_lines(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and the headers of the files at ``paths``, both with their ``file_name``.

    Tasks read each header directly from its file with PyArrow. If PyArrow cannot open a file, for
    example on a file system that only Hadoop supports, a Spark scan finds its first line instead.
    """
    file_id_columns = col("_metadata.file_path").alias("origin"), "_metadata.file_name"
    lines = spark.read.text(list(paths)).select(
        *file_id_columns, col("value").alias("line"), "_metadata.file_block_start"
    )
    files = spark.read.format("binaryFile").load(list(paths)).select(*file_id_columns)

    def read_first_line(uri: str) -> str | None:
        try:
            file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
            with file_system.open_input_stream(path) as stream:
                return (
                    io.TextIOWrapper(stream, "utf-8-sig").readline().removesuffix("\n")
                )
        except (OSError, UnicodeError, pa.ArrowException):
            return None

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            header_lines = [read_first_line(uri) for uri in batch["origin"].to_pylist()]
            yield batch.append_column("line", pa.array(header_lines, pa.string()))

    headers = materialize(
        files.mapInArrow(read_headers, "origin string, file_name string, line string")
    )
    failed_files = headers.filter(isnull("line")).select("origin")
    if not failed_files.isEmpty():
        first_block_lines = lines.filter(col("file_block_start") == 0)
        first_block_lines = first_block_lines.withColumn(
            "read_order", monotonically_increasing_id()
        )
        fallback_headers = first_block_lines.groupBy("origin", "file_name").agg(
            min_by("line", "read_order")
        )
        headers = headers.dropna().union(
            fallback_headers.join(failed_files, "origin", "left_semi")
        )
    return lines.drop("file_block_start"), headers.withColumn(
        "folder", _extract_folder_name("origin")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _as_list(source: Source) -> list[str]:
    return [source] if isinstance(source, str) else list(source)


def _extract_folder_name(uri_col: str) -> Column:
    encoded_name = substring_index(substring_index(uri_col, "/", -2), "/", 1)
    # A plus sign is literal in a URI path, so escape it to stop url_decode turning it into a space.
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
