"""Ingest delivered files exactly once as they arrive, and track line counts for each file."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from meterspark.concurrency import run_concurrently_by_name
from meterspark.operators.joins import lookup
from meterspark.operators.meters import decode_meter
from meterspark.plans.ingest.loading import SOURCE_FILES
from meterspark.schemas import (
    BIGINT,
    BUILDINGS_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    WEATHER_SCHEMA,
    build_schema,
)
from meterspark.sources.deliveries import (
    Delivery,
    escape_glob,
    read_archived_lines,
    read_file_lines,
)
from meterspark.sources.storage import Location, materialize
from meterspark.sources.tables import MAX_FILE_AGE
from meterspark.streaming.job import StreamJob

FILE_KEY = ["origin", "file_name"]
LEDGER_KEY = ["folder", "file_name", "table_name"]
COUNT_COLUMNS = ["loaded_count", "rejected_count", "empty_count"]
OUTPUT_SCHEMAS = {
    "readings": build_schema(
        folder=STRING,
        split=STRING,
        row_id=BIGINT,
        building_id=BIGINT,
        meter_type=STRING,
        ts=TIMESTAMP_NTZ,
        meter_reading=DOUBLE,
    ),
    "buildings": StructType([*build_schema(folder=STRING), *BUILDINGS_SCHEMA]),
    "weather": StructType(
        [*build_schema(folder=STRING, split=STRING), *WEATHER_SCHEMA]
    ),
    "rejected": build_schema(folder=STRING, file_name=STRING, line=STRING),
}
LEDGER_SCHEMA = build_schema(
    **dict.fromkeys(LEDGER_KEY, STRING), **dict.fromkeys(COUNT_COLUMNS, BIGINT)
)
LINES_SCHEMA = build_schema(origin=STRING, file_name=STRING, line=STRING)
HEADERS_SCHEMA = StructType([*LINES_SCHEMA, *build_schema(folder=STRING)])


def stream_inbox_paths(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the paths of source files in the delivery directories moved into ``inbox``."""
    file_names = ",".join(name for name, _ in SOURCE_FILES.values())
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return (
        reader.schema(schema)
        .load(f"{escape_glob(inbox)}/*/{{{file_names}}}")
        .select("path")
    )


def load_new_deliveries(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Load the files added to ``inbox`` since the last run, and return the ledger."""
    return DeliveryLoader(Location(spark, output)).catch_up(
        stream_inbox_paths(spark, inbox)
    )


class DeliveryLoader(StreamJob):
    """Consume ``stream_inbox_paths`` or archived lines, and append to the typed ``outputs`` tables.

    The result is a ledger of loaded, rejected and empty line counts per file. An archived file can
    span micro-batches, so headers are persisted and lines are buffered until their header arrives.
    """

    def __init__(self, output: Location):
        super().__init__(output)
        self.outputs = {
            name: self.table(name, schema) for name, schema in OUTPUT_SCHEMAS.items()
        }
        self.outputs["ledger"] = self.table(
            "ledger", LEDGER_SCHEMA, resolve=_sum_ledger_counts
        )
        self.headers = self.table("headers", HEADERS_SCHEMA)
        self.waiting = self.table("waiting", LINES_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Headers are committed last, so replaying an incomplete batch selects the same ready lines.
        if self.headers.has_batch(batch_id):
            return
        spark = batch_df.sparkSession
        if "path" not in batch_df.columns:
            lines, new_headers = read_archived_lines(batch_df)
        elif paths := [escape_glob(row.path) for row in batch_df.collect()]:
            lines, new_headers = read_file_lines(spark, paths)
        else:
            return
        is_source_file = col("file_name").isin(
            [name for name, _ in SOURCE_FILES.values()]
        )
        lines, new_headers = (
            materialize(df.filter(is_source_file)) for df in (lines, new_headers)
        )
        headers = self.headers.read().unionByName(new_headers)
        buffered_lines = lookup(
            self.waiting.read(),
            new_headers.select(FILE_KEY),
            FILE_KEY,
            "left_semi",
            "line",
        )
        ready_lines = lookup(
            lines, headers.select(FILE_KEY), FILE_KEY, "left_semi", "line"
        ).unionByName(buffered_lines)

        parsed = run_concurrently_by_name(
            spark, SOURCE_FILES, partial(_parse_lines, ready_lines, headers)
        ).values()
        parsed = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parsed
        )
        output_dfs = _build_batch_outputs(parsed, new_headers)
        run_concurrently_by_name(
            spark,
            output_dfs,
            lambda name: self.outputs[name].append(output_dfs[name], batch_id),
        )
        self.waiting.append(
            lookup(lines, headers.select(FILE_KEY), FILE_KEY, "left_anti", "line"),
            batch_id,
        )
        self.headers.append(new_headers, batch_id)

    def result(self) -> DataFrame:
        return self.outputs["ledger"].read()


def _parse_lines(lines: DataFrame, headers: DataFrame, table: str) -> DataFrame:
    """Parse and materialize one source table's lines, keeping the raw text only for invalid ones."""
    file_name, file_format = SOURCE_FILES[table]
    file_filter = col("file_name") == file_name
    table_name, _, split = table.partition("_")
    metadata = {"file_name": file_name, "table_name": table_name, "split": split}
    parsed_df = decode_meter(
        Delivery(
            file_name,
            file_format,
            lines.filter(file_filter),
            headers.filter(file_filter),
        ).parse()
    )
    materialized_df = materialize(
        parsed_df.withColumn("line", when(~col("usable"), col("line")))
    )
    return materialized_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )


def _build_batch_outputs(
    parsed_df: DataFrame, headers: DataFrame
) -> dict[str, DataFrame]:
    """Build the rows to append to each output table.

    Each of the batch's ``headers`` appears once among the invalid lines and is excluded here.
    """
    is_valid = col("usable")
    line_key = ["folder", "file_name", "line"]
    counts_df = parsed_df.groupBy(*LEDGER_KEY, "usable", "line").agg(
        count("*").alias("lines")
    )
    counts_df = counts_df.join(headers.groupBy(line_key).count(), line_key, "left")
    line_count = col("lines") - zeroifnull("count")
    conditions = is_valid, col("line") != "", col("line") == ""
    count_cols = [
        when(cond, line_count).otherwise(0).alias(name)
        for name, cond in zip(COUNT_COLUMNS, conditions)
    ]
    rejected_df = (
        parsed_df.filter(col("line") != "")
        .select(line_key)
        .exceptAll(headers.select(line_key))
    )
    return {
        **{
            name: parsed_df.filter(is_valid & (col("table_name") == name))
            for name in ("readings", "buildings", "weather")
        },
        "rejected": rejected_df,
        "ledger": _sum_ledger_counts(counts_df.select(*LEDGER_KEY, *count_cols)),
    }


def _sum_ledger_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*LEDGER_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )
