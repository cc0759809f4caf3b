"""Write pages to WARC archives, read archives as records, and assemble the records into captures.

Archives pass through Spark's built-in text source as raw bytes. They therefore work on any file
system that Spark supports, are streamed rather than loaded into memory, and are committed like any
other output when a task runs twice.
"""

import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterspark.llm.batches import CHUNK_BYTES, split_batches, map_arrow_batches
from meterspark.llm.expressions import coalesce_to_empty
from meterspark.llm.http_bodies import decode_responses
from meterspark.llm.warc_format import (
    BLANK_LINE,
    GZIP_WBITS,
    serialize_capture,
    parse_records,
)
from meterspark.operators.joins import lookup
from meterspark.sources.storage import Location, materialize, materialize_result

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, fields map<string, string>, http_head string,
    payload binary, payload_bytes long, payload_digest string, problem string, file string
"""
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
COMPANION_RECORD_TYPES = ("request", "metadata")
LINK_FIELDS = ("record_id", "record_type", "concurrent_to", "refers_to", "problem")
RECORD_OVERHEAD_BYTES = 1000
# Ways to match a companion record to a capture, from most to least reliable.
RESPONSE_ID, RESPONSE_LINK, COMPANION_LINK, OWN_LINK, OWN_ID = range(5)


def write_archives(
    pages_df: DataFrame,
    output_dir: Location,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write each row as a capture in ``.warc.gz`` files, unless ``output_dir`` already has them.

    The payload is the ``html`` in UTF-8, empty for null, and a metadata record holds the
    ``page_id``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with
    the largest id become responses and the rest become revisits; a null id sorts lowest. Exact
    duplicate rows are written as duplicate records, and a null URL as ``about:blank``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce_to_empty("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("sha1"),
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "payload"):
            captures = [
                serialize_capture(page, date, compression_level)
                for page in chunk.to_pylist()
            ]
            yield pa.record_batch(
                {"value": [_strip_trailing_zero_byte(capture) for capture in captures]}
            )

    def write_files(staging_dir: Location) -> None:
        grouped_by_digest = payloads_df.where(
            length("payload") >= min_revisit_bytes
        ).groupBy("sha1")
        originals_df = grouped_by_digest.agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        duplicates_df = materialize(
            originals_df.where(col("copies") > 1).drop("copies")
        )
        is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
        annotated_df = lookup(payloads_df, duplicates_df, ["sha1"], spread_by="page_id")
        annotated_df = annotated_df.withColumn(
            "original", when(is_revisit, col("original"))
        )
        lines_df = map_arrow_batches(
            annotated_df, serialize_batches, "value binary"
        ).select(col("value").cast("string"))
        lines_df.write.text(staging_dir.path, compression="none", lineSep="\0")
        for path in (staging_dir / "part-*.txt").matches():
            archive = Location(
                staging_dir.spark, f"{path.removesuffix('.txt')}.warc.gz"
            )
            Location(staging_dir.spark, path).move_to(archive)

    output_dir.ensure(write_files)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    with_bodies: bool = True,
) -> DataFrame:
    """Read the archives at a path or glob pattern into ``RECORD_SCHEMA`` rows, one task per file.

    Payload size and digest are computed from the payload bytes. Corrupt records and bytes outside
    any record are returned as rows with ``problem`` set. Spark splits a large uncompressed file at
    arbitrary offsets, where records cannot be distinguished from payloads; reading such a file
    raises an error that asks for gzip compression.

    Spark cannot push column pruning into the parser. Pass ``columns`` if only some are needed, and
    set ``with_bodies`` to false to return null for response payloads.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType([schema[name] for name in columns or schema.names])
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            pair
            for chunk in split_batches(batches, "piece")
            for pair in zip(
                *[column.to_numpy(zero_copy_only=False) for column in chunk.columns]
            )
        )
        buffer, buffered_bytes = [], 0
        for file_path, file_segments in groupby(segments, itemgetter(0)):
            for record in parse_records(map(itemgetter(1), file_segments)):
                if (
                    not with_bodies
                    and record.get("record_type") in PRIMARY_RECORD_TYPES
                ):
                    record.pop("payload", None)
                buffer.append(record | {"file": file_path})
                buffered_bytes += (
                    len(record.get("payload", b"")) + RECORD_OVERHEAD_BYTES
                )
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    file_path = col("_metadata.file_path")
    split_file_error = raise_error(
        concat(lit("Compress this archive with gzip to read it: "), file_path)
    )
    segments_df = spark.read.text(path, lineSep=BLANK_LINE.decode()).select(
        when(col("_metadata.file_block_start") == 0, file_path)
        .otherwise(split_file_error)
        .alias("file"),
        col("value").cast("binary").alias("piece"),
    )
    return map_arrow_batches(segments_df, parse_batches, schema)


def assemble_captures(
    records_df: DataFrame, companions_per_row: int = 1000
) -> DataFrame:
    """Join materialized records into rows of ``capture_id, part, response, requests, metadata``.

    ``response`` is a response, revisit or resource record, with whichever reader columns were
    selected. A companion (request or metadata) record is assigned to the response linked to it by
    ``concurrent_to`` in either direction (the smallest id, if several), or else to the capture of a
    record that it references. Companions without a response form a capture with a null one.

    Records with ``problem`` set are dropped. Duplicate responses produce duplicate rows, while
    companions are deduplicated. A capture with more than ``companions_per_row`` companions is split
    across additional rows with ``part`` above 0 and no response.
    """
    valid_df = records_df.where(col("problem").isNull()).drop("problem")
    primary_df = valid_df.where(col("record_type").isin(*PRIMARY_RECORD_TYPES))
    companions_df = valid_df.where(col("record_type").isin(*COMPANION_RECORD_TYPES))
    capture_ids_df = materialize(_resolve_capture_ids(primary_df, companions_df))
    oversized_df = (
        capture_ids_df.groupBy("capture_id")
        .count()
        .where(col("count") > companions_per_row)
    )
    num_parts = coalesce(ceil(col("count") / companions_per_row), lit(1))
    capture_ids_df = lookup(
        capture_ids_df, materialize(oversized_df), ["capture_id"], spread_by="record_id"
    ).select(
        *_hash_prefixed_keys("record_id"),
        "capture_id",
        pmod(xxhash64("record_id"), num_parts).cast("int").alias("part"),
    )

    def get_distinct_companions(record_type: str) -> Column:
        def is_first_occurrence(record: Column, index: Column) -> Column:
            is_duplicate = record.record_id.eqNullSafe(
                get("companions", index - 1).record_id
            )
            return (record.record_type == record_type) & ~is_duplicate

        return F.filter("companions", is_first_occurrence)

    def compare_by_id(left: Column, right: Column) -> Column:
        ids = left.record_id, right.record_id
        return when(ids[0] < ids[1], -1).when(ids[0] > ids[1], 1).otherwise(0)

    companion_structs_df = companions_df.select(
        *_hash_prefixed_keys("record_id"), struct("*").alias("record")
    )
    assigned_df = companion_structs_df.join(capture_ids_df, ["hash", "record_id"]).drop(
        "hash"
    )
    grouped_df = assigned_df.groupBy(*_hash_prefixed_keys("capture_id"), "part").agg(
        array_sort(collect_list("record"), compare_by_id).alias("companions")
    )
    responses_df = primary_df.select(
        *_hash_prefixed_keys("record_id"),
        lit(0).alias("part"),
        struct("*").alias("response"),
    ).withColumnRenamed("record_id", "capture_id")
    return responses_df.join(grouped_df, ["hash", "capture_id", "part"], "full").select(
        "capture_id",
        "part",
        "response",
        coalesce(get_distinct_companions("request"), array()).alias("requests"),
        coalesce(get_distinct_companions("metadata"), array()).alias("metadata"),
    )


def read_pages(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """Read archives back into pages, resolving each revisit to its original payload.

    Each capture with a response yields ``page_id, payload_bytes, payload_digest, record_type`` and
    ``refers_to``, the id of the revisited page. Ids come from the metadata and are null if absent.
    ``with_content`` adds ``url`` and ``html``, decoded by ``decode_responses``. If a revisit's
    original is not in the input files, all of its payload columns are null.
    """
    inherited_columns, own_columns = ["payload_bytes", "payload_digest"], [
        "record_type"
    ]
    read_columns = [*LINK_FIELDS, "payload", *inherited_columns]
    if with_content:
        inherited_columns += ["http_head", "payload"]
        own_columns.append("target_uri")
        read_columns += ["http_head", "target_uri"]

    def build_pages() -> DataFrame:
        metadata_text = when(
            col("record_type") == "metadata", col("payload").cast("string")
        )
        page_id = regexp_extract(metadata_text, r"(?m)^page-id: (\S+)", 1).try_cast(
            "long"
        )
        records_df = read_records(spark, path, read_columns, with_content).withColumn(
            "page_id", page_id
        )
        records_df = materialize(
            records_df if with_content else records_df.drop("payload")
        )
        captures_df = assemble_captures(records_df)
        flattened_df = captures_df.where(col("response").isNotNull()).select(
            "capture_id",
            array_min("metadata.page_id").alias("page_id"),
            *[f"response.{name}" for name in (*own_columns, *inherited_columns)],
            col("response.refers_to").alias("original_id"),
        )
        pages_df = _resolve_revisits(materialize(flattened_df), inherited_columns)
        output_columns = [
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ]
        if not with_content:
            return pages_df.select(output_columns)
        url = col("target_uri").alias("url")
        return decode_responses(
            pages_df.select(*output_columns, url, "http_head", "payload")
        )

    return materialize_result(spark, build_pages)


def _resolve_revisits(
    captures_df: DataFrame, inherited_columns: Sequence[str]
) -> DataFrame:
    """Copy each original's ``inherited_columns`` to its revisits, with its id as ``refers_to``."""
    is_revisit = col("record_type") == "revisit"
    originals_df = captures_df.where(~is_revisit).select(
        col("capture_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *[col(name).alias(f"original_{name}") for name in inherited_columns],
    )
    resolved_df = lookup(
        captures_df, originals_df.distinct(), ["original_id"], spread_by="capture_id"
    )
    return resolved_df.withColumns(
        {
            name: when(is_revisit, col(f"original_{name}")).otherwise(col(name))
            for name in inherited_columns
        }
    )


def _resolve_capture_ids(primary_df: DataFrame, companions_df: DataFrame) -> DataFrame:
    """Map each companion's ``record_id`` to a ``capture_id``, using only ids.

    Each id first gets a candidate capture: itself if it is a response, else a response that
    references it, else a record that it references. A companion then takes the lowest-distance
    candidate among those of its own id and the ids it references.
    """

    def build_candidate(
        record_id: Column, distance: int, capture_id: Column
    ) -> list[Column]:
        return [
            record_id.alias("named"),
            lit(distance).alias("distance"),
            capture_id.alias("capture_id"),
        ]

    def select_nearest(df: DataFrame, key: str) -> DataFrame:
        best = F.min(struct("distance", "capture_id")).alias("best")
        return df.groupBy(*_hash_prefixed_keys(key)).agg(best).select(key, "best.*")

    own_id = col("record_id")
    linked_id = explode("concurrent_to")
    candidates_df = (
        primary_df.select(*build_candidate(own_id, RESPONSE_ID, own_id))
        .union(primary_df.select(*build_candidate(linked_id, RESPONSE_LINK, own_id)))
        .union(
            companions_df.select(*build_candidate(own_id, COMPANION_LINK, linked_id))
        )
    )
    references_df = companions_df.select(
        own_id, explode(array_append("concurrent_to", own_id)).alias("named")
    )
    matches_df = lookup(
        references_df,
        materialize(select_nearest(candidates_df, "named")),
        ["named"],
        spread_by="record_id",
    )
    # Prefer another companion's link over the record's own, as it leads closer to the response.
    is_own_link = (col("named") == own_id) & (col("distance") == COMPANION_LINK)
    matches_df = matches_df.withColumns(
        {
            "distance": coalesce(when(is_own_link, OWN_LINK), "distance", lit(OWN_ID)),
            "capture_id": coalesce("capture_id", "named"),
        }
    )
    return select_nearest(matches_df, "record_id").drop("distance")


def _hash_prefixed_keys(id_column: str) -> list[Column]:
    """Return ``[hash, id]`` keys, as Spark's fast 8-byte sort prefix is the same for all ids."""
    return [xxhash64(id_column).alias("hash"), col(id_column)]


def _strip_trailing_zero_byte(gzip_data: bytes) -> bytes:
    """Strip the final zero byte, which Spark writes back as the line separator.

    A gzip member ends in a zero byte if it holds less than 16 MiB. If the last member ends in any
    other byte, an empty member is appended first.
    """
    return (
        gzip_data
        if gzip_data[-1] == 0
        else gzip_data + zlib.compress(b"", wbits=GZIP_WBITS)
    )[:-1]
