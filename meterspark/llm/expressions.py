"""Column expressions and row key helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    crc32,
    element_at,
    explode_outer,
    flatten,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from meterspark.operators.joins import lookup

# Ids may be null or duplicated, so the row key also includes a digest of the text.
ROW_KEY = ("doc_id", "digest")


def coalesce_to_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def sanitized_text() -> Column:
    """Return an Arrow-safe ``text`` column: non-null, with invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce_to_empty("text")).alias("text")


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a DataFrame of documents."""
    digest = unhex(md5(coalesce_to_empty("text")))
    return [col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")]


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to materialized ``ROW_KEY`` values, preserving all columns."""
    keyed_docs = docs.select(struct("*").alias("row"), *row_key_columns())
    return lookup(
        keyed_docs, keys.select(*ROW_KEY), ROW_KEY, how, match_nulls=True
    ).select("row.*")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``num_folds`` is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``value`` so Spark cannot inline it into later filters or projections."""
    return explode_outer(array(value))


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending copies the array, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 16
        starts = sequence(lit(1), size(items) + 1, block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        return let(
            scan(block_totals, lit(0)),
            lambda prefixes: transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 1, size(block)),
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))
