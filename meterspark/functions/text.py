"""Strictly parse raw strings into typed values. Malformed values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from meterspark.functions import ColumnOrName, as_column

# Spark's casts also accept forms such as '1d', 'NaN' or a bare year, so validate the format first.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A CSV field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields.

    ``from_csv`` would need the field count up front, and fails the job on a line with too many.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse an integer, finite double, ``yyyy-MM-dd HH:mm:ss`` timestamp or non-empty string."""
    text = as_column(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
    if isinstance(data_type, TimestampNTZType):
        return when(text.rlike(TIME_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, StringType):
        return when(text != "", text)
    raise ValueError(f"Cannot parse text as {data_type.simpleString()}.")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
