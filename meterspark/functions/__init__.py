"""Column expressions. All use built-in Spark functions and run in the JVM."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))
