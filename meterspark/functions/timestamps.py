"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Nothing here converts to a timezone-aware timestamp (as ``date_trunc`` or ``timestamp_diff`` would),
so results never depend on the session time zone or its daylight saving transitions.
"""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_part,
    expr,
    hour,
    lit,
    minute,
    month,
    unix_date,
    weekday,
)

from meterspark.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or null for ``None``."""
    return lit(value.isoformat(" ") if value else None).cast("timestamp_ntz")


def date_of(ts: ColumnOrName = "ts") -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(ts).cast("date")


def day_range_predicate(
    epoch_days: Iterable[int], ts: ColumnOrName = "ts", max_ranges: int = 16
) -> Column:
    """Build a range predicate that covers all ``epoch_days`` and can be pushed down to a scan.

    Only the largest gaps between the days are excluded, so it may also match other days.
    """
    epoch_days, ts = sorted(epoch_days), as_column(ts)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day > prev_day + 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1])
    bounds = [*epoch_days[:1], *[day for gap in gaps for day in gap], *epoch_days[-1:]]
    range_predicates = [
        (ts >= from_epoch_hour(lit(first_day * HOURS_PER_DAY)))
        & (ts < from_epoch_hour(lit((last_day + 1) * HOURS_PER_DAY)))
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(operator.or_, range_predicates, lit(False))


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    """Shift a timestamp by a whole number of hours."""
    return as_column(ts) + as_column(hours) * expr("INTERVAL 1 HOUR")


def is_on_the_hour(ts: ColumnOrName = "ts") -> Column:
    """Return whether a timestamp's minutes, seconds and fractional seconds are all zero."""
    return (minute(ts) == 0) & (date_part(lit("SECOND"), ts) == 0)


def to_epoch_hour(ts: ColumnOrName = "ts") -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return unix_date(date_of(ts)).cast("bigint") * HOURS_PER_DAY + hour(ts)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of an epoch hour; the inverse of ``to_epoch_hour``."""
    return add_hours(timestamp_literal(EPOCH), epoch_hour)


def microsecond_of_day(ts: ColumnOrName = "ts") -> Column:
    """Return the number of microseconds since midnight."""
    since_midnight = as_column(ts) - date_of(ts).cast("timestamp_ntz")
    # Casting an interval to bigint truncates to whole seconds, so scale it first.
    return (since_midnight * 1_000_000).cast("bigint")


def time_segments(ts: ColumnOrName) -> dict[str, Column]:
    """Extract ``month`` (1 to 12), ``dayofweek`` (Monday is 0) and ``hour`` from a timestamp."""
    return {"month": month(ts), "dayofweek": weekday(ts), "hour": hour(ts)}
