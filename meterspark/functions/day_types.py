"""Weekend and public holiday flags."""

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY, Calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import when

from meterspark.functions import ColumnOrName, as_column
from meterspark.functions.timestamps import date_of

# Years covered by the training and test periods.
HOLIDAY_YEARS = (2016, 2017, 2018)

# United States federal holidays with a fixed date, as (month, day).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}
# Holidays on the nth weekday of a month, as (month, weekday, 0-based occurrence or -1 for last).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 2),
    "Washington's Birthday": (2, MONDAY, 2),
    "Memorial Day": (5, MONDAY, -1),
    "Labor Day": (9, MONDAY, 0),
    "Columbus Day": (10, MONDAY, 1),
    "Thanksgiving Day": (11, THURSDAY, 3),
}
# Offset in days from a weekend holiday to the nearest working day, when it is also observed.
OBSERVED_OFFSET_DAYS = {SATURDAY: -1, SUNDAY: 1}


def federal_holidays(years: Iterable[int] = HOLIDAY_YEARS) -> list[date]:
    """Return the sorted actual and observed dates of the US federal holidays in ``years``."""
    holidays = set()
    for year in years:
        holidays.update(
            date(year, month, day) for month, day in FIXED_HOLIDAYS.values()
        )
        holidays.update(
            _nth_weekday_of_month(year, *rule) for rule in FLOATING_HOLIDAYS.values()
        )
    observed = {
        day + timedelta(OBSERVED_OFFSET_DAYS.get(day.weekday(), 0)) for day in holidays
    }
    return sorted(holidays | observed)


def is_holiday(ts: ColumnOrName, years: Iterable[int] = HOLIDAY_YEARS) -> Column:
    """Return 1 on an actual or observed holiday of ``years``, otherwise 0 (including for null)."""
    return when(date_of(ts).isin(federal_holidays(years)), 1).otherwise(0)


def is_weekend(dayofweek: ColumnOrName) -> Column:
    """Return 1 for Saturday (5) and Sunday (6), 0 for other days, and null for null input."""
    return (as_column(dayofweek) >= int(SATURDAY)).cast("int")


def _nth_weekday_of_month(year: int, month: int, weekday: int, index: int) -> date:
    days = Calendar().itermonthdates(year, month)
    return [day for day in days if day.month == month and day.weekday() == weekday][
        index
    ]
