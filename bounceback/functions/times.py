"""Date and time arithmetic in UTC, with days of exactly 24 hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.functions.numbers import floor_div

# Durations in microseconds, the unit of ``unix_micros``.
MICROS_PER_HOUR = 3_600_000_000
DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_quarter(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC quarter."""
    return F.trunc(utc_date(timestamp), "quarter")


def utc_year(timestamp: ColumnOrName) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def midnight_micros(date: ColumnOrName) -> Column:
    """Return midnight UTC at the start of a date, in microseconds since the epoch."""
    return F.unix_date(date).cast("bigint") * DAY


def shift_days(timestamp: ColumnOrName, days: int) -> Column:
    """Shift a timestamp by a number of days, preserving its UTC time of day."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * DAY)


def micros_between(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if ``stop`` precedes ``start``."""
    return F.unix_micros(stop) - F.unix_micros(start)


def length_of_stay_days(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return hour boundaries crossed divided by 24: 10:50-11:10 is 1/24, 11:11-11:59 is 0."""
    return (
        floor_div(F.unix_micros(stop), MICROS_PER_HOUR)
        - floor_div(F.unix_micros(start), MICROS_PER_HOUR)
    ) / 24


def age_at(birthdate: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return age as the difference in calendar years, whether or not the birthday has passed."""
    return (utc_year(timestamp) - F.year(birthdate)).cast("bigint")
