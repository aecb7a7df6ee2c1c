"""Derive time fields from a sequential day number and a time string such as `7:5` or `07:31:12`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    substring_index,
    when,
)

from cellcast.functions.columns import ColumnLike, as_column
from cellcast.functions.text import MISSING_CATEGORY

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = HOURS_PER_DAY * MINUTES_PER_HOUR
SLOT_MINUTES = 15
SLOTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES

# Time-of-day bins, each mapped to its last hour (inclusive).
TIME_BINS = {
    "night": 5,
    "morning_rush": 9,
    "midday": 12,
    "afternoon_rush": 17,
    "evening": 20,
    "late_night": 23,
}

_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?\z"


def is_valid_time(clock: ColumnLike) -> Column:
    """Check that the string is exactly H:M or H:M:S, with optional zero padding. False for null."""
    return coalesce(as_column(clock).rlike(_TIME_PATTERN), lit(False))


def _extract_time_field(clock: ColumnLike, position: int) -> Column:
    return substring_index(substring_index(clock, ":", position), ":", -1).cast("int")


def hour(clock: ColumnLike) -> Column:
    """Extract the hour, or null if the time is invalid."""
    return when(is_valid_time(clock), _extract_time_field(clock, 1))


def minute(clock: ColumnLike) -> Column:
    """Extract the minute, or null if the time is invalid."""
    return when(is_valid_time(clock), _extract_time_field(clock, 2))


def second(clock: ColumnLike) -> Column:
    """Extract the second, or 0 if the time has no seconds field or is invalid."""
    return when(
        is_valid_time(clock), _extract_time_field(concat(clock, lit(":0")), 3)
    ).otherwise(0)


def minute_of_day(clock: ColumnLike) -> Column:
    """Return whole minutes since midnight, or null if the time is invalid."""
    return when(
        is_valid_time(clock),
        _extract_time_field(clock, 1) * MINUTES_PER_HOUR
        + _extract_time_field(clock, 2),
    )


def slot(day_no: ColumnLike, clock: ColumnLike) -> Column:
    """Return the index of the 15-minute slot, counted from the start of day 0."""
    day_start = as_column(day_no).cast("bigint") * SLOTS_PER_DAY
    return day_start + floor(minute_of_day(clock) / SLOT_MINUTES)


def day_of_week(day_no: ColumnLike) -> Column:
    """Return the day number modulo 7, from 0 to 6 even for negative days."""
    return pmod(day_no, lit(DAYS_PER_WEEK))


def time_bin(hour_of_day: ColumnLike) -> Column:
    """Map an hour to its time-of-day bin, or to `MISSING_CATEGORY` if it is null."""
    hour_of_day = as_column(hour_of_day)
    bin_expr = when(hour_of_day.isNull(), MISSING_CATEGORY)
    for label, last_hour in TIME_BINS.items():
        bin_expr = bin_expr.when(hour_of_day <= last_hour, label)
    return bin_expr
