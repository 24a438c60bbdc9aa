"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def next_midnight(timestamp: Column | str, time_zone: str) -> Column:
    """Return the first midnight in ``time_zone`` strictly after ``timestamp``."""
    local_day = floor(
        unix_seconds(from_utc_timestamp(timestamp, time_zone)) / SECONDS_PER_DAY
    )
    return to_utc_timestamp(
        timestamp_seconds((local_day + 1) * SECONDS_PER_DAY), time_zone
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year of ``date``, which is the year of that week's Thursday."""
    return year(date_add(week_start(date), 3))
