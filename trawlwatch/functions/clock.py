"""UTC time arithmetic on epoch seconds, independent of the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400


def instant_literal(epoch_micros: int | None) -> Column:
    """A timestamp constant. Instants travel as numbers, which no machine's time zone can shift."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def midnight_epoch_second(day: date) -> int:
    """The epoch second at which a UTC date begins."""
    return (day - date(1970, 1, 1)).days * DAY


def time_slice(second: Column, width: int) -> Column:
    """The number of the ``width``-second stretch of time that an epoch second lies in."""
    return floor(second / width)


def epoch_second_to_date(second: Column) -> Column:
    return date_from_unix_date(time_slice(second, DAY).cast("int"))


def utc_date(instant: Column | str) -> Column:
    return epoch_second_to_date(unix_seconds(instant))


def floor_time(instant: Column | str, width: int) -> Column:
    """The first instant of the ``width``-second stretch that holds the instant."""
    return timestamp_seconds(time_slice(unix_seconds(instant), width) * width)


def ceil_epoch_second(instant: Column | str) -> Column:
    """The first whole epoch second that is not before the instant."""
    return unix_seconds(instant) + (
        pmod(unix_micros(instant), MICROS_PER_SECOND) > 0
    ).cast("int")


def near_midnight(second: Column, reach: int) -> Column:
    """Whether the next UTC midnight is at most ``reach`` seconds away."""
    return pmod(second, DAY) >= DAY - reach


def epoch_days_with_lookback(second: Column, reach: int) -> Column:
    """The epoch day of a second, plus the next day if that day looks back as far as the second."""
    day = time_slice(second, DAY)
    return when(near_midnight(second, reach), array(day, day + 1)).otherwise(array(day))
