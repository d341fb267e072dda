"""UTC calendar arithmetic on epoch time, so that the session's time zone has no bearing on results."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.clock import to_utc, get_utc_midnight

SECONDS_PER_DAY = 86_400


def to_micros(period: timedelta) -> int:
    """The length of a period in microseconds, the resolution of timestamps."""
    return period // timedelta(microseconds=1)


def timestamp_lit(value: datetime) -> Column:
    """A timestamp literal."""
    return F.lit(to_utc(value))


def day_start_lit(day: date) -> Column:
    """Midnight of a UTC day as a literal. Comparisons with it reach the Parquet scan."""
    return timestamp_lit(get_utc_midnight(day))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """The first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def floor_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """The start of the period that holds a timestamp, with periods counted from the epoch."""
    elapsed = F.unix_micros(timestamp)
    return F.timestamp_micros(elapsed - F.pmod(elapsed, F.lit(to_micros(period))))


def is_within_gap(earlier: Column | str, later: Column | str, gap: timedelta) -> Column:
    """Whether ``later`` comes no more than ``gap`` after ``earlier``; false if either is null."""
    return F.coalesce(
        F.unix_micros(later) - F.unix_micros(earlier) <= to_micros(gap), F.lit(False)
    )
