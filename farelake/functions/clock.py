"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert to the session time
zone, which shifts timestamps near a DST transition. These helpers are independent of that zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schema import DROPOFF_TIME, PICKUP_TIME

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
SATURDAY = 6


def interval_seconds(seconds: int) -> Column:
    """Return an interval of ``seconds``, to add to a timestamp or compare with a duration."""
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def trip_seconds() -> Column:
    """Return the duration from pickup to dropoff in fractional seconds."""
    return seconds_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))


def trip_minutes() -> Column:
    """Return the duration from pickup to dropoff in fractional minutes."""
    return trip_seconds() / SECONDS_PER_MINUTE


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    elapsed_seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )
    return F.floor(elapsed_seconds / bucket_seconds)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(day), "month")


def in_period(day: Column, start_date: date | None, end_date: date | None) -> Column:
    """Check whether ``day`` is in the inclusive date range. None leaves that end unbounded."""
    on_or_after_start = day >= start_date if start_date else F.lit(True)
    return on_or_after_start & (day <= end_date) if end_date else on_or_after_start


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def explode_hours() -> Column:
    """Generate one row per hour of the day."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))


def explode_weekdays() -> Column:
    """Generate one row per ISO weekday, starting at 1 (Monday)."""
    return F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK)))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets = F.sequence(F.lit(0), F.lit((end_date - start_date).days))
    return F.explode(
        F.transform(offsets, lambda offset: F.date_add(F.lit(start_date), offset))
    )
