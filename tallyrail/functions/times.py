"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first cast to a time-zone-aware timestamp,
which shifts values around DST transitions. These expressions use date and interval arithmetic.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    pmod,
    sequence,
)

EPOCH = "timestamp_ntz '1970-01-01'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"interval {to_micros(duration)} microseconds")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_of(time_column: str) -> Column:
    """Extract the date from a timestamp column."""
    return col(time_column).cast("date")


def at_hour(date: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return date.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(time_column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return at_hour(date_of(time_column), F.hour(time_column))


def epoch_micros(time_column: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    seconds = f"cast({time_column} - {EPOCH} as decimal(18, 6))"
    return expr(f"bigint({seconds} * 1000000)")


def to_utc_time(time_column: str) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return expr(
        f"{EPOCH} + make_dt_interval(0, 0, 0, unix_micros({time_column}) * 0.000001)"
    )


def period_number(time_micros: Column, length: timedelta) -> Column:
    """Return the index of the tumbling window containing a timestamp in microseconds."""
    window_micros = lit(to_micros(length))
    return call_function(
        "div", time_micros - pmod(time_micros, window_micros), window_micros
    )


def hour_number(time_micros: Column) -> Column:
    """Return the ``hour`` bucket (hours since the epoch) for a timestamp in microseconds."""
    return period_number(time_micros, timedelta(hours=1)).alias("hour")


def explode_nearby_hours(time_micros: Column, tolerance: timedelta) -> Column:
    """Generate one row per ``hour`` bucket that overlaps ``time_micros`` +/- ``tolerance``."""
    first, last = (
        hour_number(time_micros + sign * to_micros(tolerance)) for sign in (-1, 1)
    )
    return explode(sequence(first, last)).alias("hour")
