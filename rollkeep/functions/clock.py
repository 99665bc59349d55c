"""Durations, bins and epoch arithmetic.

All times are UTC, independent of the session and system time zones. A ``time`` column may be a
timestamp with or without a time zone, or a bigint of nanoseconds since the Unix epoch, which is
how Spark reads nanosecond Parquet timestamps.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import DataType, LongType, TimestampNTZType, TimestampType

Duration = str | timedelta

EPOCH = datetime(1970, 1, 1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
TIME_TYPES = (TimestampNTZType, TimestampType, LongType)

# Accepted aliases for each duration unit.
_UNITS = {
    "seconds": ("s", "sec", "second", "seconds"),
    "minutes": ("min", "minute", "minutes"),
    "hours": ("h", "hour", "hours"),
    "days": ("d", "day", "days"),
}


def parse_duration(value: Duration) -> timedelta:
    """Parse a positive duration such as ``10min``, ``1h`` or ``29day``."""
    if isinstance(value, str):
        match = re.fullmatch(r"([0-9]+) ?([a-z]+)", value)
        unit = match and next(
            (unit for unit, aliases in _UNITS.items() if match[2] in aliases), None
        )
        if not unit:
            raise ValueError(
                f"{value!r} is not a duration; write it like '10min', '1h' or '29day'"
            )
        value = timedelta(**{unit: int(match[1])})
    if value <= timedelta(0):
        raise ValueError(f"a duration must be positive, not {value}")
    return value


def parse_bin_width(value: Duration) -> timedelta:
    """Parse a bin width, which must divide 24 hours evenly so that no bin crosses a day boundary."""
    width = parse_duration(value)
    if DAY % width:
        raise ValueError(f"a bin width must divide 24 hours, and {value} does not")
    return width


def duration_micros(value: Duration) -> int:
    return parse_duration(value) // MICROSECOND


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def ceil_to_bin(dt: datetime, width: Duration) -> datetime:
    """Return the first bin boundary at or after ``dt``."""
    dt = to_naive_utc(dt)
    return dt + (EPOCH - dt) % parse_bin_width(width)


def floor_to_bin(dt: datetime, width: Duration) -> datetime:
    """Return the last bin boundary at or before ``dt``."""
    dt = to_naive_utc(dt)
    return dt - (dt - EPOCH) % parse_bin_width(width)


def interval(value: Duration) -> Column:
    return expr(f"INTERVAL {duration_micros(value)} MICROSECONDS")


def timestamp(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``F.lit`` would shift the value by the process's time zone offset."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of bigints or intervals; ``/`` would convert to double."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return integer_divide(end - start, interval(MICROSECOND))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp(EPOCH), time)


def epoch_nanos(time: Column) -> Column:
    """Return epoch nanoseconds as a decimal, since a bigint overflows in the year 2262."""
    return epoch_micros(time).cast("decimal(19,0)") * 1000


def from_epoch_micros(micros: Column) -> Column:
    return timestamp(EPOCH) + interval(MICROSECOND) * micros


def event_time(df: DataFrame, name: str = "time") -> Column:
    """Return a time column as TIMESTAMP_NTZ, rounded down to microseconds."""
    time = col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, LongType):
        return from_epoch_micros(integer_divide(time - pmod(time, lit(1000)), 1000))
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(unix_micros(time))
    return time


def with_event_time(df: DataFrame) -> DataFrame:
    """Normalize the ``time`` column with ``event_time``, for output and time arithmetic."""
    return df.withColumn("time", event_time(df))


def cast_event_time(df: DataFrame, target_type: DataType) -> Column:
    """Cast ``event_time`` to one of the ``TIME_TYPES``."""
    if isinstance(target_type, LongType):
        return epoch_nanos(event_time(df)).cast("bigint")
    if isinstance(target_type, TimestampType):
        return timestamp_micros(epoch_micros(event_time(df)))
    return event_time(df)


def time_literal(df: DataFrame, dt: datetime) -> Column:
    """Return ``dt`` as a literal of the ``time`` column's type, to allow predicate pushdown."""
    data_type = df.schema["time"].dataType
    micros = (to_naive_utc(dt) - EPOCH) // MICROSECOND
    if isinstance(data_type, LongType):
        return lit(micros * 1000)
    if isinstance(data_type, TimestampType):
        return timestamp_micros(lit(micros))
    return timestamp(dt)


def bin_start(df: DataFrame, width: Duration) -> Column:
    """Return the start of each row's epoch-aligned bin ``[start, start + width)``.

    ``F.window`` is plain integer arithmetic and several times faster than ``date_trunc``. Spark
    allows one window width per ``select`` or ``groupBy``, and drops rows with a null time there.
    """
    return window(event_time(df), f"{duration_micros(width)} microseconds").getField(
        "start"
    )


def bin_number(df: DataFrame, width: Duration) -> Column:
    """Return each row's bin index since the epoch. Unlike ``bin_start``, it can be a partition key and drops no rows."""
    micros = epoch_micros(event_time(df))
    return integer_divide(
        micros - pmod(micros, lit(duration_micros(width))), duration_micros(width)
    )


def day_of(df: DataFrame, name: str = "time") -> Column:
    """Return the UTC date of a time column."""
    return event_time(df, name).cast("date")
