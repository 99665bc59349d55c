"""Retention filters. ``now`` is always passed in, so a run never depends on the system clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollkeep.functions.clock import (
    Duration,
    parse_duration,
    to_naive_utc,
    time_literal,
)

# One day less than the store's 30-day retention, so that nothing expires while it is being written.
DEFAULT_RETENTION = "29day"


def cutoff(now: datetime, retention: Duration = DEFAULT_RETENTION) -> datetime:
    """Return the retention cutoff. Timestamps at or before it have expired."""
    return to_naive_utc(now) - parse_duration(retention)


def is_retained(
    df: DataFrame, now: datetime, retention: Duration = DEFAULT_RETENTION
) -> Column:
    """Return a predicate for rows strictly after the cutoff, including those later than ``now``."""
    return is_after(df, cutoff(now, retention))


def is_after(df: DataFrame, timestamp: datetime) -> Column:
    return col("time") > time_literal(df, timestamp)


def is_since(df: DataFrame, timestamp: datetime) -> Column:
    """Return a predicate for rows at or after ``timestamp``."""
    return col("time") >= time_literal(df, timestamp)


def retain(
    df: DataFrame, now: datetime, retention: Duration = DEFAULT_RETENTION
) -> DataFrame:
    return df.where(is_retained(df, now, retention))


def split_at(df: DataFrame, timestamp: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``timestamp`` and rows at or after it."""
    is_at_or_after = is_since(df, timestamp)
    return df.where(~is_at_or_after), df.where(is_at_or_after)
