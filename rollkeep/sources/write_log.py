"""Parse the log of raw line-protocol writes sent by agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    map_entries,
    sort_array,
    transform,
    try_element_at,
)

from rollkeep.functions.clock import epoch_nanos
from rollkeep.functions.line_parse import float_value, parse_lines

LOG_COLUMNS = ("write_id", "received_at", "bucket_name", "line")


def parse_writes(log_df: DataFrame) -> DataFrame:
    """Deduplicate writes and parse their points; ``measurement`` is null if the line is malformed.

    ``time_ns`` is the line's timestamp, falling back to the time it was received. A redelivered
    write is an exact duplicate of the original record.
    """
    writes_df = parse_lines(log_df.select(*LOG_COLUMNS).distinct())
    return writes_df.withColumn(
        "time_ns",
        coalesce("stamp_ns", epoch_nanos(col("received_at")).try_cast("bigint")),
    )


def read_points(log_df: DataFrame, measurement: str | None = None) -> DataFrame:
    """Return the well-formed writes, optionally filtered to one measurement."""
    if measurement is None:
        return parse_writes(log_df).where(isnotnull("measurement"))
    if not set(measurement) & set("\\, ="):
        # A name that needs no escaping is a literal line prefix, so this filter can be pushed down to the scan.
        log_df = log_df.where(col("line").startswith(measurement))
    return parse_writes(log_df).where(col("measurement") == measurement)


def tag(name: str) -> Column:
    """Return the value of a point's tag, or null if the tag is missing."""
    return try_element_at("tags", lit(name))


def tag_pairs() -> Column:
    """Return a point's tags as an array of 'name=value' strings, sorted by name."""
    return transform(
        sort_array(map_entries("tags")),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )


def float_field(name: str) -> Column:
    """Return the value of a point's field if it was written as a float, otherwise null."""
    return float_value(try_element_at("fields", lit(name)))
