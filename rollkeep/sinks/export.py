"""Export of measurements as line-protocol text, ready to load into a time-series store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count

from rollkeep.functions.line_format import (
    UNSIGNED,
    format_field_set,
    format_series_key,
    serializable_or_null,
    format_timestamp,
)
from rollkeep.functions.values import any_of, column, columns
from rollkeep.operators.schema import BY_HOST
from rollkeep.sinks.snapshot import Snapshot, write_snapshot


def to_points(
    df: DataFrame, measurement: str, tags: Sequence[str] = BY_HOST
) -> DataFrame:
    """Serialize rows to line protocol, returning the tag columns, ``time`` and ``line``.

    All other input columns become fields. A point requires at least one field, so rows with no
    serializable field values are dropped.
    """
    fields = [name for name in df.columns if name != "time" and name not in tags]
    line = concat_ws(
        " ",
        format_series_key(measurement, tags),
        format_field_set(df, fields),
        format_timestamp(df),
    )
    serializable_df = df.where(
        any_of(serializable_or_null(df, field).isNotNull() for field in fields)
    )
    return serializable_df.select(*columns(tags), "time", line.alias("line"))


def count_out_of_range_values(df: DataFrame) -> dict[str, int]:
    """Count the values in each unsigned field that ``to_points`` omits because they are negative or too large."""
    unsigned_cols = [field.name for field in df.schema if field.dataType == UNSIGNED]
    count_exprs = [
        count(column(name)) - count(serializable_or_null(df, name))
        for name in unsigned_cols
    ]
    return (
        dict(zip(unsigned_cols, df.agg(*count_exprs).first())) if unsigned_cols else {}
    )


def write_lines(points_df: DataFrame, path: str, compression: str = "none") -> Snapshot:
    """Overwrite an export with UTF-8 text files containing one point per line."""
    return write_snapshot(points_df.select("line"), path, "text", compression)
