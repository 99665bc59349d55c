"""Expressions that serialize rows to line protocol: ``measurement,tag=value field=value time``."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType, IntegralType, NumericType

from rollkeep.functions.clock import epoch_nanos, event_time
from rollkeep.functions.values import column, finite_or_null

# Spark has no unsigned 64-bit type and reads Parquet UINT64 columns as this decimal type.
UNSIGNED = DecimalType(20, 0)


def _escape(text: Column, special_chars: str) -> Column:
    escaped = regexp_replace(text, f"[{special_chars}]", r"\\$0")
    for line_break, escape_sequence in (("\n", r"\n"), ("\r", r"\r")):
        escaped = replace(escaped, lit(line_break), lit(escape_sequence))
    return escaped


def _escape_name(text: Column) -> Column:
    return _escape(text, r"\\, =")


def serializable_or_null(df: DataFrame, field: str) -> Column:
    """Return the field, or null for values line protocol can't represent: NaN, infinite or out-of-range unsigned."""
    value = finite_or_null(df, field)
    return (
        when(value.between(0, Decimal(2**64 - 1)), value)
        if df.schema[field].dataType == UNSIGNED
        else value
    )


def _format_field_value(df: DataFrame, field: str) -> Column:
    data_type = df.schema[field].dataType
    text = serializable_or_null(df, field).cast("string")
    if data_type == UNSIGNED:
        return concat(text, lit("u"))
    if isinstance(data_type, IntegralType):
        return concat(text, lit("i"))
    if isinstance(data_type, (NumericType, BooleanType)):
        return text
    return concat(lit('"'), _escape(text, r'\\"'), lit('"'))


def format_series_key(measurement: str, tags: Sequence[str]) -> Column:
    """Format the measurement and its tags, sorted by name. Null and empty tags are unsupported, so they are omitted."""
    pairs = [
        when(
            column(tag) != "",
            concat(_escape_name(lit(tag)), lit("="), _escape_name(column(tag))),
        )
        for tag in sorted(tags)
    ]
    return concat_ws(",", _escape_name(lit(measurement)), *pairs)


def format_field_set(df: DataFrame, fields: Sequence[str]) -> Column:
    """Format the fields according to type, sorted by name. Values rejected by ``serializable_or_null`` are omitted."""
    pairs = [
        concat(_escape_name(lit(field)), lit("="), _format_field_value(df, field))
        for field in sorted(fields)
    ]
    return concat_ws(",", *pairs)


def format_timestamp(df: DataFrame) -> Column:
    """Format the ``time`` column as epoch nanoseconds."""
    if isinstance(df.schema["time"].dataType, IntegralType):
        return col("time").cast("string")
    return epoch_nanos(event_time(df)).cast("string")
