"""Measurement schema validation and column role inference from data types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rollkeep.functions.clock import TIME_TYPES

BY_HOST = ("host",)


class InvalidMeasurementError(ValueError):
    """Raised when a table is missing or lacks the required time or key columns. Not retryable."""


def _find_schema_error(schema: StructType, keys: Sequence[str]) -> str | None:
    for name, types, expected in [
        ("time", TIME_TYPES, "timestamp"),
        *((key, StringType, "string") for key in keys),
    ]:
        if name not in schema.names:
            return f"the table has no column {name!r}"
        if not isinstance(schema[name].dataType, types):
            return f"column {name!r} is {schema[name].dataType.simpleString()}, not a {expected}"
    return None


def is_measurement(schema: StructType, keys: Sequence[str] = BY_HOST) -> bool:
    """Return whether ``time`` is a timestamp and every key is a string."""
    return _find_schema_error(schema, keys) is None


def check_measurement(schema: StructType, keys: Sequence[str] = BY_HOST) -> None:
    """Raise ``InvalidMeasurementError`` unless ``time`` is a timestamp and every key is a string."""
    if error := _find_schema_error(schema, keys):
        raise InvalidMeasurementError(error)


def column_role(field: StructField, keys: Sequence[str] = BY_HOST) -> str:
    """Return the column name for time and key columns, otherwise 'numeric', 'boolean' or 'other'."""
    if field.name == "time" or field.name in keys:
        return field.name
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "boolean" if isinstance(field.dataType, BooleanType) else "other"


def numeric_fields(schema: StructType, keys: Sequence[str] = BY_HOST) -> list[str]:
    return [field.name for field in schema if column_role(field, keys) == "numeric"]


def aggregated_fields(schema: StructType, keys: Sequence[str] = BY_HOST) -> list[str]:
    """Return the numeric and boolean fields to downsample, or an empty list if there is no numeric field."""
    if not numeric_fields(schema, keys):
        return []
    return [
        field.name
        for field in schema
        if column_role(field, keys) in ("numeric", "boolean")
    ]
