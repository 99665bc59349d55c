"""Checks of raw measurements: bad rows, repeated rows, dead fields and damaged copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from rollkeep.functions.clock import day_of, event_time
from rollkeep.functions.values import (
    all_of,
    any_of,
    column,
    columns,
    nan_to_null,
    quote_identifier,
)
from rollkeep.operators.retention import is_after
from rollkeep.operators.schema import BY_HOST, numeric_fields

FieldLimits = Mapping[str, tuple[float, float]]


def rejection_reason(
    rows: DataFrame, now: datetime, limits: FieldLimits, keys: Sequence[str] = BY_HOST
) -> Column:
    """Why a sample would vanish silently or distort a mean, or null if it is valid.

    ``limits`` gives each field's least and greatest valid value. The first reason that applies
    counts: 'no_<key>' (null or empty), 'future', 'no_values' or 'out_of_range'.
    """
    values = {field: nan_to_null(rows, field) for field in limits}
    rules = {f"no_{key}": isnull(column(key)) | (column(key) == "") for key in keys}
    rules["future"] = is_after(rows, now)
    rules["no_values"] = all_of(value.isNull() for value in values.values())
    rules["out_of_range"] = any_of(
        ~value.between(*limits[field]) for field, value in values.items()
    )
    return coalesce(*(when(broken, reason) for reason, broken in rules.items()))


def deduplicate_with_counts(rows: DataFrame, tags: Sequence[str]) -> DataFrame:
    """The distinct rows, with their number of ``copies`` and of ``versions``.

    Versions are distinct rows with the same tags and time, so more than one marks a conflict. They
    are counted by an aggregate and joined back, because clones can put any number on one instant.
    """
    point = ["time", *tags]
    distinct = rows.groupBy(*columns(rows.columns)).agg(count("*").alias("copies"))
    # Counting `copies` keeps this branch's input the same as the other's, so both share one shuffle.
    versions = distinct.groupBy(*columns(point)).agg(
        count_if(col("copies") > 0).alias("versions")
    )
    conflicts = versions.where(col("versions") > 1)
    same_point = all_of(
        col(f"row.{quote_identifier(name)}").eqNullSafe(
            col(f"conflict.{quote_identifier(name)}")
        )
        for name in point
    )
    marked = distinct.alias("row").join(conflicts.alias("conflict"), same_point, "left")
    return marked.select(
        "row.*", coalesce("conflict.versions", lit(1)).alias("versions")
    )


def profile_fields(rows: DataFrame) -> DataFrame:
    """One row per numeric field: how often it has a value, its extremes, and when it had any."""
    profiles = []
    for field in numeric_fields(rows.schema):
        value = nan_to_null(rows, field)
        time_with_value = when(value.isNotNull(), event_time(rows))
        profiles.append(
            struct(
                lit(field).alias("field"),
                count(value).alias("value_rows"),
                (count("*") - count(column(field))).alias("null_rows"),
                (count(column(field)) - count(value)).alias("nan_rows"),
                F.min(value).cast("double").alias("min_value"),
                F.max(value).cast("double").alias("max_value"),
                F.min(time_with_value).alias("first_time"),
                F.max(time_with_value).alias("last_time"),
            )
        )
    if not profiles:
        raise ValueError("there is no numeric field to profile")
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def compare_with_backup(
    source: DataFrame, backup: DataFrame, keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Per series and day, the rows that a backup lacks and those it has too many.

    Whole rows are compared and repeats count; null equals null and NaN equals NaN. A column that
    only one side has is null on the other.
    """
    both = source.withColumn("_is_source", lit(True)).unionByName(
        backup.withColumn("_is_source", lit(False)), allowMissingColumns=True
    )
    in_source = col("_in_source")
    in_backup = col("_in_backup")
    copies = both.groupBy(*columns(both.drop("_is_source").columns)).agg(
        count_if("_is_source").alias("_in_source"),
        count_if(~col("_is_source")).alias("_in_backup"),
    )
    return copies.groupBy(*columns(keys), day_of(copies).alias("day")).agg(
        F.sum(in_source).alias("source_rows"),
        F.sum(in_backup).alias("backup_rows"),
        F.sum(greatest(in_source - in_backup, lit(0))).alias("missing_rows"),
        F.sum(greatest(in_backup - in_source, lit(0))).alias("extra_rows"),
        bool_and(in_source == in_backup).alias("intact"),
    )
