"""Operators for parsed writes, whose measurements and fields are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    map_concat,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)

from rollkeep.functions.clock import (
    Duration,
    epoch_micros,
    epoch_nanos,
    interval,
    duration_micros,
    integer_divide,
)
from rollkeep.functions.line_parse import (
    bool_value,
    float_value,
    infer_value_type,
    whole_value,
)
from rollkeep.functions.values import all_not_null, any_of, column, columns
from rollkeep.operators.retention import DEFAULT_RETENTION
from rollkeep.sources.write_log import float_field, tag


def _write_order() -> Column:
    """Pack (``received_at``, ``write_id``) into a numeric ordering key. Unlike a struct, it avoids a sort aggregate."""
    return epoch_micros(col("received_at")).cast("decimal(18,0)") * expr(
        f"{2**64}BD"
    ) + col("write_id")


def with_outcome(writes: DataFrame, retention: Duration | None = None) -> DataFrame:
    """Add each write's ``outcome``: 'malformed', 'expired' (already past retention when received) or 'stored'."""
    outcome = when(isnull("measurement"), "malformed")
    if retention is not None:
        outcome = outcome.when(
            col("time_ns") <= epoch_nanos(col("received_at") - interval(retention)),
            "expired",
        )
    return writes.withColumn("outcome", outcome.otherwise("stored"))


def pivot_points(
    points: DataFrame, tags: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot the given tags and fields into columns, keeping points with a float value for any of the fields."""
    wide_df = points.select(
        "write_id",
        "received_at",
        "bucket_name",
        *(tag(name).alias(name) for name in tags),
        "time_ns",
        *(float_field(name).alias(name) for name in fields),
    )
    return wide_df.where(any_of(all_not_null([name]) for name in fields))


def merge_writes(
    points: DataFrame, tags: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Merge writes into one row per bucket, series and time, keeping the last written value of each field."""
    last_values = [
        max_by(column(name), when(all_not_null([name]), col("_order"))).alias(name)
        for name in fields
    ]
    writes = pivot_points(points, tags, fields).withColumn("_order", _write_order())
    return writes.groupBy("bucket_name", *columns(tags), "time_ns").agg(
        *last_values, count("*").alias("writes")
    )


def discover_columns(points: DataFrame) -> DataFrame:
    """List each measurement's tags and fields with the type first written and the number of type conflicts."""
    entries = posexplode(map_concat("tags", "fields")).alias(
        "position", "column_name", "text"
    )
    kind = when(col("position") < size("tags"), "tag").otherwise(
        infer_value_type(col("text"))
    )
    group_keys = ["bucket_name", "measurement", "column_name"]
    kind_stats = (
        points.withColumn("order", _write_order())
        .select("*", entries)
        .groupBy(*group_keys, kind.alias("kind"))
        .agg(
            F.min("order").alias("first_write"),
            F.min("received_at").alias("seen"),
            count("*").alias("uses"),
        )
    )
    return kind_stats.groupBy(*group_keys).agg(
        min_by("kind", "first_write").alias("kind"),
        F.min("seen").alias("first_seen"),
        F.sum("uses").alias("writes"),
        (F.sum("uses") - min_by("uses", "first_write")).alias("conflicts"),
    )


def arrival_delays(
    points: DataFrame,
    late_threshold: Duration = "10min",
    retention: Duration = DEFAULT_RETENTION,
) -> DataFrame:
    """Count points by arrival delay category per bucket, measurement and arrival date."""
    delay = col("delay")
    category = (
        when(delay.isNull(), "unstamped")
        .when(delay < 0, "early")
        .when(delay <= duration_micros(late_threshold), "on_time")
        .when(delay < duration_micros(retention), "late")
        .otherwise("expired")
    )
    delays = points.withColumn(
        "delay",
        epoch_micros(col("received_at")) - integer_divide(col("stamp_ns"), 1000),
    )
    grouped = delays.groupBy(
        "bucket_name", "measurement", col("received_at").cast("date").alias("day")
    )
    return grouped.agg(
        count("*").alias("points"),
        *(
            count_if(category == name).alias(name)
            for name in ("unstamped", "early", "on_time", "late", "expired")
        ),
        integer_divide(
            F.max(when(category == "late", delay)), duration_micros("1s")
        ).alias("max_late_seconds"),
    )


def numeric_values(points: DataFrame) -> DataFrame:
    """Explode each point's float, integer and boolean fields into rows of ``field`` and ``value`` (a double)."""
    text = col("_text")
    numeric_value = coalesce(
        *(
            parse(text).cast("double")
            for parse in (float_value, whole_value, bool_value)
        )
    )
    exploded = points.select("*", explode("fields").alias("field", "_text")).where(
        infer_value_type(text) != "string"
    )
    return exploded.withColumn("value", numeric_value).drop("fields", "_text")
