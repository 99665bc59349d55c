"""Jobs that process a log of line-protocol writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit

from rollkeep.files import Location
from rollkeep.functions.values import all_not_null, columns
from rollkeep.operators.downsample import AGGREGATIONS, by_bin
from rollkeep.operators.merge import replace_rows
from rollkeep.operators.points import numeric_values, with_outcome
from rollkeep.plans.policy import Policy
from rollkeep.scratch import materialized, work_folder
from rollkeep.session import map_concurrently
from rollkeep.sinks.outputs import ROLLUP_SPAN_DAYS
from rollkeep.sinks.point_store import PointStore, folder_name, overwrite_partitions
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import DEFAULT_EXCLUDE_PATTERN, should_process
from rollkeep.sources.write_log import parse_writes, read_points, tag


def ingest(log: DataFrame, store: PointStore, label: str) -> None:
    """Store a log's well-formed writes as typed points, and quarantine the rest."""
    store.add(with_outcome(parse_writes(log)), label)


def _upsert_targets(
    rollups: DataFrame, root: Location, merge_keys: Sequence[str]
) -> None:
    """Stage rollups partitioned by bucket and target in one job, then upsert each partition into its table."""
    spark = root.spark
    partition_cols = {
        "bucket_folder": folder_name(col("bucket_name")),
        "table_folder": folder_name(col("target")),
    }
    with work_folder(spark, "rollups") as staging_dir:
        overwrite_partitions(
            rollups.withColumns(partition_cols), staging_dir.path, list(partition_cols)
        )

        def upsert_partition(partition_path: str) -> None:
            new_df = spark.read.schema(rollups.schema).parquet(
                (staging_dir / partition_path).path
            )
            Table(
                spark, (root / partition_path).path, ROLLUP_SPAN_DAYS, merge_keys
            ).merge_saved(new_df, partial(replace_rows, on=merge_keys))

        bucket_dirs = [
            name for name in staging_dir.names() if name.startswith("bucket_folder=")
        ]
        partition_paths = [
            f"{bucket}/{table}"
            for bucket in bucket_dirs
            for table in (staging_dir / bucket).names()
        ]
        map_concurrently(spark, upsert_partition, partition_paths)


def downsample_log(
    log: DataFrame,
    path: str,
    now: datetime,
    policy: Policy = Policy(),
    exclude: str | None = DEFAULT_EXCLUDE_PATTERN,
) -> DataFrame:
    """Thin and downsample all buckets and measurements of a log in one job, and return the updated targets' rows.

    Rollups are in long format, one row per field, so the query plan is independent of the number of
    measurements, and a missing field doesn't drop other fields. Each target table is stored under its bucket's
    directory. Rollups are upserted by series, time and field, so those of expired points are preserved.
    """
    per_table_policy = replace(policy, keys=("bucket_name", "target", *policy.keys))
    points = (
        read_points(log)
        .where(should_process(col("measurement"), exclude))
        .select(
            "bucket_name",
            concat("measurement", lit(policy.suffix)).alias("target"),
            *(tag(name).alias(name) for name in policy.keys),
            col("time_ns").alias("time"),
            "fields",
        )
    )
    with materialized(
        points.where(all_not_null(policy.keys) & policy.retains(points, now)), "points"
    ) as retained_df:
        values = numeric_values(per_table_policy.thin(retained_df))
        rollups = by_bin(values, [*per_table_policy.keys, "field"], policy.width).agg(
            count("*").alias("samples"),
            AGGREGATIONS[policy.agg](col("value")).alias(policy.agg),
        )
        root = Location(log.sparkSession, path)
        _upsert_targets(rollups, root, (*policy.keys, "time", "field"))
    targets_df = log.sparkSession.read.schema(rollups.schema).parquet(
        *([path] if root.exists() else [])
    )
    return targets_df.select(
        *columns(per_table_policy.keys), "time", "field", "samples", policy.agg
    )
