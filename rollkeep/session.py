"""SparkSession setup and helpers for jobs that process the tables in a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required to read time-series store exports: case-sensitive column names and nanosecond timestamps (as bigint).
STORE_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **STORE_SETTINGS,
    # Write timezone-aware timestamps as the standard Parquet type, which has column statistics, unlike INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The same plans recur across tables and micro-batches. Cache their generated code, and
    # share it with the session that Spark clones for each streaming query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. On a cluster, let spark-submit set ``master``."""
    builder = SparkSession.builder.appName("rollkeep").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def create_store_session(spark: SparkSession) -> SparkSession:
    """Clone a session and apply ``STORE_SETTINGS``, leaving the caller's configuration unchanged."""
    return _clone_session(spark, STORE_SETTINGS)


def create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Clone a session to read at most one file per task, so that copies preserve the source's file boundaries."""
    return _clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that jobs for small tables don't wait for large ones."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently."""
    return map_concurrently(spark, lambda job: job(), jobs)


def summary_frame(
    spark: SparkSession, records: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from table metadata records, such as each table's status or size."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
