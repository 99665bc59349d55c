"""Outputs that are fully overwritten on each run: backups, exports and derived copies.

A static overwrite deletes the previous output before the job starts, so an unreadable source would
cause the loss of its only backup. A snapshot is instead written as a single partition,
``<path>/stored_copy=current``, which dynamic partition overwrite replaces only after every task has
succeeded. Nothing else in the directory is modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.types import StructType

from rollkeep.files import Location
from rollkeep.functions.values import columns
from rollkeep.store_types import annotate_file_types, restore_store_types

_PARTITION = "stored_copy"


@dataclass(frozen=True)
class Snapshot:
    """The result of a snapshot write, including its data directory and observed metrics."""

    folder: Location
    file_format: str
    schema: StructType
    counts: dict[str, int]

    @property
    def rows(self) -> int:
        return self.counts["rows"]

    def size(self) -> int:
        return self.folder.size()

    def read(self) -> DataFrame:
        return self.folder.spark.read.load(
            self.folder.path, self.file_format, self.schema
        )


def _folder(spark: SparkSession, path: str) -> Location:
    return Location(spark, path) / f"{_PARTITION}=current"


def sort_globally(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort across all output files, breaking ties by input partition ID to spread skewed keys across tasks."""
    return rows.orderBy(*columns(order), spark_partition_id())


def write_snapshot(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    compression: str = "snappy",
    rows_per_file: int | None = None,
    **metrics: Column,
) -> Snapshot:
    """Overwrite the snapshot, collecting the row count and any additional ``metrics`` during the write."""
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    ]
    writer = (
        rows.observe(observation, *metric_exprs)
        .withColumn(_PARTITION, lit("current"))
        .write
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.save(
        path,
        file_format,
        "overwrite",
        _PARTITION,
        compression=compression,
        partitionOverwriteMode="dynamic",
    )
    snapshot = Snapshot(
        _folder(rows.sparkSession, path), file_format, rows.schema, observation.get
    )
    if not snapshot.rows:
        # Dynamic overwrite leaves the old partition in place when the input is empty, so overwrite it directly.
        rows.limit(0).write.save(
            snapshot.folder.path, file_format, "overwrite", compression=compression
        )
    if file_format == "parquet":
        restore_store_types(
            rows.sparkSession, [snapshot.folder.path], rows.schema, compression
        )
    return snapshot


def read_snapshot(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    df = spark.read.load(_folder(spark, path).path, file_format)
    return annotate_file_types(df) if file_format == "parquet" else df


def has_snapshot(spark: SparkSession, path: str) -> bool:
    return _folder(spark, path).exists()
