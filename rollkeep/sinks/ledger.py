"""A ledger of ingested write IDs, used to deduplicate redelivered writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollkeep.files import Location
from rollkeep.sinks.point_store import overwrite_partitions
from rollkeep.sinks.table import collect_distinct_days


@dataclass(frozen=True)
class Ledger:
    """Tracks the write IDs in each batch, partitioned by the day they were first received.

    A write may be redelivered at any time, so IDs never expire. Redeliveries keep their original
    ``received_at``, so a batch only needs to be checked against the partitions for its own days.
    """

    spark: SparkSession
    path: str

    def record(self, batch_df: DataFrame, label: str) -> None:
        ids_df = batch_df.select(
            "write_id",
            col("received_at").cast("date").alias("day"),
            lit(label).alias("batch"),
        )
        overwrite_partitions(ids_df, self.path, ["day", "batch"])

    def first_deliveries(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Drop writes recorded by other batches. The batch's own are kept, so a retry returns the same rows."""
        return batch_df.join(
            self._ids_near(batch_df).where(col("batch") != label),
            "write_id",
            "left_anti",
        )

    def recorded_as(self, log_df: DataFrame, label: str) -> DataFrame:
        """Filter a log to the writes recorded under ``label``."""
        return log_df.join(
            self._ids_near(log_df).where(col("batch") == label), "write_id", "left_semi"
        )

    def _ids_near(self, writes_df: DataFrame) -> DataFrame:
        days = collect_distinct_days(writes_df.select(col("received_at").alias("time")))
        partition_dirs = [
            Location(self.spark, self.path) / f"day={day}" for day in days
        ]
        paths = [loc.path for loc in partition_dirs if loc.exists()]
        ddl = "write_id bigint, day date, batch string"
        if not paths:
            return writes_df.sparkSession.createDataFrame([], ddl).limit(0)
        return (
            writes_df.sparkSession.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )
