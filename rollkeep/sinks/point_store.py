"""Storage for typed points, partitioned by bucket and measurement, with a quarantine for rejected writes.

    <path>/area=points/bucket_folder=<bucket>/table_folder=<measurement>/load=<label>/
    <path>/area=quarantine/bucket_folder=<bucket>/table_folder=<outcome>/load=<label>/

Both areas are written in a single pass, so a log is parsed only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    substring,
    when,
    zeroifnull,
)

from rollkeep.files import Location
from rollkeep.functions.line_parse import (
    bool_value,
    float_value,
    text_value,
    infer_value_type,
    whole_value,
)

_SCHEMA = """
    write_id bigint, received_at timestamp_ntz, bucket_name string, measurement string, tags map<string, string>,
    time_ns bigint, position int, field string, kind string,
    float_value double, whole_value decimal(20,0), bool_value boolean, text_value string,
    outcome string, line string, area string, bucket_folder string, table_folder string, load string
"""


def folder_name(name: Column) -> Column:
    """Return a path-safe directory name: ``name`` if it is already safe, otherwise a sanitized prefix and a hash."""
    prefix = substring(regexp_replace(name, "[^A-Za-z0-9_-]", "_"), 1, 48)
    is_safe = name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z")
    return when(is_safe, name).otherwise(
        concat_ws(".", prefix, substring(sha2(name, 256), 1, 24))
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write with dynamic partition overwrite, rebalancing to split large partitions across tasks."""
    writer = df.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", list(partition_cols))


def is_first_row_of_write() -> Column:
    """Return a predicate that matches exactly one stored row per write."""
    return zeroifnull("position") == 0


@dataclass(frozen=True)
class PointStore:
    """Stores one row per write and field, indexed by ``position``. A malformed write has one row with a null field."""

    spark: SparkSession
    path: str

    def add(self, writes_df: DataFrame, label: str) -> None:
        """Append parsed writes, routed by ``outcome``: 'stored' writes become points and the rest are quarantined.

        Retries are idempotent: adding the same writes under the same label overwrites them.
        """
        is_stored = col("outcome") == "stored"
        raw_value = col("text")
        partition_exprs = {
            "area": when(is_stored, "points").otherwise("quarantine"),
            "bucket_folder": folder_name(col("bucket_name")),
            "table_folder": when(is_stored, folder_name(col("measurement"))).otherwise(
                col("outcome")
            ),
            "load": folder_name(lit(label)),
        }
        exploded_fields = posexplode_outer("fields").alias("position", "field", "text")
        typed_df = (
            writes_df.withColumns(partition_exprs)
            .select("*", exploded_fields)
            .withColumns(
                {
                    "kind": infer_value_type(raw_value),
                    "float_value": float_value(raw_value),
                    "whole_value": whole_value(raw_value),
                    "bool_value": bool_value(raw_value),
                    "text_value": text_value(raw_value),
                    "line": when(~is_stored & is_first_row_of_write(), col("line")),
                }
            )
        )
        overwrite_partitions(
            typed_df.drop("fields", "text", "stamp_ns"),
            self.path,
            list(partition_exprs),
        )

    def records(self) -> DataFrame:
        """Read all rows from both the points and quarantine areas."""
        return self._read(lit(True))

    def points(
        self, bucket_name: str | None = None, measurement: str | None = None
    ) -> DataFrame:
        """Read stored points, one row per field, pruning partitions by bucket and measurement if given."""
        predicate = col("area") == "points"
        for partition_col, name in (
            ("bucket_folder", bucket_name),
            ("table_folder", measurement),
        ):
            if name is not None:
                predicate &= col(partition_col) == folder_name(lit(name))
        return self._read(predicate).drop("outcome", "line")

    def quarantine(self) -> DataFrame:
        """Return one row per quarantined write, with its outcome and raw line."""
        quarantined_df = self._read(
            (col("area") == "quarantine") & is_first_row_of_write()
        )
        return quarantined_df.select(
            "write_id", "received_at", "bucket_name", "outcome", "line"
        )

    def _read(self, predicate: Column) -> DataFrame:
        paths = [self.path] if Location(self.spark, self.path).exists() else []
        df = self.spark.read.schema(_SCHEMA).parquet(*paths)
        return df.where(predicate).drop("area", "bucket_folder", "table_folder", "load")
