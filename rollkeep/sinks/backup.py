"""Compressed measurement backups and their reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rollkeep.operators.schema import BY_HOST
from rollkeep.sinks.snapshot import (
    Snapshot,
    sort_globally,
    read_snapshot,
    write_snapshot,
)

BACKUP_CODEC = "gzip"


@dataclass(frozen=True)
class BackupReport:
    """The size and columns of one measurement's backup."""

    bucket_name: str
    measurement: str
    column_names: list[str]
    thinned_rows: int
    backup_bytes: int

    @property
    def key(self) -> str:
        """The report's storage key."""
        return f"{self.bucket_name}-{self.measurement.replace('_', '-')}-parquet-filesize-report".lower()

    @property
    def summary(self) -> str:
        """The report as Markdown."""
        lines = [
            f"# {self.measurement}",
            "",
            f"- Bucket: {self.bucket_name}",
            f"- Backup size: {self.backup_bytes:,} bytes",
            f"- Rows: {self.thinned_rows:,}",
            "- Columns: " + ", ".join(f"`{name}`" for name in self.column_names),
        ]
        return "\n".join(lines) + "\n"


def write_ordered_backup(
    sorted_df: DataFrame, path: str, **metrics: Column
) -> Snapshot:
    """Like ``write_backup``, for a DataFrame that is already sorted by series and time."""
    return write_snapshot(sorted_df, path, compression=BACKUP_CODEC, **metrics)


def write_backup(
    df: DataFrame, path: str, keys: Sequence[str] = BY_HOST, **metrics: Column
) -> Snapshot:
    """Overwrite a backup with GZIP Parquet sorted by series and time, preserving the store's column types."""
    return write_ordered_backup(sort_globally(df, [*keys, "time"]), path, **metrics)


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    return read_snapshot(spark, path)
