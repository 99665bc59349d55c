"""Output locations for a bucket's rollups, backups and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from rollkeep.files import Location, escape_path_segment
from rollkeep.operators.schema import BY_HOST
from rollkeep.sinks.snapshot import has_snapshot
from rollkeep.sinks.table import Table
from rollkeep.sources.bucket import ROLLUP_NAME_PATTERN, Bucket

# Rollups are dozens of times smaller than raw samples, so they are partitioned by week.
ROLLUP_SPAN_DAYS = 7


@dataclass(frozen=True)
class Outputs:
    """Three output root directories that buckets may share, each with one subdirectory per bucket.

    With ``write_back``, targets are instead written as tables in that bucket, where readers can look them up by name.
    """

    spark: SparkSession
    bucket_name: str
    targets: str
    backups: str
    reports: str
    write_back: Bucket | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        bucket_name: str,
        root: str,
        write_back: Bucket | None = None,
    ) -> Outputs:
        """Configure outputs in the ``targets``, ``backups`` and ``reports`` subdirectories of ``root``."""
        paths = [
            (Location(spark, root) / name).path
            for name in ("targets", "backups", "reports")
        ]
        return cls(spark, bucket_name, *paths, write_back)

    def _own(self, root: str) -> Location:
        return Location(self.spark, root) / escape_path_segment(self.bucket_name)

    def target(self, name: str, keys: Sequence[str] = BY_HOST) -> Table:
        table_dir = (
            self.write_back.writable(name)
            if self.write_back
            else self._own(self.targets) / escape_path_segment(name)
        )
        return Table(
            self.spark, table_dir.path, ROLLUP_SPAN_DAYS, sort_by=(*keys, "time")
        )

    def target_names(self) -> list[str]:
        if self.write_back:
            names = [
                name
                for name in self.write_back.stored_tables()
                if ROLLUP_NAME_PATTERN in name
            ]
        else:
            names = map(unquote, self._own(self.targets).names())
        return [name for name in names if self.target(name).exists()]

    def backup_names(self) -> list[str]:
        names = map(unquote, self._own(self.backups).names())
        return [
            name for name in names if has_snapshot(self.spark, self.backup_path(name))
        ]

    def backup_path(self, measurement: str) -> str:
        return (self._own(self.backups) / escape_path_segment(measurement)).path

    def report(self, key: str) -> Location:
        return self._own(self.reports) / f"{escape_path_segment(key)}.md"

    def run_record(self, run_id: str, measurement: str) -> Location:
        """Return the location of the completion marker that lets a restarted run skip this measurement."""
        return (
            self._own(self.reports)
            / "runs"
            / escape_path_segment(run_id)
            / f"{escape_path_segment(measurement)}.json"
        )
