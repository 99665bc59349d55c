"""Table access and discovery for a bucket of measurements stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, replace
from pyspark.sql.types import StringType, StructField, StructType

from rollkeep.files import Location, escape_path_segment
from rollkeep.functions.clock import DAY
from rollkeep.functions.values import all_of, column
from rollkeep.operators.merge import insert_missing
from rollkeep.operators.schema import InvalidMeasurementError
from rollkeep.session import map_concurrently, summary_frame
from rollkeep.sinks.table import Table
from rollkeep.store_types import annotate_file_types

# The catalog schema for user tables, the name pattern for rollup tables, and the default
# exclusion pattern, which matches rollup and per-process tables.
USER_SCHEMA = "iox"
ROLLUP_NAME_PATTERN = "downsampled"
DEFAULT_EXCLUDE_PATTERN = "downsampled|win_proc"

CATALOG_TABLE = "bucket_catalog"
_SUFFIX = ".parquet"
_SUCCESSORS = "_current"
# Partition columns derived from the timestamp, and the value patterns that allow pruning on each.
_MONTH_OR_DAY = r"(19|20)\d\d-?(0[1-9]|1[0-2])(-?[0-3]\d)?"
_TIME_FOLDERS = {
    "year": r"\d{4}",
    "month": _MONTH_OR_DAY,
    "week": None,
    "day": _MONTH_OR_DAY,
    "date": _MONTH_OR_DAY,
    "dt": _MONTH_OR_DAY,
    "hour": None,
}


def table_file(table_name: str) -> str:
    """Return the file or directory name for a table."""
    return escape_path_segment(table_name) + _SUFFIX


def should_process(
    table_name: Column, exclude: str | None = DEFAULT_EXCLUDE_PATTERN
) -> Column:
    """Return a predicate that matches the names of tables to process.

    ``exclude`` is a case-sensitive regex that may match anywhere in the name. Rollup tables are
    always excluded, so that they are never downsampled again.
    """
    is_input = ~table_name.contains(ROLLUP_NAME_PATTERN)
    return is_input & ~table_name.rlike(exclude) if exclude else is_input


def user_tables(catalog_df: DataFrame) -> DataFrame:
    """Return the distinct ``table_name`` values of the catalog's user tables."""
    return (
        catalog_df.where(col("db_schema_name") == USER_SCHEMA)
        .select("table_name")
        .distinct()
    )


def discover(
    catalog_df: DataFrame, exclude: str | None = DEFAULT_EXCLUDE_PATTERN
) -> DataFrame:
    """Return the names of the user tables to process, in a ``Measurement`` column."""
    return (
        user_tables(catalog_df)
        .where(should_process(col("table_name"), exclude))
        .toDF("Measurement")
    )


def measurement_names(
    catalog_df: DataFrame, exclude: str | None = DEFAULT_EXCLUDE_PATTERN
) -> list[str]:
    return sorted(row.Measurement for row in discover(catalog_df, exclude).collect())


def _get_partition_columns(df: DataFrame, table_name: str) -> list[str]:
    """Return the partition columns that Spark inferred from the table's directory names."""
    files = df._jdf.inputFiles()
    relative_path = (
        unquote(files[0]).rpartition(f"/{table_file(table_name)}/")[2]
        if len(files)
        else ""
    )
    segments = [] if ":/" in relative_path else relative_path.split("/")[:-1]
    return [
        name
        for name in (unquote(segment.partition("=")[0]) for segment in segments)
        if name in df.columns
    ]


def _build_partition_filter(partition_col: str, since: datetime) -> Column:
    """Prune year, month or day partitions that end before ``since``, with a one-day margin for time zones."""
    digits = replace(column(partition_col), lit("-"))
    is_before_cutoff = digits < left(lit(f"{since - DAY:%Y%m%d}"), length(digits))
    return ~(
        column(partition_col).rlike(f"^{_TIME_FOLDERS[partition_col.lower()]}$")
        & is_before_cutoff
    ).eqNullSafe(True)


@dataclass(frozen=True)
class Bucket:
    """A directory of tables, each stored as a file or subdirectory named ``<table>.parquet``.

    A table is either read-only plain Parquet or a managed ``Table``. When a run needs to add rows to a plain
    table, a managed table of the same name under ``_current`` supersedes it for all readers in this package.
    """

    spark: SparkSession
    path: str

    def _places(self, table_name: str) -> list[Location]:
        root = Location(self.spark, self.path)
        return [
            root / _SUCCESSORS / table_file(table_name),
            root / table_file(table_name),
        ]

    def managed(self, table_name: str) -> Table | None:
        """Return the managed table with this name, or None if there isn't one."""
        return next(
            filter(
                None,
                (Table.open(self.spark, loc.path) for loc in self._places(table_name)),
            ),
            None,
        )

    def location(self, table_name: str) -> Location:
        replacement, original = self._places(table_name)
        return replacement if Table.open(self.spark, replacement.path) else original

    def writable(self, table_name: str) -> Location:
        """Return the location where the managed table is stored or would be created."""
        replacement, original = self._places(table_name)
        return (
            replacement
            if replacement.exists() or Table(self.spark, original.path).is_foreign()
            else original
        )

    def read(self, table_name: str, since: datetime | None = None) -> DataFrame:
        """Read a table's full history, merging the schemas of its files by column name.

        Partition columns never become fields: date partition columns are dropped, and the others become tags.
        ``since`` prunes older date partitions, but the remaining partitions may still contain earlier rows.
        """
        if managed_table := self.managed(table_name):
            return managed_table.read()
        location = self._places(table_name)[-1]
        if not location.exists():
            raise InvalidMeasurementError(
                f"table {table_name!r} is absent from {self.path}"
            )
        df = self.spark.read.option("mergeSchema", True).parquet(location.path)
        if partition_cols := _get_partition_columns(df, table_name):
            dtypes = dict(df.dtypes)
            date_cols = [
                name
                for name in partition_cols
                if name.lower() in _TIME_FOLDERS or dtypes[name] == "date"
            ]
            schema_fields = [
                (
                    StructField(name, StringType())
                    if name in partition_cols
                    else df.schema[name]
                )
                for name in dtypes
            ]
            predicate = all_of(
                _build_partition_filter(name, since)
                for name in date_cols
                if since and _TIME_FOLDERS.get(name.lower())
            )
            df = (
                self.spark.read.schema(StructType(schema_fields))
                .parquet(location.path)
                .where(predicate)
                .drop(*date_cols)
            )
        return annotate_file_types(df)

    def read_all(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        return dict(
            zip(table_names, map_concurrently(self.spark, self.read, table_names))
        )

    def stored_tables(self) -> list[str]:
        root = Location(self.spark, self.path)
        files = {*root.names(), *(root / _SUCCESSORS).names()}
        return [
            unquote(name.removesuffix(_SUFFIX))
            for name in sorted(files)
            if name.endswith(_SUFFIX)
        ]

    def catalog(self) -> DataFrame:
        """Read the store's catalog table, falling back to a directory listing if the bucket has none."""
        if self.location(CATALOG_TABLE).exists():
            return self.read(CATALOG_TABLE)
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no bucket at {self.path}")
        entries = [
            {"db_schema_name": USER_SCHEMA, "table_name": name}
            for name in self.stored_tables()
        ]
        return summary_frame(
            self.spark, entries, "db_schema_name string, table_name string"
        )

    def register(self, table_names: Sequence[str]) -> None:
        """Add missing user tables to the catalog. Without a catalog this is a no-op, as the directory is listed."""
        if not self.location(CATALOG_TABLE).exists():
            return
        catalog_df = self.catalog()
        merge_keys = ["db_schema_name", "table_name"]
        registered = {
            name
            for (name,) in user_tables(catalog_df)
            .where(col("table_name").isin(*table_names))
            .collect()
        }
        defaults = {"db_schema_name": USER_SCHEMA, "table_type": "BASE TABLE"}
        if entries := [
            {**defaults, "table_name": name}
            for name in table_names
            if name not in registered
        ]:
            new_df = summary_frame(
                self.spark,
                entries,
                "db_schema_name string, table_name string, table_type string",
            )
            table = Table(self.spark, self.writable(CATALOG_TABLE).path, span_days=None)
            table.merge(
                (
                    new_df
                    if table.exists()
                    else insert_missing(catalog_df, new_df, merge_keys)
                ),
                partial(insert_missing, on=merge_keys),
            )
