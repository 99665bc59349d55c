"""Read from and write to a live store on the executors, using small requests with retries.

Fetching a large measurement in a single request can drop the connection, so each measurement is
split into time ranges with bounded row counts, which are fetched in parallel.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain, islice, pairwise
from typing import Protocol, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from rollkeep.functions.clock import MICROSECOND
from rollkeep.operators.schema import check_measurement
from rollkeep.scratch import materialize
from rollkeep.store_types import arrow_store_types, with_store_types

Result = TypeVar("Result")
Range = tuple[datetime, datetime]

_HOUR = timedelta(hours=1)


class StoreClient(Protocol):
    """A client for one bucket of a store. It is pickled and sent to the executors, so connect lazily.

    Raise ``ConnectionError`` or ``TimeoutError`` for retryable failures. Range bounds are
    timezone-naive UTC datetimes.
    """

    def catalog(self) -> pa.Table:
        """List the bucket's tables, with at least the ``db_schema_name`` and ``table_name`` columns."""

    def schema(self, measurement: str) -> pa.Schema:
        """Return the measurement's full schema, including the ``time`` timestamp column."""

    def hourly_counts(
        self, measurement: str, time_range: Range | None = None
    ) -> dict[datetime, int]:
        """Return row counts keyed by the start of each non-empty hour, optionally limited to a time range."""

    def read(
        self, measurement: str, schema: pa.Schema, start: datetime, end: datetime
    ) -> Iterable[pa.RecordBatch]:
        """Read rows with ``start <= time < end`` using exactly this schema, even if fields have since been added."""

    def write(self, lines: Sequence[str]) -> None:
        """Write line-protocol points. The store upserts by series and time, so writes are idempotent."""


@dataclass(frozen=True)
class TransferConfig:
    """Request size, concurrency and retry settings for store transfers.

    Attributes:
        rows_per_read: Maximum rows per read, unless a single microsecond contains more.
        connections: Maximum number of tasks accessing the store concurrently, per measurement.
        batch_lines: Maximum points per write.
        attempts: Maximum attempts per request before the task fails and Spark retries it.
        pause_seconds: Initial retry backoff, doubled after each subsequent failure.
    """

    rows_per_read: int = 100_000
    connections: int = 32
    batch_lines: int = 5000
    attempts: int = 3
    pause_seconds: float = 10.0

    def call(self, request: Callable[..., Result], *args: object) -> Result:
        for attempt in range(self.attempts - 1):
            try:
                return request(*args)
            except (ConnectionError, TimeoutError) as error:
                logging.getLogger(__name__).warning(
                    "Trying a request to the store again after: %r", error
                )
                time.sleep(self.pause_seconds * 2**attempt)
        return request(*args)


def _to_spark_field(field: pa.Field) -> pa.Field:
    """Map nanosecond timestamps and uint64 to the types Spark uses when reading them from Parquet."""
    if pa.types.is_timestamp(field.type) and field.type.unit == "ns":
        return field.with_type(pa.int64())
    return field.with_type(pa.decimal128(20, 0)) if field.type == pa.uint64() else field


def _plan_read_ranges(
    hourly_counts: Mapping[datetime, int], rows_per_read: int
) -> Iterator[Range]:
    """Yield ranges of about ``rows_per_read`` rows by merging low-volume hours and evenly splitting high-volume ones."""
    chunks = []
    for hour, row_count in sorted(hourly_counts.items()):
        start, _, chunk_size = (
            chunks.pop()
            if chunks and chunks[-1][2] + row_count <= rows_per_read
            else (hour, hour, 0)
        )
        chunks.append((start, hour + _HOUR, chunk_size + row_count))
    for start, end, row_count in chunks:
        num_splits = math.ceil(row_count / rows_per_read)
        yield from pairwise(
            start + (end - start) * i // num_splits for i in range(num_splits + 1)
        )


def pull(
    spark: SparkSession,
    store: StoreClient,
    measurement: str,
    config: TransferConfig = TransferConfig(),
) -> DataFrame:
    """Read all rows of a measurement. Every action on the result queries the store again."""
    store_schema = pa.schema(
        field.with_nullable(True) for field in config.call(store.schema, measurement)
    )
    arrow_schema = pa.schema(map(_to_spark_field, store_schema))
    spark_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    check_measurement(spark_schema, keys=())
    hourly_counts = config.call(store.hourly_counts, measurement)
    num_tasks = (
        len(
            list(
                islice(
                    _plan_read_ranges(hourly_counts, config.rows_per_read),
                    config.connections,
                )
            )
        )
        or 1
    )

    def split_range(start: datetime, end: datetime) -> Iterator[Range]:
        """Bisect a range until each part is within the row limit, since timestamps may be skewed."""
        row_count = sum(
            config.call(store.hourly_counts, measurement, (start, end)).values()
        )
        if row_count > config.rows_per_read and end - start > MICROSECOND:
            midpoint = start + (end - start) // 2
            yield from chain(split_range(start, midpoint), split_range(midpoint, end))
        elif row_count:
            yield start, end

    def read_range(start: datetime, end: datetime) -> list[pa.RecordBatch]:
        """Buffer the entire range, so that retrying a partial read does not produce duplicates."""
        return [
            batch.cast(arrow_schema)
            for batch in store.read(measurement, store_schema, start, end)
        ]

    def plan_task_ranges(
        task_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in task_batches
        ):
            assigned_ranges = islice(
                _plan_read_ranges(hourly_counts, config.rows_per_read),
                task_id,
                None,
                num_tasks,
            )
            ranges = [
                {"start": start, "end": end}
                for bounds in assigned_ranges
                for start, end in split_range(*bounds)
            ]
            yield pa.RecordBatch.from_pylist(
                ranges, pa.schema(dict.fromkeys(("start", "end"), pa.timestamp("us")))
            )

    def fetch_ranges(
        range_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bounds in chain.from_iterable(batch.to_pylist() for batch in range_batches):
            yield from config.call(read_range, bounds["start"], bounds["end"])

    # Materialize the ranges so that retried tasks read the same ones, and repartition to spread skew across tasks.
    ranges_df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        plan_task_ranges, "start timestamp_ntz, end timestamp_ntz"
    )
    samples_df = (
        materialize(ranges_df, "ranges")
        .repartitionByRange(num_tasks, "start")
        .mapInArrow(fetch_ranges, spark_schema)
    )
    return with_store_types(samples_df, arrow_store_types(store_schema))


def push(
    points_df: DataFrame, store: StoreClient, config: TransferConfig = TransferConfig()
) -> int:
    """Write each ``line`` to the store at least once, and return the number of points."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, config.batch_lines):
                config.call(
                    store.write,
                    batch["line"].slice(offset, config.batch_lines).to_pylist(),
                )
            yield pa.record_batch({"points": [batch.num_rows]})

    counts_df = (
        points_df.select("line")
        .coalesce(config.connections)
        .mapInArrow(write_batches, "points bigint")
    )
    return counts_df.agg(zeroifnull(F.sum("points"))).first()[0]
