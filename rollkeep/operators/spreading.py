"""High-cardinality aggregation with bounded partition sizes.

Spark partially aggregates each input split. When most keys are distinct, this only builds a hash table as large
as the split, which can be gigabytes for well-compressed samples. Repartitioning by the grouping key first streams
rows into the shuffle instead, and the row count determines how many tasks the hash tables are divided among.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData

from rollkeep.functions.clock import Duration, bin_number
from rollkeep.functions.values import columns

TASK_ROWS = 500_000


def spread(
    rows: DataFrame, partition_cols: Sequence[Column], row_count: int
) -> DataFrame:
    """Hash-partition the rows to at most roughly ``TASK_ROWS`` per partition, assuming each key has few rows."""
    num_partitions = max(
        math.ceil(row_count / TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *partition_cols)


def group_by_timestamp(
    rows: DataFrame, keys: Sequence[str], width: Duration
) -> GroupedData:
    """Group by series, ``_bin`` and time, keeping each bin of a series in one partition. Triggers a row count."""
    key_cols = columns(keys)
    bin_index = bin_number(rows, width)
    return (
        spread(rows, [*key_cols, bin_index], rows.count())
        .withColumn("_bin", bin_index)
        .groupBy(*key_cols, "_bin", "time")
    )
