"""Thinning: keep the latest samples per series and minute.

Cloned machines report under the same name with identical timestamps, so even one series and minute
can be heavily skewed. A ranking window would send all those rows to one task. Instead, the latest
timestamps are computed with map-side partial aggregation and joined back to the rows, which lets
adaptive query execution split the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from rollkeep.functions.clock import Duration, bin_number, bin_start, parse_bin_width
from rollkeep.functions.values import all_not_null, columns
from rollkeep.operators.schema import BY_HOST

# Default thinning interval. Each series keeps only its latest samples per grain.
GRAIN = "1min"
# Skew detection hashes grains into _SLOTS slots. A slot is skewed if it exceeds twice the mean row count plus _CROWD.
_SLOTS, _CROWD = 2**14, 50_000


def latest_times(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Return the latest ``time`` per series and grain. A null key is treated as a separate series."""
    grouped = rows.groupBy(
        *columns(keys), bin_start(rows, parse_bin_width(grain)).alias("_grain")
    )
    return grouped.agg(F.max("time").alias("time")).drop("_grain")


def _filter_to_times(
    rows: DataFrame, times: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Put time first because Spark sorts by a prefix of the first join key, and host names share a common prefix.
    return rows.join(times, ["time", *keys], "left_semi").select(*columns(rows.columns))


def thin(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Return the rows at the latest timestamp per series and grain, unchanged, including ties and duplicates.

    Rows with a null key are dropped. The input is scanned twice, once for only its keys and time, so
    materialize it first if it is expensive to compute. A lower bound on time can be pushed down before
    thinning without changing the result.
    """
    return _filter_to_times(rows, latest_times(rows, keys, grain), keys)


def thin_and_sort(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Return the same rows as ``thin``, globally sorted by series and time, using a single shuffle.

    Range partitioning co-locates each grain, so it is thinned within its partition. An initial count detects grains
    that may be too large for one task. Only those go through ``thin``, and their ties are salted by source partition ID.
    """
    valid_rows = rows.where(all_not_null([*keys, "time"]))
    grain_index = bin_number(rows, parse_bin_width(grain))
    slot = pmod(xxhash64(*columns(keys), grain_index), lit(_SLOTS))
    slot_counts = dict(
        valid_rows.groupBy(slot).count().toArrow().to_pandas().itertuples(index=False)
    )
    skew_threshold = _CROWD + 2 * sum(slot_counts.values()) / _SLOTS
    range_cols = [*columns(keys), grain_index]
    if skewed_slots := [
        int(slot_id) for slot_id, count in slot_counts.items() if count > skew_threshold
    ]:
        salted_rows = thin(
            valid_rows.where(slot.isin(skewed_slots)), keys, grain
        ).withColumn("_origin", spark_partition_id())
        valid_rows = (
            valid_rows.where(~slot.isin(skewed_slots))
            .withColumn("_origin", lit(0))
            .union(salted_rows)
        )
        range_cols.append(col("_origin"))
    group_cols = columns([*keys, "_grain", "_origin"][: len(range_cols)])
    partitioned = valid_rows.repartitionByRange(*range_cols).withColumn(
        "_grain", grain_index
    )
    with_latest = partitioned.withColumn(
        "_latest", F.max("time").over(Window.partitionBy(*group_cols))
    )
    return (
        with_latest.where(col("time") == col("_latest"))
        .sortWithinPartitions(*group_cols)
        .select(*columns(rows.columns))
    )


def mark_kept(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Add a boolean ``kept`` column indicating whether thinning keeps each row."""
    latest = latest_times(rows, keys, grain).withColumn("kept", lit(True))
    return rows.join(latest, ["time", *keys], "left").withColumn(
        "kept", isnotnull("kept")
    )


def earliest_thinned(
    rows: DataFrame, limit: int, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Return the earliest ``limit`` rows that thinning keeps, without shuffling the full rows."""
    sort_cols = ["time", *columns(keys)]
    # Each latest timestamp matches at least one row, so `limit` of them suffice, which bounds the broadcast size.
    first_times = latest_times(rows, keys, grain).orderBy(*sort_cols).limit(limit)
    return (
        _filter_to_times(rows, broadcast(first_times), keys)
        .orderBy(*sort_cols)
        .limit(limit)
    )


def thin_and_deduplicate(
    rows: DataFrame, keys: Sequence[str] = BY_HOST, grain: Duration = GRAIN
) -> DataFrame:
    """Like ``thin``, but deduplicate ties by keeping the greatest row, so the result is deterministic."""
    row_struct = struct(
        "time",
        *columns(name for name in rows.columns if name != "time" and name not in keys),
    )
    grouped = rows.where(all_not_null(keys)).groupBy(
        *columns(keys), bin_start(rows, parse_bin_width(grain))
    )
    return grouped.agg(F.max(row_struct).alias("_row")).select(*columns(keys), "_row.*")
