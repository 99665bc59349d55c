"""Exact order statistics and per-group sampling without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollkeep.functions.clock import integer_divide
from rollkeep.functions.values import columns, row_hash, hash_to_uniform
from rollkeep.operators.spreading import spread
from rollkeep.scratch import broadcast_if_small, materialize, materialized

# Target rows per salt bucket when sampling a large series. Each task processes several buckets.
_PIECE_ROWS = 20_000


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows, ranked in ``place``. Spark applies a partial limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*columns(group_keys)).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= limit)


def exact_percentile(
    df: DataFrame, group_keys: Sequence[str], percent: int, accuracy: int = 10_000
) -> DataFrame:
    """Return each group's row count n (``samples``) and the ``value`` at rank ceiling(percent * n / 100).

    A mergeable sketch bounds the result, with a margin of several times its guaranteed error. A second
    pass collapses all values below the lower bound into one count, so only about n / 1000 are sorted.
    """
    margin = 5 / accuracy
    quantiles = [max(percent / 100 - margin, 0.0), min(percent / 100 + margin, 1.0)]
    bounds = df.groupBy(*columns(group_keys)).agg(
        count("*").alias("samples"),
        percentile_approx("value", quantiles, accuracy).alias("bracket"),
    )
    # A struct join key is null-safe. It also stops the upstream and downstream aggregates from reusing
    # the join's partitioning, which would prevent Spark from splitting skewed partitions.
    join_key = struct(*columns(group_keys)).alias("group")
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    counts = (
        df.select(join_key, "value")
        .join(bounds.select(join_key, "samples", "bracket"), "group")
        .where(col("value") <= upper_bound)
        .select("group.*", "samples", greatest("value", lower_bound).alias("value"))
        .groupBy(*columns(group_keys), "samples", "value")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*columns(group_keys)).orderBy("value")
    )
    target_rank = integer_divide(col("samples") * percent + 99, 100)
    candidates = counts.withColumn("reached", cumulative_count).where(
        col("reached") >= target_rank
    )
    return candidates.groupBy(*columns(group_keys), "samples").agg(
        F.min("value").alias("value")
    )


def sample_per_series(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per series uniformly without replacement, adding the series' row count as ``series_rows``.

    Each row gets an exponentially distributed sort key, and the smallest are selected. Sort keys are hashes
    of the row and seed, so they are deterministic across retries and storage orders. Duplicate rows share a
    hash, so their sort keys are generated jointly: the spacings between the order statistics of n exponentials
    are exponential with rates n, n - 1, and so on (Renyi, 1953), and only the first ``size`` are needed.

    Sampling shuffles only series keys and hashes, into tasks of bounded size that each emit at most ``size``
    candidates per series. The selected rows are then looked up by hash.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    hashed = df.withColumn("_hash", row_hash(df.columns, seed))
    row_keys = [*keys, "_hash"]

    def draw_spacing(copy_index: Column) -> Column:
        return -ln(hash_to_uniform(xxhash64("_hash", copy_index))) / (
            col("_copies") - copy_index
        )

    spacing_sum = aggregate(
        sequence(lit(0), "_copy"), lit(0.0), lambda acc, i: acc + draw_spacing(i)
    )
    sort_key = when(col("_copy") == 0, draw_spacing(col("_copy"))).otherwise(
        spacing_sum
    )
    copy_indices = explode(sequence(lit(0), least("_copies", lit(size)) - 1))
    salt = pmod("_hash", ceil(col("series_rows") / _PIECE_ROWS)).alias("_piece")
    with materialized(
        df.groupBy(*columns(keys)).agg(count("*").alias("series_rows")), "series-rows"
    ) as totals:
        total_rows = totals.agg(F.sum("series_rows")).first()[0] or 0
        series_sizes = broadcast_if_small(totals)
        salted = hashed.join(series_sizes, list(keys)).select(*columns(row_keys), salt)
        grouped = spread(salted, columns([*keys, "_piece"]), total_rows).groupBy(
            *columns(row_keys), "_piece"
        )
        candidates = grouped.agg(count("*").alias("_copies")).withColumn(
            "_copy", copy_indices
        )
        sampled = top_per_group(
            candidates.withColumn("_wait", sort_key),
            keys,
            [col("_wait"), col("_hash")],
            size,
        )
        sampled_keys = materialize(
            sampled.select(*columns(row_keys)).join(series_sizes, list(keys)),
            "drawn-hashes",
        )
    matched = hashed.join(
        broadcast_if_small(sampled_keys.select("_hash")), "_hash", "left_semi"
    ).dropDuplicates(row_keys)
    return sampled_keys.join(matched, row_keys).select(
        *columns(df.columns), "series_rows"
    )
