"""Approximate aggregations using mergeable sketches, whose size doesn't grow with row count or key skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)

from rollkeep.functions.clock import DAY, day_of
from rollkeep.functions.values import all_not_null, column, columns, row_hash
from rollkeep.operators.downsample import by_bin
from rollkeep.operators.schema import BY_HOST


def series_cardinality(
    rows: DataFrame, tags: Sequence[str], precision: int = 15
) -> DataFrame:
    """Return the row count and estimated series cardinality per day, plus a grand total with a null ``day``.

    A null tag counts as a distinct value. The HyperLogLog sketches have ``2 ** precision`` registers;
    the default gives a standard error of about 0.6%.
    """
    sketch = hll_sketch_agg(row_hash(tags), precision)
    daily = by_bin(rows, (), DAY).agg(
        count("*").alias("raw_rows"), sketch.alias("sketch")
    )
    overall = daily.agg(
        zeroifnull(F.sum("raw_rows")).alias("raw_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = daily.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        day_of(combined).alias("day"),
        "raw_rows",
        hll_sketch_estimate("sketch").alias("series_estimate"),
    )


def daily_percentiles(
    samples: DataFrame,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = BY_HOST,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate named quantiles per series and day. Each is an observed value with rank error up to n / ``accuracy``."""
    daily = by_bin(samples, keys, DAY).agg(
        count("*").alias("samples"),
        percentile_approx("value", list(quantiles.values()), accuracy).alias("found"),
    )
    quantile_cols = [
        col("found")[position].alias(name) for position, name in enumerate(quantiles)
    ]
    return daily.select(
        *columns(keys), day_of(daily).alias("day"), "samples", *quantile_cols
    )


def find_heavy_hitters(
    rows: DataFrame, tag: str, share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Return the tag values that account for at least ``share`` of the rows where the tag is not null.

    The error in ``rows_estimate`` is less than ``tolerance / 2 * total_rows``, so every value that
    reaches ``share`` is returned and none below ``share - tolerance`` is.
    """
    if not 0 < tolerance < share:
        raise ValueError("the slack must be positive and smaller than the share")
    max_candidates = math.ceil(1 / (share - tolerance))
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the total row count.
    max_items_tracked = lit(max(math.ceil(7 / tolerance), max_candidates))
    # Merge the sketches in two stages so that no single task has to merge them all.
    shards = (
        rows.where(all_not_null([tag]))
        .groupBy(spark_partition_id() % 256)
        .agg(
            call_function(
                "approx_top_k_accumulate", column(tag), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    # Group by a constant so that empty input, which has no sketch to estimate from, produces no row.
    estimates = shards.groupBy(lit(0).alias("all")).agg(
        call_function(
            "approx_top_k_estimate", merged_sketch, lit(max_candidates)
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    top_values = estimates.select(inline("top"), "total_rows").toDF(
        tag, "rows_estimate", "total_rows"
    )
    return top_values.where(
        col("rows_estimate") >= (share - tolerance / 2) * col("total_rows")
    )
