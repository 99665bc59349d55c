"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from rollkeep.scratch import materialize, materialized


def _with_smallest_neighbour(
    edges: DataFrame, endpoint_col: str, stack: ExitStack
) -> DataFrame:
    """Add the ``smallest`` neighbour of the node in ``endpoint_col``, or null if it has no smaller neighbour."""
    neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("smallest")
    )
    # Materialize the aggregate: Spark only splits a skewed join if there is no aggregate between it and its shuffles.
    return edges.join(
        stack.enter_context(materialized(neighbours, "neighbours")),
        endpoint_col,
        "left",
    )


def _large_star(edges: DataFrame, stack: ExitStack) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    return _with_smallest_neighbour(edges, "low", stack).select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, stack: ExitStack) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _with_smallest_neighbour(edges, "high", stack).select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.max("is_high") > 0) & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must go from ``high`` to a smaller ``low``. Every pass is written to shared storage, so losing an
    executor only requires recomputing its part of one pass. High-degree nodes are only processed by aggregates
    with a map-side combine, and by joins that Spark can split when skewed.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(
            materialized(edges.select("high", "low").distinct(), "links")
        )
        while not _is_star_forest(edges):
            for step in (_large_star, _small_star):
                edges = stack.enter_context(
                    materialized(step(edges, stack).distinct(), "links")
                )
        return materialize(edges.toDF("node", "root"), "components")
