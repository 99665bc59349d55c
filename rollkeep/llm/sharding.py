"""Assign rows to shards using jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    floor,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollkeep.functions.values import column, columns
from rollkeep.llm.text import unique_column_name

# The paper's 64-bit linear congruential generator. Decimals keep its products exact where longs would overflow.
_MULTIPLIER = Decimal(2862933555777941757)
_MODULUS = Decimal(2**64)
# A key takes about ln(shards) jumps. The probability that any of the 2^64 keys exceeds this limit is below 1e-30.
_MAX_JUMPS = 128


def stable_key(value: Column) -> Column:
    """Hash a value's string form to a 64-bit key that is stable across column type changes. All nulls share one key."""
    return xxhash64(value.cast("string"))


def jump_hash(key: Column, shards: int) -> Column:
    """Return the 0-based shard of a 64-bit key. When a shard is added, a key either stays or moves to the new shard."""
    if not 0 < shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.cast("decimal(20,0)").alias("seed"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        seed = (state["seed"] * _MULTIPLIER + 1) % _MODULUS
        top_bits = call_function("div", seed, lit(2**33))
        target = floor((state["target"] + 1) * (float(2**31) / (top_bits + 1)))
        return when(
            state["target"] < shards, make_state(seed, state["target"], target)
        ).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = make_state(
        pmod(key.cast("decimal(21,0)"), lit(_MODULUS)), zero, zero
    )
    return aggregate(array_repeat(zero, min(shards, _MAX_JUMPS)), initial_state, jump)[
        "shard"
    ].cast("int")


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", runs: int = 1024
) -> DataFrame:
    """Add ``shard``, determined only by ``key`` and ``shards``, and ``slot``, a contiguous 0-based index within it.

    Slots are ordered by a hash of the whole row, so the order is pseudorandom but deterministic. Each shard is split
    into ``runs`` buckets that are numbered separately, so no single task handles a whole shard, hot key or null key.
    Identical rows get adjacent slots. Input columns named ``shard`` or ``slot`` are ignored and replaced.
    """
    bucket_col = unique_column_name(df, "run")
    offset_col = unique_column_name(df, "before")
    row_hash = xxhash64(*map(stable_key, columns(df.drop("shard", "slot").columns)))
    shard = jump_hash(stable_key(column(key)), shards)
    bucketed = df.withColumn(
        bucket_col,
        struct(shard.alias("shard"), pmod(row_hash, lit(runs)).alias("number")),
    )
    shard_window = Window.partitionBy(col(bucket_col)["shard"]).orderBy(
        col(bucket_col)["number"]
    )
    bucket_offset = F.sum("count").over(shard_window) - col("count")
    offsets = (
        bucketed.groupBy(bucket_col)
        .count()
        .select(bucket_col, bucket_offset.alias(offset_col))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash)) - 1
    )
    new_columns = {
        "shard": col(bucket_col)["shard"],
        "slot": col(offset_col) + index_in_bucket,
    }
    return (
        bucketed.join(offsets, bucket_col, "left")
        .withColumns(new_columns)
        .drop(bucket_col, offset_col)
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
