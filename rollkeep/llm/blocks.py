"""Shuffle many small hash-keyed records by packing them into a few binary rows.

Spark's shuffle time scales with row count, and a corpus has several n-grams per word. Each task therefore packs its
records for a shard into *blocks*, the raw bytes of NumPy structured arrays. Large workloads are also split into
*waves*, key ranges processed in one job each, so only one wave's shuffle files are on disk at a time.

Blocks and batches are kept small because executors copy each one several times into off-heap buffers, which grow
to fit the largest and are then retained.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from rollkeep.llm.batches import string_buffers, lengths_to_offsets, slice_batch
from rollkeep.session import union_all

Batches = Iterator[pa.RecordBatch]
# Inclusive (min, max) key range.
Wave = tuple[int, int]

BLOCK_SCHEMA = "shard int, block binary"
SHARD_RECORDS = 500_000
BLOCK_BYTES = 2**18
# In multiples of BLOCK_BYTES: a task's output batch size, and how much it buffers before partitioning by shard.
_BATCH_BLOCKS, _GATHERED_BLOCKS = 4, 32
# Each wave rescans the input, so cap the wave count and only split when each wave can fill several shards.
_WAVES, _WAVE_SHARDS = 4, 4


def plan_waves_and_shards(n_records: int) -> tuple[list[Wave], int]:
    """Return the waves and the number of shards per wave for an estimated record count."""
    total_shards = max(1, math.ceil(n_records / SHARD_RECORDS))
    n_waves = min(_WAVES, max(1, total_shards // _WAVE_SHARDS))
    bounds = [2**64 * i // n_waves - 2**63 for i in range(n_waves + 1)]
    return [(low, high - 1) for low, high in pairwise(bounds)], math.ceil(
        total_shards / n_waves
    )


def indices_in_wave(keys: np.ndarray, wave: Wave) -> np.ndarray:
    """Return the indices of the keys within the wave's range."""
    return np.flatnonzero((keys >= wave[0]) & (keys <= wave[1]))


def filter_overlapping_wave(rows: DataFrame, wave: Wave) -> DataFrame:
    """Keep rows whose key range, from ``low`` to ``high``, overlaps the wave."""
    return rows.where((col("high") >= wave[0]) & (col("low") <= wave[1]))


def hash_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket keys by their low 32 bits, which waves ignore.

    Multiplying ``n_buckets`` by n splits each bucket into n consecutive buckets.
    """
    return (keys & 0xFFFFFFFF) * n_buckets >> 32


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def make_records(kind: np.dtype, *fields: np.ndarray | float) -> np.ndarray:
    """Build a structured array from fields in dtype order. Any field except the first may be a scalar."""
    records = np.empty(len(fields[0]), kind)
    for name, field in zip(kind.names, fields, strict=True):
        records[name] = field
    return records


def pack_blocks(records: np.ndarray, keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack records into ``BLOCK_SCHEMA`` rows, sharded by ``keys`` (one per record). Blocks preserve record order."""
    shard_ids = hash_bucket(keys, shards).astype(np.min_scalar_type(shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    sorted_records = records.take(sort_indices)
    shard_ids = shard_ids.take(sort_indices)
    starts = np.union1d(
        run_starts(shard_ids),
        np.arange(0, len(shard_ids), BLOCK_BYTES // records.itemsize),
    )
    offsets = lengths_to_offsets(
        np.diff(starts, append=len(shard_ids)) * records.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_records.view(np.uint8))]
    blocks = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        {"shard": shard_ids[starts].astype(np.int32), "block": blocks}
    )


def iter_block_batches(records: np.ndarray, keys: np.ndarray, shards: int) -> Batches:
    """Iterate over the output of ``pack_blocks`` in small batches."""
    return slice_batch(
        pack_blocks(records, keys, shards), "block", _BATCH_BLOCKS * BLOCK_BYTES
    )


def unpack_blocks(columns: Iterable[pa.Array], kind: np.dtype) -> np.ndarray:
    """Deserialize arrays of blocks into one structured array, skipping nulls."""
    chunks = [string_buffers(blocks.drop_null())[0] for blocks in columns] or [
        np.empty(0, np.uint8)
    ]
    return (np.concatenate(chunks) if len(chunks) > 1 else chunks[0]).view(kind)


def pack_dataframe(rows: DataFrame, kind: np.dtype, shards: int) -> DataFrame:
    """Pack the columns in ``kind`` into ``BLOCK_SCHEMA`` rows, sharded by ``key``. The input should be materialized."""

    def pack_partition(batches: Batches) -> Batches:
        chunks = (
            make_records(kind, *(column.to_numpy() for column in batch.columns))
            for batch in batches
        )
        for records in coalesce_records(chunks):
            yield from iter_block_batches(records, records["key"], shards)

    return (
        rows.select(*kind.names)
        .coalesce(shards)
        .mapInArrow(pack_partition, BLOCK_SCHEMA)
    )


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of the same dtype, copying raw bytes rather than individual fields. Clears ``chunks``."""
    records = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
    chunks.clear()
    return records


def coalesce_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce records into arrays of a few megabytes. Sharding smaller arrays would produce tiny blocks."""
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += chunk.nbytes
        if n_bytes >= _GATHERED_BLOCKS * BLOCK_BYTES:
            yield concat_records(buffer)
            n_bytes = 0
    if n_bytes:
        yield concat_records(buffer)


def repartition_by_shard(blocks: DataFrame, shards: int) -> DataFrame:
    """Repartition blocks into one partition per shard."""
    return blocks.repartitionById(shards, "shard")


def copartition_with_table(
    blocks: DataFrame, table: DataFrame, shards: int
) -> DataFrame:
    """Co-partition probe blocks with a lookup table by shard, sorting the table's blocks first. See ``read_table``."""
    combined_df = union_all([blocks, table.withColumnRenamed("block", "entries")])
    return repartition_by_shard(combined_df, shards).sortWithinPartitions(
        isnull("entries")
    )


def read_table(batches: Batches, kind: np.dtype) -> tuple[np.ndarray, Batches]:
    """Return the lookup records of a ``copartition_with_table`` partition and an iterator over its probe batches."""
    entries = []
    for batch in batches:
        entries.append(batch["entries"])
        if entries[-1].null_count:
            return unpack_blocks(entries, kind), chain([batch], batches)
    return unpack_blocks(entries, kind), iter(())
