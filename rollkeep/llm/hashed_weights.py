"""Sum weights per document when the weight table is about as large as the corpus and keyed by 64-bit hashes.

The table is sharded, and each text's keys are sent to the shards as lookup requests, one wave at a time. A summary
of bounded size avoids most lookups: it holds the weights of the wave's hot keys and a Bloom filter of all its keys.

The table, requests and responses all stay packed in ``blocks``. A request has at most one response, and responses become
rows only after aggregation, so a wave produces at most two rows per text regardless of how many shards are queried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollkeep.llm import blocks
from rollkeep.llm.batches import lengths_to_offsets, slice_batch
from rollkeep.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    Wave,
    make_records,
    coalesce_records,
    run_starts,
    iter_block_batches,
    unpack_blocks,
)
from rollkeep.llm.text import DOC_KEY_COLUMNS, identity, text_or_empty
from rollkeep.scratch import materialize, materialized
from rollkeep.session import union_all

# Returns the flattened keys of an array of texts, and the number of keys per text.
HashExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Each row holds ``size`` weights. Their sorted keys range from ``low`` to ``high`` and are delta-encoded in ``steps``.
WEIGHT_BLOCK_SCHEMA = (
    "low long, high long, size long, steps binary, weights binary, frequencies binary"
)

_WEIGHT_DTYPE = np.dtype([("key", "i8"), ("weight", "f8")])
_WEIGHT_FREQUENCY_DTYPE = np.dtype([*_WEIGHT_DTYPE.descr, ("frequency", "f4")])
_REQUEST_DTYPE = np.dtype([("key", "i8"), ("owner", "i8")])
_RESPONSE_DTYPE = np.dtype([("owner", "i8"), ("weight", "f8")])
_SUMS_SCHEMA = pa.schema(
    {"owner": pa.int64(), "n_keys": pa.int64(), "weight": pa.float64()}
)
_SUMS_OR_BLOCKS_SCHEMA = pa.schema(
    [*_SUMS_SCHEMA, ("shard", pa.int32()), ("block", pa.binary())]
)
# Each key maps to one 64-bit word of the Bloom filter, and three bit fields at these offsets select its bits. The
# filter is only an optimization, so saturation is safe. It uses at most 8 MB per wave.
_FILTER_WORDS = 2**20
_FILTER_FIELDS = (32, 38, 44)
# The summary is split into at most this many rows to keep each row small.
_SUMMARY_ROWS = 32
# An estimate used only to choose the shard count. Each shard streams its requests, so it can handle any number.
_BYTES_PER_REQUEST = 32


def encode_weight_blocks(
    keys: np.ndarray, weights: np.ndarray, frequencies: np.ndarray
) -> Batches:
    """Encode weights as ``WEIGHT_BLOCK_SCHEMA`` rows. Key deltas are byte-shuffled so their leading zeros compress."""
    sort_order = np.argsort(keys)
    block_size = blocks.BLOCK_BYTES // _WEIGHT_FREQUENCY_DTYPE.itemsize
    for start in range(0, len(keys), block_size):
        indices = sort_order[start : start + block_size]
        deltas = np.diff(keys[indices], prepend=0).view(np.uint8).reshape(-1, 8).T
        columns = {
            "steps": deltas,
            "weights": weights[indices],
            "frequencies": frequencies[indices].astype(np.float32),
        }
        bounds = {
            "low": keys[indices[:1]],
            "high": keys[indices[-1:]],
            "size": [len(indices)],
        }
        yield pa.record_batch(
            bounds | {name: [values.tobytes()] for name, values in columns.items()}
        )


def _shard_weights(
    table: DataFrame, dtype: np.dtype, wave: Wave, shards: int
) -> DataFrame:
    """Shard a wave's weights by key into ``BLOCK_SCHEMA`` rows of ``_WEIGHT_DTYPE`` or ``_WEIGHT_FREQUENCY_DTYPE``."""

    def decode_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for deltas, *encoded_fields in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            byte_planes = np.frombuffer(deltas.as_buffer(), np.uint8).reshape(8, -1)
            keys = np.stack(byte_planes, axis=1).view(np.int64).cumsum()
            fields = (
                np.frombuffer(field.as_buffer(), dtype[name])
                for field, name in zip(encoded_fields, dtype.names[1:])
            )
            yield make_records(dtype, keys, *fields).take(
                blocks.indices_in_wave(keys, wave)
            )

    def partition_by_key(batches: Batches) -> Batches:
        for entries in coalesce_records(decode_blocks(batches)):
            yield from iter_block_batches(entries, entries["key"], shards)

    wave_blocks = blocks.filter_overlapping_wave(table, wave).select(
        ["steps", "weights", "frequencies"][: len(dtype)]
    )
    return wave_blocks.coalesce(shards).mapInArrow(partition_by_key, BLOCK_SCHEMA)


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    first, second, third = (1 << (keys >> offset & 63) for offset in _FILTER_FIELDS)
    return first | second | third


def _build_weight_index(entries: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Return the key index and weights, with a trailing zero for missing keys (position -1). Collisions are summed."""
    weights = pd.Series(entries["weight"], entries["key"].copy())
    if not weights.index.is_unique:
        weights = weights.groupby(level=0).sum()
    return weights.index, np.append(weights.to_numpy(), 0.0)


def _build_summary(
    table: DataFrame, wave: Wave, shards: int, filter_words: int, hot_keys: int
) -> DataFrame:
    """Build each shard's part of the Bloom filter and hot-key weights, and group the parts into a few rows."""
    n_words = max(1, filter_words // shards)
    n_hot = hot_keys // shards

    def summarize(batches: Batches) -> Batches:
        entries = unpack_blocks(
            (batch["block"] for batch in batches), _WEIGHT_FREQUENCY_DTYPE
        )
        if len(entries):
            shard_ids, word_indices = np.divmod(
                blocks.hash_bucket(entries["key"], shards * n_words), n_words
            )
            words = np.zeros(n_words, np.int64)
            np.bitwise_or.at(words, word_indices, _bloom_filter_bits(entries["key"]))
            top_entries = entries.take(np.argsort(-entries["frequency"])[:n_hot])
            hot_entries = make_records(
                _WEIGHT_DTYPE, top_entries["key"], top_entries["weight"]
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[:1],
                    "words": [words.tobytes()],
                    "hot": [hot_entries.tobytes()],
                }
            )

    sharded = blocks.repartition_by_shard(
        _shard_weights(table, _WEIGHT_FREQUENCY_DTYPE, wave, shards), shards
    )
    parts = sharded.mapInArrow(summarize, "shard long, words binary, hot binary")
    part_list = collect_list(struct("shard", "words", "hot")).alias("summary")
    return parts.groupBy(col("shard") % _SUMMARY_ROWS).agg(part_list).select("summary")


def _with_summary(texts: DataFrame, summary: DataFrame) -> DataFrame:
    """Join the materialized summary to the ``first`` row of each partition. The added rows have null text.

    Each task reads the summary directly, because one broadcast per wave would accumulate in memory.
    """
    flagged = texts.withColumn("first", monotonically_increasing_id() % 2**33 == 0)
    with_null_row = union_all(
        [summary, texts.sparkSession.range(1, numPartitions=1).select()]
    ).coalesce(1)
    joined = flagged.join(
        with_null_row.hint("shuffle_replicate_nl"), col("first") | isnull("summary")
    )
    return joined.withColumn("text", when(isnull("summary"), col("text")))


def _read_summary(
    batches: Batches, shards: int
) -> tuple[np.ndarray, np.ndarray, Batches]:
    """Return the Bloom filter, hot-key weights and text batches. Without a summary, the filter accepts every key."""
    bloom = np.full(1, -1, np.int64)
    hot_blocks = []
    text_batches = []
    for batch in batches:
        parts = batch["summary"].flatten()
        if len(parts):
            words = unpack_blocks([parts.field("words")], bloom.dtype).reshape(
                len(parts), -1
            )
            if not hot_blocks:
                bloom = np.zeros((shards, words.shape[1]), np.int64)
            bloom[parts.field("shard").to_numpy()] = words
            hot_blocks.append(parts.field("hot"))
        text_batches.append(
            batch.select(["owner", "text"]).filter(batch["summary"].is_null())
        )
        if batch["first"].false_count:
            break
    return (
        bloom.ravel(),
        unpack_blocks(hot_blocks, _WEIGHT_DTYPE),
        chain(text_batches, batches),
    )


def _pad_missing_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fill missing columns with nulls, so that sums and blocks can share a shuffle."""
    existing = dict(zip(batch.schema.names, batch.columns))
    columns = [
        existing.get(field.name, pa.nulls(len(batch), field.type))
        for field in _SUMS_OR_BLOCKS_SCHEMA
    ]
    return pa.record_batch(columns, schema=_SUMS_OR_BLOCKS_SCHEMA)


def _emit_lookup_requests(
    batches: Batches, hashes_of: HashExtractor, wave: Wave, shards: int
) -> Batches:
    """Yield one row per text with its sum over the wave's hot keys, and blocks of requests for its other keys."""
    bloom, hot_entries, batches = _read_summary(batches, shards)
    hot_index, weights = _build_weight_index(hot_entries)

    def look_up(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, n_keys = hashes_of(rows["text"])
        indices = blocks.indices_in_wave(keys, wave)
        keys = keys.take(indices)
        bits = _bloom_filter_bits(keys)
        candidates = np.flatnonzero(
            bloom.take(blocks.hash_bucket(keys, len(bloom))) & bits == bits
        )
        keys = keys.take(candidates)
        n_candidates = np.diff(
            candidates.searchsorted(indices.searchsorted(lengths_to_offsets(n_keys)))
        )
        row_indices = np.repeat(np.arange(len(rows)), n_candidates)
        positions = hot_index.get_indexer(keys)
        misses = np.flatnonzero(positions < 0)
        requests = make_records(
            _REQUEST_DTYPE, keys[misses], rows["owner"].to_numpy()[row_indices[misses]]
        )
        return (
            n_keys,
            np.bincount(row_indices, weights.take(positions), len(rows)),
            requests,
        )

    def flush() -> Batches:
        for requests in coalesce_records(pending):
            yield from map(
                _pad_missing_columns,
                iter_block_batches(requests, requests["key"], shards),
            )
        pending.clear()

    pending = []
    for batch in filter(len, batches):
        n_keys, sums, requests = zip(
            *map(look_up, slice_batch(batch, "text", blocks.BLOCK_BYTES))
        )
        columns = {
            "owner": batch["owner"],
            "n_keys": np.concatenate(n_keys),
            "weight": np.concatenate(sums),
        }
        yield _pad_missing_columns(
            pa.record_batch(
                columns
                | {"shard": blocks.hash_bucket(batch["owner"].to_numpy(), shards)}
            )
        )
        pending.extend(filter(len, requests))
        if sum(map(len, pending)) >= blocks.SHARD_RECORDS:
            yield from flush()
    yield from flush()


def _sum_by_owner_run(owners: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights into one response per run of consecutive equal owners."""
    starts = run_starts(owners)
    return make_records(
        _RESPONSE_DTYPE, owners[starts], np.add.reduceat(weights, starts)
    )


def _serve_lookup_requests(batches: Batches, shards: int) -> Batches:
    """Sum the weights each text requests from this shard and route them to its shard. Hot-key sums pass through."""
    entries, batches = blocks.read_table(batches, _WEIGHT_DTYPE)
    index, weights = _build_weight_index(entries)
    for batch in batches:
        yield _pad_missing_columns(batch.filter(batch["owner"].is_valid()))
        requests = unpack_blocks([batch["block"]], _REQUEST_DTYPE)
        responses = _sum_by_owner_run(
            requests["owner"], weights[index.get_indexer(requests["key"])]
        )
        yield from map(
            _pad_missing_columns,
            iter_block_batches(responses, responses["owner"], shards),
        )


def _sum_responses(batches: Batches) -> Batches:
    """Aggregate each text's responses into one row, and pass through the row with its hot-key sum."""

    def merge_pending(totals: np.ndarray) -> np.ndarray:
        responses = blocks.concat_records([totals, *pending])
        pending.clear()
        responses = responses.take(np.argsort(responses["owner"]))
        return _sum_by_owner_run(responses["owner"], responses["weight"])

    totals, pending = np.empty(0, _RESPONSE_DTYPE), []
    for batch in batches:
        yield batch.select(_SUMS_SCHEMA.names).drop_null().cast(_SUMS_SCHEMA)
        pending.append(unpack_blocks([batch["block"]], _RESPONSE_DTYPE))
        if sum(map(len, pending)) > len(totals):
            totals = merge_pending(totals)
    totals = merge_pending(totals)
    yield pa.record_batch(
        [totals["owner"], pa.nulls(len(totals), pa.int64()), totals["weight"]],
        schema=_SUMS_SCHEMA,
    )


def sum_hashed_weights(
    docs: DataFrame, hashes_of: HashExtractor, table: DataFrame, hot_keys: int
) -> DataFrame:
    """Sum the weights of a ``WEIGHT_BLOCK_SCHEMA`` table over each document's keys; missing keys contribute zero.

    Both inputs are read for each wave, so they should be materialized. The ``hot_keys`` most frequent keys in a wave
    are sent to every task, which does not affect the sums. Requests identify their document by a 64-bit hash, ``owner``.

    Returns one row per document: ``DOC_KEY_COLUMNS``, its other columns except ``text``, ``n_keys`` and ``weight``.
    """
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    owner_cols = [*DOC_KEY_COLUMNS, *passthrough_cols]
    texts = docs.select(*identity(), *passthrough_cols, text_or_empty().alias("text"))
    texts = texts.withColumn("owner", xxhash64(*owner_cols, *map(isnull, owner_cols)))
    with ExitStack() as stack:
        doc_sizes = texts.select(
            *owner_cols, "owner", octet_length("text").alias("size")
        )
        owners = stack.enter_context(materialized(doc_sizes, "owners"))
        n_weights, n_bytes = (
            df.agg(F.sum("size")).first()[0] or 0 for df in (table, owners)
        )
        waves, shards = blocks.plan_waves_and_shards(
            max(n_weights, n_bytes // _BYTES_PER_REQUEST)
        )
        shuffle_schema = from_arrow_schema(_SUMS_OR_BLOCKS_SCHEMA)
        wave_sums = []
        for wave in waves:
            summary_rows = _build_summary(
                table, wave, shards, min(n_weights, _FILTER_WORDS), hot_keys
            )
            with materialized(summary_rows, "summary") as summary:
                emit_requests = partial(
                    _emit_lookup_requests, hashes_of=hashes_of, wave=wave, shards=shards
                )
                requests = _with_summary(
                    texts.select("owner", "text"), summary
                ).mapInArrow(emit_requests, shuffle_schema)
                colocated = blocks.copartition_with_table(
                    requests, _shard_weights(table, _WEIGHT_DTYPE, wave, shards), shards
                )
                responses = blocks.repartition_by_shard(
                    colocated.mapInArrow(
                        partial(_serve_lookup_requests, shards=shards), shuffle_schema
                    ),
                    shards,
                )
                sums = responses.mapInArrow(
                    _sum_responses, from_arrow_schema(_SUMS_SCHEMA)
                )
                wave_sums.append(stack.enter_context(materialized(sums, "wave-sums")))
        n_copies = count("n_keys") / len(waves)
        n_keys = F.max("n_keys").alias("n_keys")
        weight = (F.sum("weight") / n_copies).alias("weight")
        totals = union_all(wave_sums).groupBy("owner").agg(n_keys, weight)
        return materialize(
            owners.drop("size").distinct().join(totals, "owner").drop("owner"), "sums"
        )
