"""An interpolated modified Kneser-Ney word n-gram language model (Chen and Goodman, 1998), stored as a table.

Tokenization preserves case and punctuation. Each n-gram's ``weight`` is its contribution to a text's log10
probability: the gain over backing off to its suffix, plus its own backoff weight as the context of the next
word. Scoring a text then reduces to summing its n-gram weights, which are looked up with a sharded join.

Counts are computed from the highest order down and weights from the lowest order up. N-grams are shuffled as packed
``blocks`` and assigned to waves by their second-to-last word, which they share with their suffix and with all n-grams
of the same context. Only distinct n-grams are grouped by context or suffix, so no group exceeds the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, log10, octet_length, posexplode, when

from rollkeep.llm import blocks
from rollkeep.llm.batches import (
    string_buffers,
    lengths_to_offsets,
    slice_batch,
    spans,
    use_small_batches,
)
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
from rollkeep.llm.count_tables import MAX_HOT_KEYS
from rollkeep.llm.hashed_weights import (
    WEIGHT_BLOCK_SCHEMA,
    sum_hashed_weights,
    encode_weight_blocks,
)
from rollkeep.llm.text import DOC_KEY_COLUMNS, text_or_empty
from rollkeep.scratch import materialize, materialized
from rollkeep.session import union_all

# Extracts a wave's n-grams of one order from a batch, as ``_ngram_count_dtype`` records. The wave is None for unigrams.
NgramExtractor = Callable[[pa.RecordBatch, Wave | None], np.ndarray]

# These bytes never occur in UTF-8, so the start and end markers cannot collide with a word.
_START, _END = b"\xfe", b"\xff"
# Placeholder token hash for positions before the start of a text.
_PAD_TOKEN = 0
# An n-gram's key is its context's key rotated left by this many bits, XORed with the hash of its last word.
_ROTATION = 7
_SALT = 0x2545F4914F6CDD1D
# Rough estimate, used only to choose the shard count. Single-letter words make shards three times as large.
_BYTES_PER_WORD = 6
_PROBABILITY_DTYPE = np.dtype([("key", "i8"), ("probability", "f8")])
# An n-gram's probability is its ``share``, plus its context's ``backoff`` times the probability of its suffix.
_DISCOUNTED_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("suffix", "i8"),
        ("share", "f8"),
        ("backoff", "f8"),
        ("weight", "f8"),
        ("n", "i8"),
    ]
)
# By default, Parquet would write 100 blocks to a page before checking the page size.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
# Limit rows per page so that a filter on ``low`` and ``high`` can skip pages belonging to other waves.
_RANGED_WRITE_OPTIONS = {**_BLOCK_WRITE_OPTIONS, "parquet.page.row.count.limit": "3"}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is stored, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+, using half the count where data is too sparse to estimate."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    estimates = {
        k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        for k in (1, 2, 3)
        if n[1] and n[k]
    }
    return [estimates[k] if 0 < estimates.get(k, 0) < k else k / 2 for k in (1, 2, 3)]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    unsigned = values.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        unsigned ^= unsigned >> shift
        unsigned *= factor
    unsigned ^= unsigned >> 31
    return values


def _hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice in 8-byte chunks. Requires 7 bytes of padding after the last slice."""
    windows = np.ndarray(len(data) - 7, "V8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        values = windows[offsets].view("<i8")
        values <<= np.arange(64, -1, -8).take(remaining, mode="clip")
        values += remaining * _SALT
        return _mix64(values)

    hashes = hash_chunks(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_indices] - 1) // 8
    tail_starts = lengths_to_offsets(n_tail_chunks)[:-1]
    slice_indices = np.repeat(long_indices, n_tail_chunks)
    chunk_offsets = 8 * (
        np.arange(1, len(slice_indices) + 1) - np.repeat(tail_starts, n_tail_chunks)
    )
    tail_hashes = np.add.reduceat(
        hash_chunks(
            starts[slice_indices] + chunk_offsets, sizes[slice_indices] - chunk_offsets
        ),
        tail_starts,
    )
    hashes[long_indices] = _mix64(hashes[long_indices] + tail_hashes)
    return hashes


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes, including start and end markers, and the per-text offsets into it."""
    data, offsets = string_buffers(
        pc.binary_join_element_wise(
            _START, texts.cast(pa.binary()), _END + b" " * 7, b" "
        )
    )
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return _hash_slices(data, starts, ends - starts), np.searchsorted(starts, offsets)


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    unsigned = keys.view(np.uint64)
    extended = unsigned << _ROTATION
    extended |= unsigned >> (64 - _ROTATION)
    extended ^= words.view(np.uint64)
    return extended.view(np.int64)


def _ngram_key(words: np.ndarray) -> np.ndarray:
    return reduce(_extend_keys, words.T)


def _extract_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (markers included) and the number of keys per text."""
    tokens, offsets = _hash_tokens(texts)
    keys = [tokens]
    while len(keys) < order:
        # N-grams that cross a text boundary are harmless because they never occur in a model.
        keys.append(_extend_keys(np.roll(keys[-1], 1), tokens))
    return np.stack(keys, axis=1).ravel(), np.diff(offsets) * order


def _ngram_count_dtype(length: int) -> np.dtype:
    """Return the record dtype for an n-gram's word hashes, count and log10 backoff weight (if it is a context)."""
    return np.dtype([("words", "i8", (length,)), ("n", "i8"), ("weight", "f8")])


def _is_complete_ngram(grams: np.ndarray) -> np.ndarray:
    """Return a mask of the unpadded n-grams. Padded n-grams only propagate their counts to lower orders."""
    return grams["words"][:, 0] != _PAD_TOKEN


def _ngram_indices_in_wave(words: np.ndarray, wave: Wave | None) -> np.ndarray:
    return blocks.indices_in_wave(words[:, -2], wave) if wave else np.arange(len(words))


def _highest_order_ngrams(
    batch: pa.RecordBatch, wave: Wave | None, order: int
) -> np.ndarray:
    """Extract the highest-order n-gram ending at each word and end marker, filtered to ``wave`` if given."""
    tokens, offsets = _hash_tokens(batch["text"])
    padded = np.insert(tokens, np.repeat(offsets[:-1], order - 1), _PAD_TOKEN)
    starts = np.arange(len(tokens)) + (order - 1) * np.repeat(
        np.arange(len(batch)), np.diff(offsets)
    )
    starts = np.delete(starts, offsets[:-1])
    if wave:
        starts = starts[blocks.indices_in_wave(padded[starts + order - 2], wave)]
    return make_records(
        _ngram_count_dtype(order),
        np.stack([padded[starts + i] for i in range(order)], axis=1),
        1,
        0.0,
    )


def _context_stats(
    grams: np.ndarray, cuts: Sequence[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's start index, total count and backoff weight. ``grams`` must be sorted by context."""
    starts = run_starts(_ngram_key(grams["words"][:, :-1]))
    totals = np.add.reduceat(grams["n"], starts)
    return (
        starts,
        totals,
        np.add.reduceat(np.take(cuts, grams["n"] - 1, mode="clip"), starts) / totals,
    )


def _lower_order_ngrams(
    batch: pa.RecordBatch, wave: Wave | None, length: int, cuts: Sequence[float]
) -> np.ndarray:
    """Derive (n-1)-gram records from n-gram counts: continuation counts for suffixes, backoff weights for contexts."""
    grams = unpack_blocks([batch["block"]], _ngram_count_dtype(length))
    dtype = _ngram_count_dtype(length - 1)
    suffix_grams, context_grams = (
        grams.take(_ngram_indices_in_wave(words, wave))
        for words in (grams["words"][:, 1:], grams["words"][:, :-1])
    )
    complete_grams = context_grams.compress(_is_complete_ngram(context_grams))
    starts, _, backoffs = _context_stats(complete_grams, cuts)
    # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    suffixes = make_records(
        dtype,
        suffix_grams["words"][:, 1:],
        np.where(_is_complete_ngram(suffix_grams), 1, suffix_grams["n"]),
        0.0,
    )
    contexts = make_records(
        dtype, complete_grams.take(starts)["words"][:, :-1], 0, np.log10(backoffs)
    )
    return blocks.concat_records([suffixes, contexts])


def _sum_ngram_counts(grams: np.ndarray) -> np.ndarray:
    """Group records by n-gram key and sum their counts and weights."""
    keys = _ngram_key(grams["words"])
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    distinct = grams.take(sort_indices[run_starts(keys)])
    duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1])
    duplicates = grams.take(sort_indices[duplicate_indices + 1])
    group_indices = duplicate_indices - np.arange(len(duplicate_indices))
    for name in ("n", "weight"):
        np.add.at(distinct[name], group_indices, duplicates[name])
    return distinct


def _partial_counts(
    source: DataFrame, extract_ngrams: NgramExtractor, wave: Wave | None, shards: int
) -> DataFrame:
    """Compute map-side n-gram counts over slices of the first column (texts or blocks) and shuffle them by key."""

    def pre_aggregate(batches: Batches) -> Batches:
        slices = (
            rows
            for batch in batches
            for rows in slice_batch(batch, batch.schema.names[0], blocks.BLOCK_BYTES)
        )
        for grams in map(
            _sum_ngram_counts,
            coalesce_records(extract_ngrams(rows, wave) for rows in slices),
        ):
            yield from iter_block_batches(grams, _ngram_key(grams["words"]), shards)

    return blocks.repartition_by_shard(
        source.select(source.columns[0]).mapInArrow(pre_aggregate, BLOCK_SCHEMA), shards
    )


def _count_ngrams(
    source: DataFrame,
    extract_ngrams: NgramExtractor,
    length: int,
    wave: Wave,
    shards: int,
) -> DataFrame:
    """Count a wave's n-grams. Each ``block`` holds complete context groups, with its count histogram in ``by_count``.

    ``low`` and ``high`` bound the wave keys of a block's contexts when they are treated as lower-order n-grams.
    """

    def merge_counts(batches: Batches) -> Batches:
        grams = _sum_ngram_counts(
            unpack_blocks(
                (batch["block"] for batch in batches), _ngram_count_dtype(length)
            )
        )
        yield from iter_block_batches(grams, _ngram_key(grams["words"][:, :-1]), shards)

    def pack_by_context(batches: Batches) -> Batches:
        grams = unpack_blocks(
            (batch["block"] for batch in batches), _ngram_count_dtype(length)
        )
        context_keys = _ngram_key(grams["words"][:, :-1])
        sort_indices = np.argsort(context_keys)
        starts = run_starts(context_keys[sort_indices])
        wave_keys = grams["words"][sort_indices[starts], max(length - 3, 0)]
        wave_order = np.argsort(wave_keys)
        wave_keys = wave_keys[wave_order]
        sizes = np.diff(starts, append=len(grams))[wave_order]
        offsets = lengths_to_offsets(sizes)
        sort_indices = sort_indices[
            np.arange(len(grams)) + np.repeat(starts[wave_order] - offsets[:-1], sizes)
        ]
        for span in spans(sizes, blocks.BLOCK_BYTES // grams.itemsize):
            block = grams.take(sort_indices[offsets[span.start] : offsets[span.stop]])
            count_of_counts = np.bincount(
                np.minimum(block["n"][_is_complete_ngram(block)], 5)
            )
            key_range = {"low": wave_keys[span][:1], "high": wave_keys[span][-1:]}
            yield pa.record_batch(
                {"block": [block.tobytes()], "by_count": [count_of_counts], **key_range}
            )

    counts_df = blocks.repartition_by_shard(
        _partial_counts(source, extract_ngrams, wave, shards).mapInArrow(
            merge_counts, BLOCK_SCHEMA
        ),
        shards,
    )
    return counts_df.mapInArrow(
        pack_by_context, "block binary, by_count array<long>, low long, high long"
    )


def _count_unigrams(
    source: DataFrame, extract_ngrams: NgramExtractor, shards: int
) -> DataFrame:
    """Count unigrams. They all share one context, so they are stored as plain ``key``, ``n``, ``weight`` rows."""

    def merge_counts(batches: Batches) -> Batches:
        grams = _sum_ngram_counts(
            unpack_blocks((batch["block"] for batch in batches), _ngram_count_dtype(1))
        )
        table = pa.table(
            {
                "key": _ngram_key(grams["words"]),
                "n": grams["n"],
                "weight": grams["weight"],
            }
        )
        yield from table.to_batches(blocks.BLOCK_BYTES // grams.itemsize)

    return _partial_counts(source, extract_ngrams, None, shards).mapInArrow(
        merge_counts, "key long, n long, weight double"
    )


def _compute_unigram_weights(words: DataFrame) -> tuple[DataFrame, float]:
    """Compute unigram probabilities and weights from their counts, along with the out-of-vocabulary probability."""
    histogram = (
        words.where("n > 0")
        .groupBy(least("n", lit(5)))
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    count_of_counts = {n: size for n, size, _ in sorted(histogram)}
    total = sum(row[2] for row in histogram) or 1
    discounts = [0.0, *estimate_discounts(count_of_counts)]
    backoff = (
        sum(discounts[min(n, 3)] * size for n, size in count_of_counts.items()) / total
        or 1.0
    )
    oov_probability = backoff / (sum(count_of_counts.values()) + 1)
    probability = (
        col("n") - lit(discounts)[least("n", lit(3)).cast("int")]
    ) / total + oov_probability
    # Only the start marker has a zero count. Treat it as a hot key, since every text looks it up.
    frequency = when(col("n") > 0, col("n")).otherwise(total).cast("double")
    weight = col("weight") + log10(probability / oov_probability)
    return (
        words.withColumns(
            {"probability": probability, "weight": weight, "frequency": frequency}
        ),
        oov_probability,
    )


def _encode_unigram_weights(batches: Batches) -> Batches:
    for batch in batches:
        yield from encode_weight_blocks(
            *(column.to_numpy() for column in batch.columns)
        )


def _compute_ngram_weights(
    counts_df: DataFrame,
    lower_order_df: DataFrame,
    length: int,
    cuts: Sequence[float],
    shards: int,
) -> tuple[DataFrame, DataFrame]:
    """Compute weight and probability blocks from n-gram counts and the next lower order's probability blocks."""

    def apply_discounts(batch: pa.RecordBatch) -> np.ndarray:
        grams = unpack_blocks([batch["block"]], _ngram_count_dtype(length))
        grams = grams.compress(_is_complete_ngram(grams))
        starts, totals, backoffs = _context_stats(grams, cuts)
        words = grams["words"]
        n = grams["n"]
        sizes = np.diff(starts, append=len(grams))
        discounted_probs = (n - np.take(cuts, n - 1, mode="clip")) / np.repeat(
            totals, sizes
        )
        fields = (
            _ngram_key(words),
            _ngram_key(words[:, 1:]),
            discounted_probs,
            np.repeat(backoffs, sizes),
            grams["weight"],
            n,
        )
        return make_records(_DISCOUNTED_DTYPE, *fields)

    def discount_and_shard(batches: Batches) -> Batches:
        for grams in coalesce_records(map(apply_discounts, batches)):
            yield from iter_block_batches(grams, grams["suffix"], shards)

    def compute_backoff_probs(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
        lower_order, batches = blocks.read_table(batches, _PROBABILITY_DTYPE)
        grams = unpack_blocks((batch["block"] for batch in batches), _DISCOUNTED_DTYPE)
        return (
            grams,
            grams["backoff"]
            * lower_order["probability"][
                pd.Index(lower_order["key"]).get_indexer(grams["suffix"])
            ],
        )

    def compute_weights(batches: Batches) -> Batches:
        grams, backoff_probs = compute_backoff_probs(batches)
        weight = grams["weight"] + np.log10(
            (grams["share"] + backoff_probs) / backoff_probs
        )
        # Divide counts by length: given equal counts, a shorter n-gram is more likely to recur.
        yield from encode_weight_blocks(
            grams["key"].copy(), weight, grams["n"] / length
        )

    def compute_probabilities(batches: Batches) -> Batches:
        grams, backoff_probs = compute_backoff_probs(batches)
        yield from iter_block_batches(
            make_records(
                _PROBABILITY_DTYPE, grams["key"], grams["share"] + backoff_probs
            ),
            grams["key"],
            shards,
        )

    copartitioned_df = blocks.copartition_with_table(
        counts_df.mapInArrow(discount_and_shard, BLOCK_SCHEMA), lower_order_df, shards
    )
    return copartitioned_df.mapInArrow(
        compute_weights, WEIGHT_BLOCK_SCHEMA
    ), copartitioned_df.mapInArrow(compute_probabilities, BLOCK_SCHEMA)


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram ``weights`` in ``WEIGHT_BLOCK_SCHEMA``, with ``unknown`` as the out-of-vocabulary log10 probability."""

    weights: DataFrame
    order: int
    unknown: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        materialize_fn: Callable[..., DataFrame] = materialize,
    ) -> KneserNeyModel:
        """Train on all rows of ``docs``. A model trained on empty input gives a perplexity of 1.

        ``materialize_fn`` persists the weights and takes the same arguments as ``materialize``.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        use_small_batches(docs.sparkSession)
        with prompt_shuffle_cleanup(docs.sparkSession), ExitStack() as stack:
            input_stack = stack.enter_context(ExitStack())
            source = input_stack.enter_context(
                materialized(
                    docs.select(text_or_empty().alias("text")), "training-texts"
                )
            )
            n_tokens = source.agg(
                F.sum(octet_length("text") / _BYTES_PER_WORD + 1)
            ).first()[0]
            waves, shards = blocks.plan_waves_and_shards(int(n_tokens or 0))
            wave_stacks = {wave: stack.enter_context(ExitStack()) for wave in waves}

            extract_ngrams, counts, discounts = (
                partial(_highest_order_ngrams, order=order),
                {},
                {},
            )
            n_partitions = math.ceil(shards / len(waves))
            for length in range(order, 1, -1):
                for wave in waves:
                    if length < order:
                        overlapping_dfs = [
                            blocks.filter_overlapping_wave(
                                counts[length + 1, other], wave
                            )
                            for other in waves
                            if other != wave
                        ]
                        source = union_all(
                            [
                                counts[length + 1, wave],
                                *(df.coalesce(n_partitions) for df in overlapping_dfs),
                            ]
                        )
                    counts_ctx = materialized(
                        _count_ngrams(source, extract_ngrams, length, wave, shards),
                        "n-grams",
                        _RANGED_WRITE_OPTIONS,
                    )
                    counts[length, wave] = wave_stacks[wave].enter_context(counts_ctx)
                input_stack.close()
                source = union_all(counts[length, wave] for wave in waves)
                count_of_counts_df = (
                    source.select(posexplode("by_count")).groupBy("pos").sum("col")
                )
                discounts[length] = estimate_discounts(
                    dict(count_of_counts_df.collect())
                )
                extract_ngrams = partial(
                    _lower_order_ngrams, length=length, cuts=discounts[length]
                )

            counts_ctx = materialized(
                _count_unigrams(source, extract_ngrams, shards), "words"
            )
            unigrams_df, oov_probability = _compute_unigram_weights(
                stack.enter_context(counts_ctx)
            )
            weight_dfs = []
            for wave in waves if order > 1 else []:
                lower_order_df, wave_weight_dfs = (
                    blocks.pack_dataframe(unigrams_df, _PROBABILITY_DTYPE, shards),
                    [],
                )
                for length in range(2, order + 1):
                    weights_df, lower_order_df = _compute_ngram_weights(
                        counts[length, wave],
                        lower_order_df,
                        length,
                        discounts[length],
                        shards,
                    )
                    wave_weight_dfs.append(weights_df)
                weight_dfs.append(
                    materialize_fn(
                        union_all(wave_weight_dfs),
                        "n-gram-weights",
                        _RANGED_WRITE_OPTIONS,
                    )
                )
                wave_stacks[wave].close()
            unigram_weights_df = unigrams_df.select(
                "key", "weight", "frequency"
            ).mapInArrow(_encode_unigram_weights, WEIGHT_BLOCK_SCHEMA)
            weight_dfs.append(
                materialize_fn(
                    unigram_weights_df, "n-gram-weights", _RANGED_WRITE_OPTIONS
                )
            )
            return cls(union_all(weight_dfs), order, math.log10(oov_probability))

    def score(self, docs: DataFrame, hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
        """Compute each text's per-token perplexity. Tokens are words plus the end marker, so there is at least one.

        Returns one row per distinct document and ``lang``: ``DOC_KEY_COLUMNS``, ``lang``, ``n_tokens``, ``perplexity``.
        """
        use_small_batches(docs.sparkSession)
        with prompt_shuffle_cleanup(docs.sparkSession):
            texts_df = docs.select("doc_id", "lang", "text")
            sums_df = sum_hashed_weights(
                texts_df,
                partial(_extract_ngram_keys, order=self.order),
                self.weights,
                hot_keys,
            )
        n_tokens = (col("n_keys") / self.order - 1).cast("long")
        perplexity = F.pow(lit(10), -col("weight") / n_tokens - self.unknown)
        return sums_df.select(
            *DOC_KEY_COLUMNS,
            "lang",
            n_tokens.alias("n_tokens"),
            perplexity.alias("perplexity"),
        )
