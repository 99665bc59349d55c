"""Count the keys of a corpus, and sum their weights per document, without holding a model on one machine.

A language model here is a table of weights by key, such as a word or an n-gram, and the score of a
text is the sum over its keys. The table is sharded by key and joined. Frequent keys would skew their
shards, so a bounded number of the most frequent are broadcast and summed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollkeep.llm.batches import list_lengths, use_small_batches
from rollkeep.llm.text import DOC_KEY_COLUMNS, identity, text_or_empty

# Returns a list of keys for each text. A null represents a key that is known to have no weight.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

MAX_HOT_KEYS = 500_000
_MAX_HOT_KEY_BYTES = 32


def _value_counts(keys: pa.Array) -> list[pa.Array]:
    """Return the distinct keys and their counts. Sorting integers is three times as fast as hashing them."""
    if pa.types.is_integer(keys.type):
        return list(map(pa.array, np.unique(keys.to_numpy(), return_counts=True)))
    return pc.value_counts(keys).flatten()


def _lookup_positions(keys: pa.Array, index: pd.Index) -> np.ndarray:
    """Return each key's position in the index, or -1 if missing. Only distinct strings become Python objects."""
    if pa.types.is_integer(keys.type):
        return index.get_indexer(keys.to_numpy())
    encoded = keys.dictionary_encode()
    return index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` in the documents with its ``frequency``, pre-aggregating per batch and per task."""
    use_small_batches(docs.sparkSession)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _value_counts(extract_keys(batch[0]).flatten()), ["key", "frequency"]
            )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_per_batch, f"key {key_type}, frequency long"
    )
    return partial_counts.groupBy("key").agg(F.sum("frequency").alias("frequency"))


def _is_hot(table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` short keys, the most frequent first."""
    # A hash breaks ties, since half of all keys may share the lowest frequency.
    bucket = 16 * floor(4 * log2("frequency")) + pmod(F.hash("key"), lit(16))
    is_short = octet_length(col("key").cast("string")) <= _MAX_HOT_KEY_BYTES
    for bucket_id, size in sorted(
        table.where(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return is_short & (bucket > bucket_id)
    return is_short


def _look_up_hot(
    docs: pa.Table, key_lists: pa.ListArray, hot_weights: pd.DataFrame
) -> pa.Table:
    """Return one row per document with its hot-key sums, and one lookup request per occurrence of any other key."""
    lengths = list_lengths(key_lists)
    keys = key_lists.flatten()
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    if keys.null_count:
        doc_indices = doc_indices[keys.is_valid().to_numpy(zero_copy_only=False)]
        keys = keys.drop_null()
    positions = _lookup_positions(keys, hot_weights.index)
    sums = docs.append_column("n_keys", pa.array(lengths, pa.int64()))
    for name in hot_weights.columns:
        weights = np.append(hot_weights[name].to_numpy(), 0.0)[positions]
        sums = sums.append_column(
            name,
            pa.array(np.bincount(doc_indices, weights, len(lengths)), pa.float64()),
        )
    misses = np.flatnonzero(positions < 0)
    requests = docs.take(doc_indices[misses]).append_column("key", keys.take(misses))
    return pa.concat_tables([sums, requests], promote_options="default")


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Sum a table's weights over the keys of each document; keys missing from the table contribute zero.

    ``table`` has one row per ``key``, a positive ``frequency``, and weight columns of type double. It is read
    several times, so it should be materialized. ``hot_keys`` caps the broadcast size and does not affect the sums.

    Returns one row per document: ``DOC_KEY_COLUMNS``, its other columns except ``text``, ``n_keys`` and the sums.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    weight_cols = [name for name in table.columns if name not in ("key", "frequency")]
    is_hot = _is_hot(table, hot_keys)
    hot_broadcast = spark.sparkContext.broadcast(
        table.where(is_hot).select("key", *weight_cols).toArrow().combine_chunks()
    )
    cold_weights = table.where(~is_hot).select(
        col("key").alias("cold_key"), struct(*weight_cols).alias("cold")
    )

    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    texts = docs.select(*identity(), *passthrough_cols, text_or_empty().alias("text"))
    lookup_fields = table.select(
        lit(0).cast("long").alias("n_keys"), *weight_cols, "key"
    )
    schema = StructType(
        [*texts.drop("text").schema, *lookup_fields.schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_weights = hot_broadcast.value.to_pandas().set_index("key")
        for batch in batches:
            result = _look_up_hot(
                pa.table(batch.drop_columns("text")),
                extract_keys(batch["text"]),
                hot_weights,
            )
            yield from result.cast(arrow_schema).to_batches()

    # Partial-sum rows have no key. A synthetic join key spreads them across shards, and its matches are ignored.
    join_key = coalesce(
        "key", xxhash64("doc_id").cast("string").cast(schema["key"].dataType)
    )
    joined = texts.mapInArrow(look_up, schema).join(
        cold_weights, join_key == col("cold_key"), "left"
    )
    n_copies = count("n_keys")
    return joined.groupBy(*DOC_KEY_COLUMNS, *passthrough_cols).agg(
        F.max("n_keys").alias("n_keys"),
        *(
            (F.sum(coalesce(name, col("cold")[name])) / n_copies).alias(name)
            for name in weight_cols
        ),
    )
