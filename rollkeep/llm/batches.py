"""Helpers for running NumPy and Arrow code on small batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured. Intermediate arrays can be 50 times the batch size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to one Arrow array at a time. Each task gets its own copy of ``func``."""
    use_small_batches(spark)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)

    return arrow_udf(map_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def spans(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group items into consecutive slices by size. Excluding its last item, each is smaller than ``target_size``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about ``target_bytes`` of data in ``column``."""
    return (
        batch[span]
        for span in spans(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
        )
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets (see ``lengths_to_offsets``). Nulls are not allowed."""
    strings = strings.cast(pa.binary())
    buffer = pc.binary_join(to_list_array(strings, np.array([len(strings)])), b"")[
        0
    ].as_buffer()
    return np.frombuffer(buffer, np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def split_words_with_eos(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and append one empty string as an end-of-sequence marker."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
