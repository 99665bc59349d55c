"""Text and array column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from rollkeep.scratch import broadcast_if_small, materialize

# Composite key that identifies a document in a report, even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def identity() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY_COLUMNS``."""
    return [col("doc_id"), F.hash("text").alias("text_hash")]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_report(docs: DataFrame, report: DataFrame, how: str) -> DataFrame:
    """Join documents to a report on ``DOC_KEY_COLUMNS``. Wrapping the join key in a struct makes it null-safe."""
    join_key = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumn(join_key, struct(*identity()))
    return keyed_docs.join(
        report.withColumn(join_key, struct(*DOC_KEY_COLUMNS)).drop(*DOC_KEY_COLUMNS),
        join_key,
        how,
    ).drop(join_key)


def exclude_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Anti-join documents against a report. Its keys are counted and broadcast if few, to avoid shuffling the text."""
    excluded_keys = materialize(report.select(*DOC_KEY_COLUMNS).distinct(), "rejected")
    return join_report(docs, broadcast_if_small(excluded_keys), "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Otherwise Spark may inline it into a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and several times faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def window_starts(items: Column, size: Column | int) -> Column:
    """Return the 1-based start of each sliding window of ``size`` items. A shorter array has one partial window."""
    return sequence(lit(1), greatest(F.size(items) - size + 1, lit(1)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in O(n log n) steps by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")

        def combine_at_stride(x: Column, i: Column) -> Column:
            return when(i < stride, x).otherwise(combine(acc[i - stride], x))

        return transform(acc, combine_at_stride)

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(F.size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)
