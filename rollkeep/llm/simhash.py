"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rollkeep.llm.batches import list_lengths, lengths_to_offsets, use_small_batches
from rollkeep.llm.text import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    identity,
    join_report,
    let,
    text_or_empty,
    window_starts,
    exclude_documents,
    split_words,
)
from rollkeep.llm.vantage import SHARD_SIZE, group_similar_fingerprints
from rollkeep.scratch import broadcast_if_small, materialize, materialized


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    lengths = list_lengths(hash_lists)
    hashes = hash_lists.flatten().to_numpy()
    non_empty = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[non_empty]
    fingerprints = np.zeros(len(lengths), np.int64)
    for bit in range(64):
        majority = 2 * np.add.reduceat(hashes >> bit & 1, starts) > lengths[non_empty]
        fingerprints[non_empty] |= majority.astype(np.int64) << bit
    return pa.array(fingerprints)


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint is the bitwise majority of the XXH64 hashes of all shingles of ``shingle_words`` words, with A-Z
    lowercased. Ties resolve to 0. A shorter text is a single shingle. Null texts and texts without words have
    fingerprint 0 and so form one group. ``shard_size`` is the number of fingerprints that one search handles.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = SHARD_SIZE

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(array_join(F.slice(words, start, self.shingle_words), " "))

        return when(
            size(words) > 0,
            transform(window_starts(words, self.shingle_words), hash_shingle),
        )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return ``DOC_KEY_COLUMNS`` and a ``fingerprint`` of type long for each row of ``docs``."""
        use_small_batches(docs.sparkSession)

        def fingerprint_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("hashes").append_column(
                    "fingerprint", _majority_bits(batch["hashes"])
                )

        hashes = let(split_words(ascii_lower(text_or_empty())), self._shingle_hashes)
        hashed = docs.select(*identity(), hashes.alias("hashes"))
        return hashed.mapInArrow(
            fingerprint_batches, hashed.drop("hashes").schema.add("fingerprint", "long")
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the output of ``fingerprints`` with ``component_id`` (the group's smallest id) and ``is_first``.

        ``is_first`` flags the document with that id, including its duplicate rows. Null ids sort last.
        """
        fingerprinted = materialize(self.fingerprints(docs), "fingerprints")
        roots = group_similar_fingerprints(
            fingerprinted, self.max_distance, self.shard_size
        ).withColumnRenamed("node", "fingerprint")
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
        first_by_fingerprint = fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        with_roots = first_by_fingerprint.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        # Both joins read materialized tables, so Spark can split a skewed group that holds much of the corpus.
        with materialized(
            with_roots.groupBy("root").agg(F.min("first").alias("first")), "root-firsts"
        ) as first_by_root:
            representatives = materialize(
                with_roots.drop("first").join(first_by_root, "root").drop("root"),
                "group-firsts",
            )
        return fingerprinted.join(representatives, "fingerprint").select(
            *DOC_KEY_COLUMNS,
            "fingerprint",
            col("first.doc_id").alias("component_id"),
            (sort_key == col("first")).alias("is_first"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each group, unchanged, keeping one copy if it is duplicated."""
        doc_counts = self.groups(docs).groupBy(*DOC_KEY_COLUMNS, "is_first").count()
        duplicates = materialize(
            doc_counts.where("NOT is_first OR count > 1"), "duplicates"
        )
        representative_copies = join_report(
            docs,
            broadcast_if_small(duplicates.where("is_first").select(*DOC_KEY_COLUMNS)),
            "left_semi",
        )
        return exclude_documents(docs, duplicates).union(
            representative_copies.dropDuplicates(["doc_id", "text"])
        )
