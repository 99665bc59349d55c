"""A memory-mapped lookup table with string keys, stored as rows sorted by the key's 64-bit digest."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from rollkeep.files import Location, resolve_arrow_filesystem
from rollkeep.llm.batches import lengths_to_offsets
from rollkeep.scratch import materialized, scratch_path

SEGMENT_BYTES = 64 * 2**20
# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_SEED = 42


@dataclass(frozen=True)
class DigestIndex:
    """A handle to the index files, which Spark copies once to each executor. Tasks there share the mapped pages.

    Digests keep only the bits in ``mask``. Fewer bits cause more collisions, which affect speed but not correctness.
    """

    segments: tuple[str | None, ...]
    schema: pa.Schema
    mask: int

    @classmethod
    def build(
        cls, df: DataFrame, segment_bytes: int = SEGMENT_BYTES, mask: int = -1
    ) -> DigestIndex:
        """Index rows by their string column ``key``.

        Rows are hash-partitioned into segments of about ``segment_bytes``. A task sorts each segment and writes it
        to an Arrow file in shared storage, so the build never collects the whole table. Empty segments have no file.
        """
        spark = df.sparkSession
        index_dir = (
            Location(spark, scratch_path(spark, "digest-index")).qualified().path
        )
        with materialized(
            df.withColumn("digest", xxhash64("key").bitwiseAND(mask)), "digests"
        ) as hashed:
            schema = to_arrow_schema(hashed.schema)

            def write_segment(segment: pa.Table) -> pa.Table:
                # Each task attempt writes to a unique file name, and only a successful attempt's file is used.
                (filesystem, path), name = (
                    resolve_arrow_filesystem(index_dir),
                    f"digests-{uuid.uuid4().hex}.arrow",
                )
                filesystem.create_dir(path)
                with filesystem.open_output_stream(
                    f"{path}/{name}"
                ) as file, pa.ipc.new_file(file, schema) as writer:
                    writer.write_table(
                        segment.drop_columns("_segment")
                        .cast(schema)
                        .sort_by("digest")
                        .combine_chunks()
                    )
                return pa.table({"number": segment["_segment"][:1], "name": [name]})

            estimated_bytes = (
                hashed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 1
            )
            n_segments = math.ceil(estimated_bytes / segment_bytes)
            by_segment = hashed.withColumn(
                "_segment", pmod("digest", lit(n_segments))
            ).groupBy("_segment")
            file_names = dict(
                by_segment.applyInArrow(
                    write_segment, "number long, name string"
                ).collect()
            )
        for name in file_names.values():
            spark.sparkContext.addFile(f"{index_dir}/{name}")
        return cls(tuple(map(file_names.get, range(n_segments))), schema, mask)

    def probe(self, keys: pa.Array) -> pa.Table:
        """Return the rows matching ``keys``, each with its key's ``position`` in the input. Call from within a task."""
        key_bytes = keys.cast(pa.binary()).to_pylist()
        unsigned_digests = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in key_bytes], np.uint64
        )
        digests = unsigned_digests.view(np.int64) & self.mask
        segment_ids = digests % len(self.segments)
        matches = [self.schema.append(pa.field("position", pa.int64())).empty_table()]
        for segment_id, name in enumerate(self.segments):
            key_indices = np.flatnonzero(segment_ids == segment_id)
            if name is None or not len(key_indices):
                continue
            with pa.memory_map(SparkFiles.get(name)) as mapped_file:
                segment = pa.ipc.open_file(mapped_file).read_all()
                stored_digests = segment["digest"].to_numpy()
                starts = np.searchsorted(stored_digests, digests[key_indices], "left")
                counts = (
                    np.searchsorted(stored_digests, digests[key_indices], "right")
                    - starts
                )
                rows = segment.take(
                    np.repeat(starts - lengths_to_offsets(counts)[:-1], counts)
                    + np.arange(counts.sum())
                )
            positions = np.repeat(key_indices, counts)
            is_match = pc.equal(rows["key"].cast(keys.type), keys.take(positions))
            matches.append(
                rows.append_column("position", pa.array(positions)).filter(is_match)
            )
        return pa.concat_tables(matches).drop_columns("digest")
