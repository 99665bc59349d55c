"""Working storage in the folder that the cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollkeep.files import Location, ScratchDirectory


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="rollkeep-")


def _shared_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, root or _local_root())


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch directory."""
    return ScratchDirectory(_shared_root(spark), purpose).location.path


def _save_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] | None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss and persists after this call.

    ``options`` are passed to the Parquet writer.
    """
    return _save_and_read(rows, scratch_path(rows.sparkSession, purpose), options)


def broadcast_if_small(stored: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Add a broadcast join hint if the DataFrame has at most ``max_rows`` rows.

    This triggers a count and ignores row width, so the input should be narrow and already materialized.
    """
    return broadcast(stored) if stored.count() <= max_rows else stored


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary directory in shared storage, and delete it when the ``with`` block exits."""
    scratch_dir = ScratchDirectory(_shared_root(spark), purpose)
    try:
        yield scratch_dir.location
    finally:
        scratch_dir.discard()


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    with work_folder(rows.sparkSession, purpose) as scratch_dir:
        yield _save_and_read(rows, scratch_dir.path, options)
