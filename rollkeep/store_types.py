"""Preserve the two store types that Spark lacks: nanosecond timestamps and unsigned 64-bit integers.

Spark reads them losslessly as ``bigint`` and ``decimal(20,0)``, but also writes them that way, so other readers
would no longer see a timestamp. The original type is therefore kept in column metadata and restored with Arrow
after Spark writes the files. Spark reads both forms identically, so an interruption between the steps is safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StructType

from rollkeep.files import Location, resolve_arrow_filesystem
from rollkeep.functions.clock import cast_event_time
from rollkeep.functions.values import column

_STORED_AS = "stored_as"
# Parquet logical type annotation -> (Arrow type, Spark type).
_TYPES = {
    "TIMESTAMP(NANOS,false)": (pa.timestamp("ns"), LongType()),
    "TIMESTAMP(NANOS,true)": (pa.timestamp("ns", "UTC"), LongType()),
    "INTEGER(64,false)": (pa.uint64(), DecimalType(20, 0)),
}


def store_types(schema: StructType) -> dict[str, str]:
    """Return the store types recorded in column metadata, keyed by column name."""
    return {
        field.name: field.metadata[_STORED_AS]
        for field in schema
        if _STORED_AS in field.metadata
    }


def arrow_store_types(schema: pa.Schema) -> dict[str, str]:
    return {
        field.name: annotation
        for field in schema
        for annotation, (dtype, _) in _TYPES.items()
        if field.type == dtype
    }


def with_store_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Record store types in the metadata of columns that still have the corresponding Spark type."""
    annotated_cols = {
        field.name: column(field.name).alias(
            field.name,
            metadata={**field.metadata, _STORED_AS: column_types[field.name]},
        )
        for field in (df.schema if column_types else ())
        if column_types.get(field.name) in _TYPES
        and field.dataType == _TYPES[column_types[field.name]][1]
    }
    return (
        df.select(*(annotated_cols.get(name, column(name)) for name in df.columns))
        if annotated_cols
        else df
    )


def match_types(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``time`` to its type in the target schema and copy that schema's store type metadata."""
    if (
        "time" in target_schema.names
        and "time" in df.columns
        and df.schema["time"].dataType != target_schema["time"].dataType
    ):
        df = df.withColumn("time", cast_event_time(df, target_schema["time"].dataType))
    return with_store_types(df, store_types(target_schema))


def inherit_store_types(rollups_df: DataFrame, source_schema: StructType) -> DataFrame:
    """Propagate the source samples' store types, including that of ``time``, to their rollups."""
    return match_types(
        rollups_df,
        StructType([field for field in source_schema if _STORED_AS in field.metadata]),
    )


def annotate_file_types(df: DataFrame) -> DataFrame:
    """Annotate columns with their input file types, reading footers only until all ambiguous columns are resolved."""
    ambiguous_cols = {
        name
        for name, dtype in df.dtypes
        if dtype == "decimal(20,0)" or (name, dtype) == ("time", "bigint")
    }
    files = df._jdf.inputFiles() if ambiguous_cols else ()
    column_types = {}
    for i in range(len(files)):
        # The schema evolves over time, so alternate between both ends of the file list.
        file_uri = files[len(files) - 1 - i // 2 if i % 2 else i // 2]
        column_types = (
            Location.of_uri(df.sparkSession, file_uri).parquet_annotations()
            | column_types
        )
        if ambiguous_cols <= column_types.keys():
            break
    return with_store_types(df, column_types)


def _rewrite_with_types(
    path: str, column_types: Mapping[str, str], compression: str
) -> None:
    filesystem, file_path = resolve_arrow_filesystem(path)
    parent_dir, _, file_name = file_path.rpartition("/")
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    with pq.ParquetFile(file_path, filesystem=filesystem) as source_file:
        schema = pa.schema(
            (
                field.with_type(_TYPES[column_types[field.name]][0])
                if field.name in column_types
                else field
            )
            for field in source_file.schema_arrow
        )
        try:
            with pq.ParquetWriter(
                temp_path, schema, filesystem, compression=compression
            ) as writer:
                for batch in source_file.iter_batches(2**20):
                    writer.write_batch(batch.cast(schema))
        except pa.ArrowInvalid:
            # An input file contained actual decimals outside the uint64 range, so leave this file unchanged.
            filesystem.delete_file(temp_path)
            return
    with suppress(FileNotFoundError):
        # On a local filesystem, Spark writes a sidecar checksum that the rewrite would invalidate.
        filesystem.delete_file(f"{parent_dir}/.{file_name}.crc")
    filesystem.move(temp_path, file_path)


def restore_store_types(
    spark: SparkSession,
    output_dirs: Sequence[str],
    schema: StructType,
    compression: str,
) -> None:
    """Rewrite the newly written files in these directories with the schema's store types, in parallel."""
    column_types = store_types(schema)

    def rewrite_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                _rewrite_with_types(path, column_types, compression)
            yield batch

    if column_types and output_dirs:
        spark.read.load(list(output_dirs), "binaryFile").select("path").mapInArrow(
            rewrite_files, "path string"
        ).count()
