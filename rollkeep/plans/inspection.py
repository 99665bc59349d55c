"""Reports on a bucket's stored tables: sizes, columns, rollups and backup size by storage layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from rollkeep.files import Location
from rollkeep.functions.clock import event_time
from rollkeep.functions.values import columns, quote_identifier
from rollkeep.operators.schema import (
    BY_HOST,
    aggregated_fields,
    column_role,
    is_measurement,
)
from rollkeep.operators.thinning import thin_and_sort
from rollkeep.plans.policy import Policy
from rollkeep.scratch import work_folder
from rollkeep.session import (
    run_concurrently,
    create_file_per_task_session,
    map_concurrently,
    summary_frame,
    union_all,
)
from rollkeep.sinks.outputs import Outputs
from rollkeep.sinks.snapshot import sort_globally
from rollkeep.sources.bucket import (
    DEFAULT_EXCLUDE_PATTERN,
    Bucket,
    should_process,
    user_tables,
)

CODECS = ("uncompressed", "snappy", "gzip", "zstd")


def build_inventory(
    bucket: Bucket, exclude: str | None = DEFAULT_EXCLUDE_PATTERN
) -> DataFrame:
    """List each user table in the catalog with its size in bytes, row count, time range and whether it is processed.

    Size, row count and time range are null for a table that is in the catalog but not in storage.
    """
    catalog_df = user_tables(bucket.catalog())
    stored_names = sorted(
        set(bucket.stored_tables()) & {name for (name,) in catalog_df.collect()}
    )

    def compute_table_stats(name: str) -> DataFrame:
        df = bucket.read(name)
        time_col = (
            event_time(df)
            if is_measurement(df.schema, keys=())
            else lit(None).cast("timestamp_ntz")
        )
        return df.agg(
            lit(name).alias("table_name"),
            lit(bucket.location(name).size()).alias("stored_bytes"),
            count("*").alias("stored_rows"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    ddl = "table_name string, stored_bytes long, stored_rows long, first_time timestamp_ntz, last_time timestamp_ntz"
    stats_df = union_all(
        [
            summary_frame(bucket.spark, [], ddl),
            *map_concurrently(bucket.spark, compute_table_stats, stored_names),
        ]
    )
    tables_df = catalog_df.withColumn(
        "processed", should_process(col("table_name"), exclude)
    )
    return tables_df.join(stats_df, "table_name", "left")


def describe_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame], keys: Sequence[str] = BY_HOST
) -> DataFrame:
    """Return each column's position and role, and whether a run would average it. Reads schemas only."""
    records = []
    for measurement, df in tables.items():
        averaged_fields = (
            aggregated_fields(df.schema, keys)
            if is_measurement(df.schema, keys)
            else []
        )
        for ordinal, field in enumerate(df.schema, start=1):
            records.append(
                {
                    "measurement": measurement,
                    "column_name": field.name,
                    "ordinal": ordinal,
                    "column_role": column_role(field, keys),
                    "averaged": field.name in averaged_fields,
                }
            )
    ddl = "measurement string, column_name string, ordinal int, column_role string, averaged boolean"
    return summary_frame(spark, records, ddl)


def describe_targets(outputs: Outputs, keys: Sequence[str] = BY_HOST) -> DataFrame:
    """Return the row count, series count and time range of each non-empty target."""
    key_ddl = "".join(f"{quote_identifier(key)} string, " for key in keys)
    target_dfs = [
        summary_frame(outputs.spark, [], f"target string, {key_ddl}time timestamp_ntz")
    ]
    for name in outputs.target_names():
        df = outputs.target(name, keys).read()
        target_dfs.append(
            df.select(
                lit(name).alias("target"), *columns(keys), event_time(df).alias("time")
            )
        )
    return (
        union_all(target_dfs)
        .groupBy("target")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct(*columns(keys)).alias("series"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _get_sort_orders(df: DataFrame, keys: Sequence[str]) -> dict[str, list[str]]:
    """Return candidate sort orders: the backup's default, time first, and keys plus the next string column, if any."""
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in keys
    ]
    orders = [[*keys, "time"], ["time", *keys], [*keys, *string_cols[:1], "time"]]
    return {", ".join(order): order for order in orders}


def _sort_within_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Re-sort each series in files range-partitioned by series, shuffling only the series that span files."""
    series_files = df.select(
        *columns(keys), spark_partition_id().alias("_file")
    ).distinct()
    # Safe to broadcast: at most one series spans each file boundary.
    spanning_series = (
        series_files.groupBy(*columns(keys))
        .agg(count("*").alias("_files"))
        .where("_files > 1")
        .drop("_files")
    )
    single_file_df, multi_file_df = (
        df.join(broadcast(spanning_series), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return (
        single_file_df.sortWithinPartitions(*columns(order))
        .union(sort_globally(multi_file_df, order))
        .select(*columns(df.columns))
    )


def compare_layouts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    codecs: Sequence[str] = CODECS,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return each measurement's full backup size for every codec and sort order, flagging the smallest.

    Each measurement is thinned once and written in the default backup order; other orders are derived from that copy.
    Temporary copies are deleted as soon as they are no longer needed.
    """
    (first_codec, *other_codecs), read_session = codecs, create_file_per_task_session(
        spark
    )

    def write_and_read_back(sorted_df: DataFrame, temp_dir: Location) -> DataFrame:
        sorted_df.write.parquet((temp_dir / first_codec).path, compression=first_codec)
        return read_session.read.schema(sorted_df.schema).parquet(
            (temp_dir / first_codec).path
        )

    def measure_codec_sizes(stored_df: DataFrame, temp_dir: Location) -> list[int]:
        for codec in other_codecs:
            stored_df.write.parquet((temp_dir / codec).path, compression=codec)
        return [(temp_dir / codec).size() for codec in codecs]

    def measure_sizes_for_order(thinned_df: DataFrame, order: list[str]) -> list[int]:
        sorts_by_series = policy.keys and order[0] != "time"
        sorted_df = (
            _sort_within_series(thinned_df, policy.keys, order)
            if sorts_by_series
            else sort_globally(thinned_df, order)
        )
        with work_folder(spark, "layouts") as temp_dir:
            return measure_codec_sizes(
                write_and_read_back(sorted_df, temp_dir), temp_dir
            )

    def benchmark_layouts(measurement: str) -> list[dict[str, object]]:
        with work_folder(spark, "layouts") as temp_dir:
            thinned_df = write_and_read_back(
                thin_and_sort(tables[measurement], policy.keys, policy.grain), temp_dir
            )
            orders = _get_sort_orders(thinned_df, policy.keys)
            row_count = thinned_df.count()
            other_order_jobs = [
                partial(measure_sizes_for_order, thinned_df, order)
                for order in list(orders.values())[1:]
            ]
            sizes = list(
                chain(
                    *run_concurrently(
                        spark,
                        partial(measure_codec_sizes, thinned_df, temp_dir),
                        *other_order_jobs,
                    )
                )
            )
        return [
            {
                "measurement": measurement,
                "row_order": order,
                "codec": codec,
                "thinned_rows": row_count,
                "backup_bytes": size,
                "bytes_per_row": size / row_count if row_count else None,
                "smallest": index == sizes.index(min(sizes)),
            }
            for index, ((order, codec), size) in enumerate(
                zip(product(orders, codecs), sizes)
            )
        ]

    return summary_frame(
        spark,
        [
            result
            for results in map_concurrently(spark, benchmark_layouts, tables)
            for result in results
        ],
        "measurement string, row_order string, codec string, thinned_rows bigint, backup_bytes bigint, "
        "bytes_per_row double, smallest boolean",
    )
