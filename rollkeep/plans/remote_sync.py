"""Run the bucket pipeline against a live store: pull each measurement and push its rollups back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollkeep.operators.schema import check_measurement
from rollkeep.plans.bucket_run import run_measurements
from rollkeep.plans.measurement_run import Outcome, run_measurement
from rollkeep.plans.policy import Policy
from rollkeep.scratch import materialized
from rollkeep.sinks.export import to_points
from rollkeep.sinks.outputs import Outputs
from rollkeep.sources.bucket import DEFAULT_EXCLUDE_PATTERN, measurement_names
from rollkeep.sources.remote import StoreClient, TransferConfig, pull, push


def sync_bucket(
    store: StoreClient,
    outputs: Outputs,
    now: datetime,
    policy: Policy = Policy(),
    exclude: str | None = DEFAULT_EXCLUDE_PATTERN,
    transfer: TransferConfig = TransferConfig(),
    run_id: str | None = None,
) -> list[Outcome]:
    """Like ``run_bucket``, but write rollups to the store as points. Backups and reports are written to ``outputs``."""
    spark = outputs.spark

    def sync_measurement(measurement: str) -> Outcome:
        def push_rollups(rollups: DataFrame) -> int:
            return push(
                to_points(rollups, policy.target_name(measurement), policy.keys),
                store,
                transfer,
            )

        source_df = pull(spark, store, measurement, transfer)
        check_measurement(source_df.schema, policy.keys)
        # Materialize first: thinning reads its input twice, and a live store can change between reads.
        with materialized(source_df, "pulled") as materialized_df:
            return run_measurement(
                materialized_df, measurement, outputs, now, policy, push_rollups
            )

    catalog_df = spark.createDataFrame(transfer.call(store.catalog))
    return run_measurements(
        sync_measurement, measurement_names(catalog_df, exclude), outputs, run_id
    )
