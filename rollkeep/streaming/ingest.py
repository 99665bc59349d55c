"""Exactly-once ingestion of a stream of line-protocol writes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollkeep.functions.clock import Duration
from rollkeep.operators.points import with_outcome
from rollkeep.operators.retention import DEFAULT_RETENTION
from rollkeep.session import run_concurrently
from rollkeep.sinks.ledger import Ledger
from rollkeep.sinks.point_store import PointStore
from rollkeep.sources.write_log import parse_writes
from rollkeep.streaming.runner import StreamConfig


def start_ingest_stream(
    log_df: DataFrame,
    store: PointStore,
    ledger: Ledger,
    config: StreamConfig,
    retention: Duration = DEFAULT_RETENTION,
) -> StreamingQuery:
    """Append each write exactly once, as a point or to quarantine if it is malformed or expired on arrival."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        writes_df = with_outcome(
            parse_writes(ledger.first_deliveries(batch_df, label)), retention
        )
        run_concurrently(
            ledger.spark,
            partial(store.add, writes_df, label),
            partial(ledger.record, batch_df, label),
        )

    return config.start(log_df, process_batch)
