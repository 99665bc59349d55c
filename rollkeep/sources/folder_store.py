"""A store client that exchanges data through shared directories instead of the store's native protocol."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds

from rollkeep.files import resolve_arrow_filesystem
from rollkeep.operators.schema import InvalidMeasurementError
from rollkeep.sources.bucket import CATALOG_TABLE, table_file
from rollkeep.sources.remote import Range


def _build_time_filter(
    schema: pa.Schema, start: datetime, end: datetime
) -> pc.Expression:
    time_col = pc.field("time")
    time_type = pa.timestamp("us", schema.field("time").type.tz)
    return (time_col >= pa.scalar(start, time_type)) & (
        time_col < pa.scalar(end, time_type)
    )


@dataclass(frozen=True)
class FolderStore:
    """Reads a store's Parquet exports and writes batches to an inbox directory for the store to load.

    Executors access both directories directly, so use fully qualified URIs on a cluster (``Location.qualified``).
    """

    export_path: str
    inbox_path: str

    def _dataset(self, table: str, schema: pa.Schema | None = None) -> ds.Dataset:
        filesystem, export_dir = resolve_arrow_filesystem(self.export_path)
        return ds.dataset(
            f"{export_dir}/{table_file(table)}",
            schema,
            filesystem=filesystem,
            format="parquet",
        )

    def catalog(self) -> pa.Table:
        return self._dataset(CATALOG_TABLE).to_table()

    def schema(self, measurement: str) -> pa.Schema:
        try:
            return pa.unify_schemas(
                [
                    fragment.physical_schema
                    for fragment in self._dataset(measurement).get_fragments()
                ]
            )
        except FileNotFoundError as error:
            raise InvalidMeasurementError(
                f"table {measurement!r} is absent from {self.export_path}"
            ) from error

    def hourly_counts(
        self, measurement: str, time_range: Range | None = None
    ) -> dict[datetime, int]:
        dataset = self._dataset(measurement)
        counts = Counter()
        for batch in dataset.to_batches(
            columns=["time"],
            filter=time_range and _build_time_filter(dataset.schema, *time_range),
        ):
            hours = pc.value_counts(
                pc.floor_temporal(
                    batch[0].cast(pa.timestamp(batch[0].type.unit)), unit="hour"
                )
            )
            counts.update(
                dict(
                    zip(
                        hours.field(0).cast(pa.timestamp("us")).to_pylist(),
                        hours.field(1).to_pylist(),
                    )
                )
            )
        return counts

    def read(
        self, measurement: str, schema: pa.Schema, start: datetime, end: datetime
    ) -> Iterator[pa.RecordBatch]:
        return self._dataset(measurement, schema).to_batches(
            filter=_build_time_filter(schema, start, end)
        )

    def write(self, lines: Sequence[str]) -> None:
        """Write the batch to one file named by its content hash, so that retries are idempotent."""
        content = "".join(f"{line}\n" for line in lines).encode()
        filesystem, inbox_dir = resolve_arrow_filesystem(self.inbox_path)
        filesystem.create_dir(inbox_dir)
        temp_path = f"{inbox_dir}/_{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(
            temp_path, f"{inbox_dir}/{hashlib.sha256(content).hexdigest()}.txt"
        )
