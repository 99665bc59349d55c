"""A store client that reads with SQL and writes line protocol over HTTP."""

from __future__ import annotations

import gzip
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime
from http import HTTPStatus
from typing import Any

import pyarrow as pa

from rollkeep.sources.remote import Range


def _identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _build_time_predicate(start: datetime, end: datetime) -> str:
    return f""""time" >= TIMESTAMP '{start.isoformat()}' AND "time" < TIMESTAMP '{end.isoformat()}'"""


@dataclass(frozen=True)
class SqlStore:
    """Reads through any DB-API connection whose cursors can return Arrow, such as ADBC or DuckDB.

    Attributes:
        connect: Opens a connection to the bucket.
        write_url: Endpoint for posting batches of points. Must specify the bucket and nanosecond precision.
        headers: Returns the HTTP headers for a write. Like ``connect``, it runs on the executors, so
            both can look up credentials there instead of serializing them.
    """

    connect: Callable[[], Any]
    write_url: str
    headers: Callable[[], Mapping[str, str]] = dict
    timeout_seconds: float = 60.0

    @contextmanager
    def _result(self, sql: str) -> Iterator[pa.RecordBatchReader]:
        try:
            with closing(self.connect()) as connection, closing(
                connection.cursor()
            ) as cursor:
                cursor.execute(sql)
                yield (
                    cursor.to_arrow_reader()
                    if hasattr(cursor, "to_arrow_reader")
                    else cursor.fetch_record_batch()
                )
        except Exception as error:
            # Match by name: each DB-API driver defines its own OperationalError for failures such as lost connections.
            if any(
                error_type.__name__ == "OperationalError"
                for error_type in type(error).__mro__
            ):
                raise ConnectionError(str(error)) from error
            raise

    def _fetch(self, sql: str) -> pa.Table:
        with self._result(sql) as reader:
            return reader.read_all()

    def catalog(self) -> pa.Table:
        return self._fetch(
            "SELECT table_schema AS db_schema_name, table_name FROM information_schema.tables"
        )

    def schema(self, measurement: str) -> pa.Schema:
        return self._fetch(f"SELECT * FROM {_identifier(measurement)} LIMIT 0").schema

    def hourly_counts(
        self, measurement: str, time_range: Range | None = None
    ) -> dict[datetime, int]:
        source_sql = f"{_identifier(measurement)} WHERE {_build_time_predicate(*time_range) if time_range else 'TRUE'}"
        hours, counts = self._fetch(
            f"""SELECT date_trunc('hour', "time"), count(*) FROM {source_sql} GROUP BY 1"""
        )
        return dict(zip(hours.cast(pa.timestamp("us")).to_pylist(), counts.to_pylist()))

    def read(
        self, measurement: str, schema: pa.Schema, start: datetime, end: datetime
    ) -> Iterator[pa.RecordBatch]:
        select_list = ", ".join(map(_identifier, schema.names))
        with self._result(
            f"SELECT {select_list} FROM {_identifier(measurement)} WHERE {_build_time_predicate(start, end)}"
        ) as reader:
            yield from reader

    def write(self, lines: Sequence[str]) -> None:
        headers = {
            "Content-Type": "text/plain; charset=utf-8",
            "Content-Encoding": "gzip",
            **self.headers(),
        }
        request = urllib.request.Request(
            self.write_url, gzip.compress("\n".join(lines).encode()), headers
        )
        try:
            urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
        except urllib.error.HTTPError as error:
            is_retryable = (
                error.code == HTTPStatus.TOO_MANY_REQUESTS
                or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            )
            error_type = ConnectionError if is_retryable else RuntimeError
            raise error_type(
                f"the store answered a write with {error.code} {error.reason}"
            ) from error
        except urllib.error.URLError as error:
            raise ConnectionError(str(error.reason)) from error
