"""Helpers for building small test DataFrames and comparing results regardless of row order."""

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollkeep.session import summary_frame

NOW = datetime(2024, 1, 31)


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from a fixed midnight well within the retention period."""
    return datetime(2024, 1, 10) + timedelta(
        days=days, minutes=minutes, seconds=seconds
    )


def make_df(spark, ddl: str, rows) -> DataFrame:
    columns = StructType.fromDDL(ddl).names
    return summary_frame(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], ddl
    )


def nanos(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000


def write_log(spark, writes) -> DataFrame:
    """Build a synthetic write log from ``(received_at, line)`` pairs."""
    rows = [
        (write_id, received_at, "lab", line)
        for write_id, (received_at, line) in enumerate(writes)
    ]
    return make_df(
        spark,
        "write_id bigint, received_at timestamp_ntz, bucket_name string, line string",
        rows,
    )


def run_sql(bucket_path: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(bucket_path).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} differs from {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, bucket_path: str, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(bucket_path, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def data_files(path) -> list[Path]:
    """Return the sorted data files under ``path``, skipping files and directories prefixed with ``.`` or ``_``."""
    files = (file for file in Path(path).rglob("*") if file.is_file())
    return sorted(
        file
        for file in files
        if not any(part[0] in "._" for part in file.relative_to(path).parts)
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(owner, method: str, after: bool = False, on_call: int = 1):
    """Patch a method to raise ``Stopped`` just before or after call number ``on_call``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with mock.patch.object(owner, method, inject_failure):
        yield
