"""Helpers for column references and missing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    nanvl,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return all_of(isnotnull(column(name)) for name in names)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null, since agents use both to report missing values."""
    value = column(name)
    if not _is_floating(df, name):
        return value
    return nanvl(value, lit(None))


def finite_or_null(df: DataFrame, name: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = column(name)
    if not _is_floating(df, name):
        return value
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < float("inf"), value)


def row_hash(names: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hashes skip nulls, so a null flag per column is included."""
    return xxhash64(
        lit(seed),
        *(part for value in columns(names) for part in (isnull(value), value)),
    )


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in (0, 1]."""
    return (shiftrightunsigned(hash_col, 11) + 1) / float(2**53)
