"""Strategies for merging new rows into stored rows. Keys must be unique on each side, and joins are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, equal_null

from rollkeep.functions.values import all_of, quote_identifier


def _join_on_keys(
    stored: DataFrame, new: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_condition = all_of(
        equal_null(f"stored.{quote_identifier(name)}", f"new.{quote_identifier(name)}")
        for name in on
    )
    return stored.alias("stored").join(new.alias("new"), join_condition, how)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no matching key in ``right``."""
    return _join_on_keys(left, right, on, "left_anti")


def insert_missing(stored: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert new rows whose keys are not already stored, leaving stored rows unchanged."""
    return stored.unionByName(anti_join(new, stored, on), allowMissingColumns=True)


def replace_rows(stored: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Upsert whole rows by key. Nulls in a new row overwrite stored values."""
    return anti_join(stored, new, on).unionByName(new, allowMissingColumns=True)


def merge_fields(stored: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Upsert field by field, as a time-series store does: only non-null new values overwrite stored ones.

    The result has the columns of both sides, so agents can add and retire fields.
    """
    columns_by_side = {"new": new.columns, "stored": stored.columns}
    merged_columns = [
        coalesce(
            *(
                f"{side}.{quote_identifier(name)}"
                for side, names in columns_by_side.items()
                if name in names
            )
        ).alias(name)
        for name in dict.fromkeys(stored.columns + new.columns)
    ]
    return _join_on_keys(stored, new, on, "full").select(*merged_columns)
