"""Run configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rollkeep.functions.clock import (
    Duration,
    parse_bin_width,
    parse_duration,
    ceil_to_bin,
)
from rollkeep.operators.downsample import (
    AGGREGATIONS,
    DROP_RULES,
    WIDTH,
    check_choice,
    downsample,
)
from rollkeep.operators.retention import (
    DEFAULT_RETENTION,
    cutoff,
    is_retained,
    is_since,
)
from rollkeep.operators.schema import BY_HOST
from rollkeep.operators.thinning import GRAIN, thin


@dataclass(frozen=True)
class Policy:
    """Thinning, retention and downsampling settings for a measurement. Invalid settings raise ``ValueError``.

    Attributes:
        keys: The tags that identify a series. Series that differ only in other tags are grouped together.
        grain: The thinning interval. Thinning keeps each series' latest samples in every interval.
        width: The width of a rollup bin. Like the grain, it must divide 24 hours evenly.
        agg: 'mean', 'max' or 'min'.
        drop: Drop a bin if 'any' field is missing, only if 'all' are missing, or 'never'.
        horizon: The retention window to downsample, measured back from now, or None for all history.
        whole_bins: Start at the first bin boundary at or after the cutoff, so that a partially expired
            bin never overwrites the rollup of the whole bin.
        backup: Whether a run backs up the thinned samples first.
        passthrough: Whether a measurement without a numeric field has its thinned samples written
            to the target unaggregated instead of being skipped.
    """

    keys: Sequence[str] = BY_HOST
    grain: Duration = GRAIN
    width: Duration = WIDTH
    agg: str = "mean"
    drop: str = "any"
    horizon: Duration | None = DEFAULT_RETENTION
    whole_bins: bool = False
    backup: bool = True
    passthrough: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.keys, str):
            raise ValueError(
                f"keys must be a sequence of column names, such as ({self.keys!r},)"
            )
        parse_bin_width(self.grain)
        parse_bin_width(self.width)
        check_choice("aggregation", self.agg, list(AGGREGATIONS))
        check_choice("drop rule", self.drop, DROP_RULES)
        if self.horizon is not None:
            parse_duration(self.horizon)

    @property
    def suffix(self) -> str:
        return f"_{self.agg}_downsampled"

    def target_name(self, measurement: str) -> str:
        return measurement + self.suffix

    def cutoff(self, now: datetime) -> datetime | None:
        """Return the latest expired timestamp, or None if retention is unlimited."""
        return None if self.horizon is None else cutoff(now, self.horizon)

    def retains(self, df: DataFrame, now: datetime) -> Column:
        """Return a predicate matching the rows within the retention window."""
        if self.horizon is None:
            return lit(True)
        if self.whole_bins:
            return is_since(df, ceil_to_bin(cutoff(now, self.horizon), self.width))
        return is_retained(df, now, self.horizon)

    def thin(self, df: DataFrame) -> DataFrame:
        return thin(df, self.keys, self.grain)

    def recent_samples(self, df: DataFrame, now: datetime) -> DataFrame:
        """Return the thinned rows within retention. The filter is applied first to allow predicate pushdown."""
        return self.thin(df.where(self.retains(df, now)))

    def downsample(self, samples: DataFrame) -> DataFrame:
        return downsample(samples, self.keys, self.width, self.agg, self.drop)

    def rollups(self, df: DataFrame, now: datetime) -> DataFrame:
        """Return the rollups that a run at ``now`` would write for the given raw rows."""
        return self.downsample(self.recent_samples(df, now))
