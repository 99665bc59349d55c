from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from rollkeep.functions import clock
from tests.helpers import make_df, collect_rows

DST_GAP_TIME = datetime(2024, 3, 10, 2, 39, 59, 999999)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999999)


@pytest.mark.parametrize(
    ("text", "length"),
    [
        ("10min", timedelta(minutes=10)),
        ("29day", timedelta(days=29)),
        ("1 hour", timedelta(hours=1)),
    ],
)
def test_parses_valid_durations(text, length):
    assert clock.parse_duration(text) == length


@pytest.mark.parametrize(
    "text", ["", "10", "min", "0min", "-1h", "1.5h", "1 month", "5m"]
)
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        clock.parse_duration(text)


@pytest.mark.parametrize("width", ["7min", "5h", "2day"])
def test_bin_width_must_evenly_divide_a_day(width):
    with pytest.raises(ValueError, match="24 hours"):
        clock.parse_bin_width(width)


def test_floor_and_ceil_round_to_bin_boundaries():
    boundary = datetime(2024, 1, 2)
    mid_bin = datetime(2024, 1, 2, 1, 5, tzinfo=timezone(timedelta(hours=1)))
    assert (
        clock.floor_to_bin(boundary, "10min")
        == clock.ceil_to_bin(boundary, "10min")
        == boundary
    )
    assert clock.floor_to_bin(mid_bin, "10min") == boundary
    assert clock.ceil_to_bin(mid_bin, "10min") == boundary + timedelta(minutes=10)


@pytest.mark.parametrize("stored_as", ["timestamp_ntz", "timestamp", "bigint"])
@pytest.mark.parametrize("moment", [DST_GAP_TIME, BEFORE_EPOCH])
def test_time_arithmetic_is_independent_of_timezone_and_column_type(
    spark, stored_as, moment
):
    micros = (moment - clock.EPOCH) // clock.MICROSECOND
    value_by_type = {
        "timestamp_ntz": moment,
        "timestamp": moment.replace(tzinfo=timezone.utc),
        "bigint": micros * 1000,
    }
    df = make_df(spark, f"time {stored_as}", [(value_by_type[stored_as],)])
    actual = df.select(
        clock.event_time(df),
        clock.epoch_micros(clock.event_time(df)),
        clock.bin_start(df, "10min"),
        clock.day_of(df),
        col("time") == clock.time_literal(df, moment),
    )
    assert collect_rows(actual) == [
        (moment, micros, clock.floor_to_bin(moment, "10min"), moment.date(), True)
    ]
