from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollkeep import Policy, downsample, retain, thin
from rollkeep.operators.thinning import thin_and_deduplicate
from tests.brute_force import reference_thin
from tests.helpers import NOW, assert_same_rows, at, make_df, collect_rows

CPU = "time timestamp_ntz, host string, cpu string, usage double, procs bigint"
SAMPLES = {
    "expired": (datetime(2024, 1, 1, 23, 59, 30), "a", "c0", 99.0, 9),
    "on the cutoff": (datetime(2024, 1, 2), "a", "c0", 98.0, 9),
    "superseded": (at(0, 10), "a", "c0", 100.0, 1),
    "tie": (at(0, 50), "a", "c0", 10.0, 1),
    "tie of another core": (at(0, 50), "a", "c1", 20.0, 2),
    "core stamped earlier": (at(0, 40), "a", "c2", 77.0, 7),
    "end of a bin": (at(9, 59.999999), "a", "c0", 30.0, None),
    "start of a bin": (at(10), "a", "c0", 40.0, 4),
    "not a number": (at(11), "a", "c0", nan, 6),
    "incomplete bin": (at(40), "a", "c0", 50.0, None),
    "bin without values": (at(50), "a", "c0", nan, None),
    "no host": (at(5), None, "c0", 60.0, 6),
    "other host": (at(5), "b", "c0", 5.0, 3),
}
COMPLETE_ROLLUPS = [
    ("a", at(0), 20.0, 1.5),
    ("a", at(10), 40.0, 5.0),
    ("b", at(0), 5.0, 3.0),
]

samples_near_cutoff = st.lists(
    st.tuples(
        st.builds(
            at,
            st.integers(-2, 2),
            st.sampled_from([0, 1e-6, 30, 59.999999]),
            st.just(-8),
        ),
        st.sampled_from(["a", "A", "", None]),
        st.sampled_from(["c0", None]),
        st.sampled_from([1.0, nan, inf, None]),
        st.integers(0, 1),
    ),
    max_size=40,
)


@pytest.fixture
def cpu(spark):
    return make_df(spark, CPU, SAMPLES.values())


def test_thinning_keeps_only_rows_tied_for_latest_per_host_and_minute(cpu):
    dropped_cases = {"superseded", "core stamped earlier", "no host"}
    assert_same_rows(
        thin(cpu), [row for name, row in SAMPLES.items() if name not in dropped_cases]
    )


def test_thinning_with_composite_key_keeps_series_with_earlier_timestamp(cpu):
    assert SAMPLES["core stamped earlier"] in collect_rows(
        thin(cpu, keys=("host", "cpu"))
    )


@settings(max_examples=8, deadline=None, database=None)
@given(samples_near_cutoff)
def test_thinning_matches_reference_is_idempotent_and_commutes_with_retention(
    spark, rows
):
    samples = make_df(spark, CPU, rows).repartition(3)
    assert_same_rows(thin(samples), reference_thin(rows))
    assert_same_rows(thin(thin(samples)), reference_thin(rows))
    assert_same_rows(
        thin(retain(samples, NOW)),
        [row for row in reference_thin(rows) if row[0] > datetime(2024, 1, 2)],
    )


@pytest.mark.parametrize(
    ("drop", "also_kept"),
    [
        ("any", []),
        ("all", [("a", at(40), 50.0, None)]),
        ("never", [("a", at(40), 50.0, None), ("a", at(50), None, None)]),
    ],
)
def test_means_ignore_missing_values_and_apply_drop_policy_to_incomplete_bins(
    cpu, drop, also_kept
):
    assert_same_rows(Policy(drop=drop).rollups(cpu, NOW), COMPLETE_ROLLUPS + also_kept)


def test_booleans_are_averaged_only_when_numeric_field_exists(spark):
    rows = [(at(0), "a", True, 1.0), (at(1), "a", False, 2.0), (at(2), "a", None, 3.0)]
    samples = make_df(
        spark, "time timestamp_ntz, host string, up boolean, load float", rows
    )
    assert collect_rows(downsample(samples)) == [("a", at(0), 0.5, 2.0)]
    with pytest.raises(ValueError, match="no numeric field"):
        downsample(samples.drop("load"))


def test_min_and_max_preserve_unsigned_counter_precision(spark):
    rows = [(at(0), "a", Decimal(2**64 - 1)), (at(1), "a", Decimal(2**64 - 2))]
    samples = make_df(
        spark, "time timestamp_ntz, host string, sent decimal(20,0)", rows
    )
    assert collect_rows(downsample(samples, agg="max")) == [("a", at(0), 2**64 - 1)]
    assert collect_rows(downsample(samples, agg="min")) == [("a", at(0), 2**64 - 2)]


def test_deduplication_keeps_same_whole_row_regardless_of_input_order(spark):
    rows = [
        (at(), "a", "x", None),
        (at(), "a", None, "z"),
        (at(), "a", "w", "y"),
        (at(), None, "z", "z"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        samples = make_df(
            spark,
            "time timestamp_ntz, host string, one string, two string",
            ordered_rows,
        )
        assert collect_rows(thin_and_deduplicate(samples)) == [("a", at(), "x", None)]


@pytest.mark.parametrize(
    "setting",
    [
        {"agg": "median"},
        {"width": "7min"},
        {"grain": "0s"},
        {"drop": "some"},
        {"horizon": "x"},
        {"keys": "host"},
    ],
)
def test_policy_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Policy(**setting)
