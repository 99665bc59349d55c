import random

import numpy as np
import pytest

from rollkeep.models.clustering import cluster_profiles
from rollkeep.models.imputation import fit_imputer, holdout_error
from rollkeep.models.trend import depletion_forecast
from tests.brute_force import find_best_clustering_cost
from tests.helpers import assert_same_rows, at, make_df, collect_rows

PROFILE_SCHEMA = "host string, x double, y double"


def get_cluster_assignments(profiles, **options):
    return dict(
        collect_rows(
            cluster_profiles(profiles, ["host"], ["x", "y"], 4, **options).select(
                "host", "cluster_id"
            )
        )
    )


def test_clustering_detects_small_outlying_clusters(spark):
    rng = random.Random(1)
    clusters = [((0, 0), 3000), ((10, 0), 2000), ((40, 300), 3), ((90, -200), 1)]
    rows = [
        (f"{cluster_id}-{member}", rng.gauss(x, 1), rng.gauss(y, 1))
        for cluster_id, ((x, y), size) in enumerate(clusters)
        for member in range(size)
    ]
    profiles = make_df(spark, PROFILE_SCHEMA, rows)
    assignments = get_cluster_assignments(profiles)
    assert assignments == {host: int(host[0]) for host, *_ in rows}
    assert get_cluster_assignments(profiles.repartition(5)) == assignments


def test_clustering_cost_on_overlapping_profiles_is_close_to_multi_restart_reference(
    spark,
):
    points = np.random.default_rng(2).lognormal(size=(3000, 2))
    profiles = make_df(
        spark,
        PROFILE_SCHEMA,
        [(str(i), *point) for i, point in enumerate(points.tolist())],
    )
    distances = np.array(
        collect_rows(
            cluster_profiles(profiles, ["host"], ["x", "y"], 4).select("distance")
        )
    )
    assert np.square(distances).sum() <= 1.05 * find_best_clustering_cost(
        points / points.std(axis=0), 4, tries=60
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        ("a", 2.0, 0.1),
        ("b", 2.0, 0.1),
        ("c", 1.0, 0.1),
        ("d", 2.0, 0.1),
        ("e", 1.0, 0.1),
    ]
    assert get_cluster_assignments(make_df(spark, PROFILE_SCHEMA, rows)) == {
        "a": 1,
        "b": 1,
        "c": 0,
        "d": 1,
        "e": 0,
    }
    assert get_cluster_assignments(make_df(spark, PROFILE_SCHEMA, rows[:1])) == {"a": 0}


def test_imputer_uses_available_predictors(spark):
    ddl = "a double, b double, y double"
    train_df = make_df(
        spark,
        ddl,
        [(float(a), float(b), 1.0 + 2 * a + 3 * b) for a in range(9) for b in range(5)],
    )
    imputer = fit_imputer(train_df, "y", ["a", "b"], bounds=(0, 100))
    expected = [
        (1.0, 1.0, 6.0),
        (1.0, None, 9.0),
        (None, 1.0, 12.0),
        (None, None, 15.0),
        (900.0, 1.0, 100.0),
    ]
    holdout_df = make_df(spark, ddl, expected)
    assert_same_rows(holdout_df.withColumn("y", imputer.estimate()), expected)
    errors = holdout_error(holdout_df, "y", imputer)
    assert errors == {
        "held_out_rows": 5,
        "model_error": pytest.approx(0),
        "guessing_error": pytest.approx(103 / 5),
    }


def test_imputer_is_robust_to_single_training_outlier(spark):
    rows = [(float(i % 10), 2.0 * (i % 10)) for i in range(500)] + [(1e9, 3.0)]
    imputer = fit_imputer(
        make_df(spark, "a double, y double", rows), "y", ["a"], bounds=(0, 100)
    )
    assert_same_rows(
        make_df(spark, "a double", [(7.0,)]).select(imputer.estimate()), [(14.0,)]
    )


def test_imputer_learns_from_rare_high_load_rows_and_small_samples(spark):
    ddl, rng = "a double, y double", random.Random(3)
    idle_rows = [(rng.gauss(1, 0.01), rng.gauss(0.5, 0.1)) for _ in range(2000)]
    for rows in (
        [*idle_rows, (80.0, 40.0), (90.0, 45.0)],
        [(2.0, 1.0), (4.0, 2.0), (8.0, 4.0)],
    ):
        imputer = fit_imputer(make_df(spark, ddl, rows), "y", ["a"], bounds=(0, 100))
        assert make_df(spark, "a double", [(70.0,)]).select(imputer.estimate()).first()[
            0
        ] == pytest.approx(35, abs=1)


def test_forecasts_depletion_only_for_decreasing_trends(spark):
    series = {"falling": (100.0, 90.0), "gone": (5.0, -5.0), "rising": (100.0, 101.0)}
    rows = [
        (host, at(days=day), value)
        for host, values in series.items()
        for day, value in enumerate(values)
    ]
    rows += [("brief", at(0), 9.0), ("brief", at(1430), 1.0)]
    means = make_df(spark, "host string, time timestamp_ntz, value double", rows)
    forecast = depletion_forecast(means, ["host"], now=at(days=2))
    expected = [
        ("falling", 2, -10.0, 80.0, 8.0),
        ("gone", 2, -10.0, -15.0, 0.0),
        ("rising", 2, 1.0, 102.0, None),
    ]
    assert_same_rows(forecast, expected)
