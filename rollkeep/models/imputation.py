"""Impute a missing field from other fields in the same row using robust linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    zeroifnull,
)

from rollkeep.functions.values import column

MAX_PREDICTORS = 6
_REWEIGHTINGS = 2
# The approximate scaled deviation at which downweighting starts, and the relative error floor for a perfect fit.
_TOLERATED, _LEAST_ERROR = 10.0, 1e-7


def _known_predictor_mask(predictors: Sequence[str]) -> Column:
    """Return a bitmask of the row's non-null predictors."""
    return sum(
        (
            isnotnull(column(name)).cast("int") * 2**bit
            for bit, name in enumerate(predictors)
        ),
        lit(0),
    )


def _regression_terms(predictors: Sequence[str]) -> list[Column]:
    return [lit(1.0), *(zeroifnull(column(name)) for name in predictors)]


def _trust(deviations: Column) -> Column:
    """Return a row weight that is near 1 for inliers and decays fast enough to suppress even extreme outliers."""
    return F.pow(1 + F.pow(deviations / _TOLERATED, 2), -2)


@dataclass(frozen=True)
class Imputer:
    """One regression per subset of the predictors, so that each row uses only its non-null predictors."""

    predictors: Sequence[str]
    weights: list[list[float]]
    bounds: tuple[float, float]
    training_mean: float

    def unbounded(self) -> Column:
        weights = lit(self.weights)[_known_predictor_mask(self.predictors)]
        return sum(
            weights[position] * term
            for position, term in enumerate(_regression_terms(self.predictors))
        )

    def estimate(self) -> Column:
        low, high = self.bounds
        return least(greatest(self.unbounded(), lit(float(low))), lit(float(high)))


def _fit_ridge_regressions(
    df: DataFrame,
    field: str,
    predictors: Sequence[str],
    sample_weight: Column,
    ridge: np.ndarray,
) -> list[list[float]]:
    """Fit a weighted ridge regression for every subset of the predictors.

    Spark sums the normal equations per null pattern. Each subset is fitted on all patterns in which its
    predictors are non-null.
    """
    terms = _regression_terms(predictors)
    weighted = df.withColumn("_trust", sample_weight)
    terms_and_target = [*terms, column(field)]
    products = [
        array(*(F.sum(col("_trust") * left * right) for right in terms_and_target))
        for left in terms
    ]
    moments = dict(
        weighted.groupBy(_known_predictor_mask(predictors))
        .agg(array(*products))
        .collect()
    )

    def fit_subset(subset: int) -> list[float]:
        superset_sums = (
            np.array(sums) for mask, sums in moments.items() if mask & subset == subset
        )
        sums = np.nan_to_num(sum(superset_sums, np.zeros((len(terms), len(terms) + 1))))
        active = [0, *(bit + 1 for bit in range(len(predictors)) if subset >> bit & 1)]
        weights = np.zeros(len(terms))
        weights[active] = np.linalg.lstsq(
            sums[np.ix_(active, active)] + np.diag(ridge[active]), sums[active, -1]
        )[0]
        return weights.tolist()

    return [fit_subset(subset) for subset in range(2 ** len(predictors))]


def fit_imputer(
    training: DataFrame,
    field: str,
    predictors: Sequence[str],
    bounds: tuple[float, float],
) -> Imputer:
    """Fit an imputer by iteratively reweighted least squares on the rows where ``field`` is not null.

    Missing values must be null. Two initial models are fitted, one of which downweights rows with extreme values,
    and the one that explains more rows is selected. Later fits downweight only rows with large residuals, so a
    high-load bin that is consistent with the model keeps its full weight. The ridge penalty grows with the
    residual scale, shrinking slopes that have too few rows to be distinguished from noise.
    """
    if len(predictors) > MAX_PREDICTORS:
        raise ValueError(
            f"there is a regression per subset of the predictors, so give at most {MAX_PREDICTORS}"
        )
    labelled = training.where(isnotnull(column(field)))
    names = [field, *predictors]
    quantile_exprs = (
        percentile_approx(column(name), [0.1, 0.5, 0.9]) for name in names
    )
    mean, *quantiles = labelled.agg(avg(column(field)), *quantile_exprs).first()
    p10, median, p90 = np.transpose([values or [0.0] * 3 for values in quantiles])
    spread = np.where(p90 > p10, (p90 - p10) / 2, 1.0)

    def fit(deviations: Column, residual_scale: float) -> Imputer:
        ridge = np.concatenate([[0.0], (residual_scale / spread[1:]) ** 2])
        weights = _fit_ridge_regressions(
            labelled, field, predictors, _trust(deviations), ridge
        )
        return Imputer(predictors, weights, bounds, mean or 0.0)

    outlier_scores = (
        F.abs(column(name) - centre) / scale
        for name, centre, scale in zip(names, median, spread)
    )
    min_residual_scale = _LEAST_ERROR * spread[0].item()
    models = [
        fit(greatest(lit(0.0), *outlier_scores), min_residual_scale),
        fit(lit(0.0), min_residual_scale),
    ]
    for _ in range(_REWEIGHTINGS):
        errors = [F.abs(column(field) - model.unbounded()) for model in models]
        p80_errors = labelled.agg(
            *(zeroifnull(percentile_approx(error, 0.8)) for error in errors)
        ).first()
        residual_scale = max(min(p80_errors), min_residual_scale)
        weight_sums = labelled.agg(
            *(zeroifnull(F.sum(_trust(error / residual_scale))) for error in errors)
        ).first()
        models = [
            fit(
                errors[np.argmax(np.nan_to_num(weight_sums))] / residual_scale,
                residual_scale,
            )
        ]
    return models[0]


def holdout_error(
    held_out: DataFrame, field: str, imputer: Imputer
) -> dict[str, float | None]:
    """Return the mean absolute error on held-out rows, for both the model and a training-mean baseline."""
    actual = column(field)
    errors = held_out.agg(
        count(actual).alias("held_out_rows"),
        avg(F.abs(actual - imputer.estimate())).alias("model_error"),
        avg(F.abs(actual - imputer.training_mean)).alias("guessing_error"),
    )
    return errors.first().asDict()
