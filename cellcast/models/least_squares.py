"""Ordinary least squares computed from a single aggregation.

Spark aggregates the rows into means and covariances. These statistics merge exactly, so the models
for all folds are fitted in a single pass instead of one pass per fold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, var_pop

from cellcast.functions.columns import ColumnLike, as_column

# A column whose standard deviation is below this fraction of its mean is constant up to rounding.
_ZERO_VARIANCE_TOLERANCE = 1e-13

# Directions that explain less than this fraction of the variance indicate exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per predictor."""

    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def average(cls, models: Sequence[Self]) -> Self:
        """Return the model that predicts the mean of the given models' predictions."""
        means = np.mean(
            [(model.intercept, *model.coefficients) for model in models], axis=0
        )
        return cls(float(means[0]), tuple(means[1:].tolist()))

    def predict(self, predictors: Sequence[ColumnLike]) -> Column:
        """Return the prediction for each row."""
        terms = zip(predictors, self.coefficients, strict=True)
        return (
            reduce(add, (as_column(predictor) * weight for predictor, weight in terms))
            + self.intercept
        )


@dataclass(frozen=True)
class CrossMoments:
    """Row count, column means and scatter matrix (sums of products of deviations from the mean)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Self:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    def __add__(self, other: Self) -> Self:
        count = self.count + other.count
        other_weight = other.count / count if count else 0.0
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * self.count * other_weight
        )
        return type(self)(count, self.mean + delta * other_weight, scatter)

    def regress(self) -> LinearModel:
        """Regress the last column on the others, using the minimum-norm solution if not unique."""
        norms = np.sqrt(np.diag(self.scatter)[:-1])
        has_variance = norms > _ZERO_VARIANCE_TOLERANCE * np.abs(
            self.mean[:-1]
        ) * np.sqrt(self.count)
        scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=has_variance)
        correlation = self.scatter[:-1, :-1] * np.outer(scale, scale)
        solution = np.linalg.lstsq(
            correlation, self.scatter[:-1, -1] * scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        coefficients = solution * scale
        intercept = self.mean[-1] - coefficients @ self.mean[:-1]
        return LinearModel(float(intercept), tuple(coefficients.tolist()))


def compute_cross_moments(df: DataFrame, columns: Sequence[str]) -> CrossMoments:
    """Compute the moments of `columns`, skipping rows where any of them is missing."""
    stats_row = (
        df.dropna(subset=list(columns)).agg(*_moment_aggregates(columns)).first()
    )
    return _moments_from_row(stats_row, len(columns))


def fit_linear(df: DataFrame, predictors: Sequence[str], label: str) -> LinearModel:
    """Fit a least-squares regression of `label` on `predictors`, with an intercept."""
    return compute_cross_moments(df, [*predictors, label]).regress()


def fit_linear_per_fold(
    df: DataFrame, predictors: Sequence[str], label: str, num_folds: int
) -> dict[int, LinearModel]:
    """For each `fold` from 1 to `num_folds`, fit a model on the rows of the other folds."""
    columns = [*predictors, label]
    complete_df = df.filter(col("fold").between(1, num_folds)).dropna(subset=columns)
    stats_rows = complete_df.groupBy("fold").agg(*_moment_aggregates(columns)).collect()
    fold_moments = {
        row.fold: _moments_from_row(row, len(columns)) for row in stats_rows
    }
    empty_moments = CrossMoments.empty(len(columns))
    return {
        fold: sum(
            (fold_moments[other] for other in sorted(fold_moments) if other != fold),
            empty_moments,
        ).regress()
        for fold in range(1, num_folds + 1)
    }


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    pairs = combinations_with_replacement(columns, 2)
    covariances = (var_pop(a) if a == b else covar_pop(a, b) for a, b in pairs)
    return [
        F.count("*").alias("n"),
        array(*map(avg, columns)).alias("means"),
        array(*covariances).alias("covariances"),
    ]


def _moments_from_row(row: Row, num_columns: int) -> CrossMoments:
    if row.n == 0:
        return CrossMoments.empty(num_columns)
    upper_triangle = np.zeros((num_columns, num_columns))
    upper_triangle[np.triu_indices(num_columns)] = row.covariances
    return CrossMoments(
        row.n,
        np.array(row.means),
        (upper_triangle + np.triu(upper_triangle, 1).T) * row.n,
    )
