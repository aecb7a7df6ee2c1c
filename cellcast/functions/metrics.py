"""Forecast evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, var_pop, when

from cellcast.functions.columns import ColumnLike, as_column

# Mean squares up to this value are floating-point noise and are treated as zero.
_ZERO_TOLERANCE = 1e-28


def r2_from_sums(count: Column, ss_residual: Column, ss_total: Column) -> Column:
    """Compute R2 from a group's row count and its residual and total sums of squares.

    Returns null for fewer than two rows. For constant labels, returns 1 for a perfect fit, else 0.
    """
    tolerance = count * _ZERO_TOLERANCE
    r2 = when(ss_total > tolerance, 1 - ss_residual / ss_total)
    return when(count >= 2, r2.otherwise((ss_residual <= tolerance).cast("double")))


def squared_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Compute the per-row squared error."""
    error = as_column(prediction) - as_column(label)
    return error * error


def r2(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Aggregate: the coefficient of determination. Unlike `regr_r2`, it can be negative."""
    count = F.count(label)
    return r2_from_sums(
        count, F.sum(squared_error(label, prediction)), var_pop(label) * count
    )


def mean_squared_error(
    label: ColumnLike, prediction: ColumnLike = "prediction"
) -> Column:
    """Aggregate: the mean squared error (MSE) of the predictions."""
    return avg(squared_error(label, prediction))


def mean_absolute_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Aggregate: the mean absolute error (MAE) of the predictions."""
    return avg(F.abs(as_column(prediction) - as_column(label)))


def score(r2_value: ColumnLike) -> Column:
    """Scale R2 to a 0-100 score, clipping negative values to 0 and preserving nulls."""
    scaled_r2 = as_column(r2_value) * 100
    return when(scaled_r2 < 0, 0.0).otherwise(scaled_r2)
