"""Exact decimal sums of values between 0 and 1, for incrementally updated statistics.

Unlike floating-point sums, they are order-independent, and retracting a term leaves no rounding
error. An incrementally maintained table therefore always matches a full recomputation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, greatest, lit, sqrt, try_divide, when

from cellcast.functions.columns import ColumnLike, as_column

SUM_TYPE = "decimal(38,18)"
SQUARES_TYPE = "decimal(38,24)"
AGGREGATE_TYPES = {"n": "bigint", "total": SUM_TYPE, "squares": SQUARES_TYPE}


def to_decimal(value: ColumnLike) -> Column:
    """Cast the value to a decimal with scale 18."""
    return as_column(value).cast("decimal(19,18)")


def decimal_square(value: ColumnLike) -> Column:
    """Return the square of the value as a decimal with scale 24."""
    return (to_decimal(value) * to_decimal(value)).cast(SQUARES_TYPE)


def signed_sum_terms(value: ColumnLike, sign: Column | None = None) -> list[Column]:
    """Return a row's contribution to `n`, `total` and `squares`. A negative `sign` retracts it."""
    terms = {
        "n": lit(1),
        "total": to_decimal(value).cast(SUM_TYPE),
        "squares": decimal_square(value),
    }
    if sign is not None:
        terms = {
            name: when(sign < 0, -term).otherwise(term) for name, term in terms.items()
        }
    return [term.alias(name) for name, term in terms.items()]


def average(value: ColumnLike) -> Column:
    """Aggregate: a mean that is safe to compare, as identical values average without rounding drift."""
    return avg(to_decimal(value)).cast("double")


def mean() -> Column:
    """Compute the mean from the sums, or null if `n` is 0."""
    return try_divide(col("total").cast("double"), "n")


def sum_squared_deviations() -> Column:
    """Compute the sum of squared deviations from the mean. It is exactly 0 for identical values."""
    variance = try_divide("squares", "n") - decimal_square(try_divide("total", "n"))
    return greatest(variance.cast("double"), lit(0.0)) * col("n")


def deviation() -> Column:
    """Compute the sample standard deviation from the sums, or null for fewer than two values."""
    return when(col("n") > 1, sqrt(sum_squared_deviations() / (col("n") - 1)))
