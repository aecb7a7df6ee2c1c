"""Mergeable summary statistics for a numeric column.

A summary is three columns: the count `n`, the sum `total` and the sum of squared deviations `m2`.
Rows are aggregated once at the finest grain; coarser statistics are then rolled up from the
summaries without rescanning the input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cellcast.functions.columns import ColumnLike


def summary_aggregates(value: ColumnLike) -> list[Column]:
    """Return aggregate expressions that summarize a group's non-null values."""
    n = count(value)
    return [n.alias("n"), F.sum(value).alias("total"), (var_pop(value) * n).alias("m2")]


def merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a group's partial summaries into one."""
    n = F.sum("n")
    total = F.sum("total")
    partial_mean = mean()
    raw_ss_between = F.sum(col("total") * partial_mean) - total * try_divide(total, n)
    # Use exactly 0 when all partial means are equal, as the subtraction can leave rounding error.
    ss_between = when(
        (F.min(partial_mean) < F.max(partial_mean)) & (raw_ss_between > 0),
        raw_ss_between,
    ).otherwise(0.0)
    return [
        coalesce(n, lit(0)).alias("n"),
        total.alias("total"),
        (F.sum("m2") + ss_between).alias("m2"),
    ]


def mean() -> Column:
    """Compute the mean from a summary, or null if the summary is empty."""
    return try_divide("total", "n")


def deviation() -> Column:
    """Compute the sample standard deviation from a summary, or null for fewer than two values."""
    return sqrt(try_divide("m2", col("n") - 1))


def sum_squared_errors(prediction: Column) -> Column:
    """Compute the sum of squared errors of a constant prediction over the summarized values."""
    return col("m2") + col("n") * (mean() - prediction) ** 2
