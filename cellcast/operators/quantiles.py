"""Exact quantiles for groups of any size.

Spark's `median` and `percentile` hold all distinct values of a group in one task's memory. This
module first uses a histogram to find the bins containing the target ranks, then sorts only those.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    floor,
    lit,
    log1p,
    nanvl,
    percentile,
    percentile_approx,
    signum,
    struct,
    when,
)

from cellcast.functions.columns import ColumnLike, as_column
from cellcast.functions.numbers import is_present
from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_exclusive_prefix_sums
from cellcast.storage import materialize

# Up to this many distinct values, the median is computed directly from the value counts.
DIRECT_MEDIAN_MAX_VALUES = 100_000

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Bins are log-scaled: 1/1024 wide near zero and 1/1024 of their value far from it.
_BIN_RESOLUTION = 1024


def exact_quantiles(
    rows: DataFrame,
    value: ColumnLike,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group that has values, with one column per entry of `quantiles`.

    For n sorted values, quantile q is linearly interpolated at the 0-based position q * (n - 1).
    Null and NaN values are ignored.
    """
    numeric_value = as_column(value).cast("double")
    binned_df = rows.filter(is_present(numeric_value)).select(
        (struct(*group_by) if group_by else lit(0)).alias("group"),
        floor(
            signum(numeric_value) * log1p(F.abs(numeric_value)) * _BIN_RESOLUTION
        ).alias("bin"),
        numeric_value.alias("value"),
    )
    target_bins_df = materialize(
        _find_quantile_bins(binned_df, list(quantiles.values()))
    )
    candidates_df = (
        lookup_join(
            binned_df,
            target_bins_df,
            ["group", "bin"],
            spread_by=["value"],
            how="inner",
        )
        .groupBy("group", "bin", "size", "before_bin", "value")
        .agg(count("*").alias("n"))
    )
    ranked_df = with_exclusive_prefix_sums(
        candidates_df, ["value"], {"before": "n"}, ["group", "bin"]
    )

    def value_at_rank(rank: Column) -> Column:
        first_rank = col("before_bin") + col("before")
        return F.max(
            when(rank.between(first_rank, first_rank + col("n") - 1), col("value"))
        )

    def interpolate_quantile(q: float) -> Column:
        position = (col("size") - 1) * q
        low = value_at_rank(floor(position))
        high = value_at_rank(ceil(position))
        return low + (high - low) * (position - floor(position))

    quantiles_df = ranked_df.groupBy("group", "size").agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
    return quantiles_df.select(
        *(col("group")[key].alias(key) for key in group_by), *quantiles
    )


def exact_median(
    rows: DataFrame, value: ColumnLike, direct_values: int = DIRECT_MEDIAN_MAX_VALUES
) -> float | None:
    """Return a column's median, averaging the middle two values; None if there are no values.

    Measurements usually have low cardinality, so one pass over the value counts is enough. Columns
    with more than `direct_values` distinct values fall back to `exact_quantiles`.
    """
    values_df = rows.select(as_column(value).alias("value"))
    value_counts_df = values_df.groupBy(
        nanvl("value", lit(None)).alias("value")
    ).count()
    distinct_count, median = (
        value_counts_df.limit(direct_values + 1)
        .agg(count("*"), percentile("value", 0.5, col("count")))
        .first()
    )
    if distinct_count <= direct_values:
        return median
    return (
        exact_quantiles(values_df, "value", {"median": 0.5})
        .agg(F.max("median"))
        .first()[0]
    )


def approximate_median(rows: DataFrame, value: ColumnLike) -> float | None:
    """Estimate the median in one pass with a quantile sketch; return None if there are no values."""
    numeric_value = nanvl(value, lit(None))
    return rows.agg(percentile_approx(numeric_value, 0.5, SKETCH_ACCURACY)).first()[0]


def _find_quantile_bins(binned_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the bins containing a target rank, with the group size and the preceding row count."""
    group_window = Window.partitionBy("group")
    histogram_df = binned_df.groupBy("group", "bin").agg(count("*").alias("n"))
    cumulative_df = histogram_df.withColumns(
        {
            "size": F.sum("n").over(group_window),
            "before_bin": F.sum("n").over(group_window.orderBy("bin")) - col("n"),
        }
    )

    def contains_target_rank(q: Column) -> Column:
        offset = (col("size") - 1) * q - col("before_bin")
        return (offset > -1) & (offset < col("n"))

    return cumulative_df.filter(
        exists(lit(list(quantiles)), contains_target_rank)
    ).drop("n")
