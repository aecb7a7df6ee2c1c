"""Target encoding: per-group statistics of training demand, joined to each row as features.

The statistics include each training row's own label. See `cellcast.operators.out_of_fold` for
variants that avoid this target leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from cellcast.functions import moments, times
from cellcast.functions.numbers import double
from cellcast.operators.joins import lookup_join
from cellcast.operators.splits import labelled
from cellcast.storage import materialize

CELL_HOUR = ("geohash", "hour")
CELL_FEATURES = ("geohash_demand_mean", "geohash_demand_std", "geohash_count")
DEMAND_FEATURES = (*CELL_FEATURES, "geo_hour_demand_mean")


def with_hour(df: DataFrame) -> DataFrame:
    """Add `hour`, parsed from `clock`. It is null if `clock` is invalid."""
    return df.withColumn("hour", times.hour("clock"))


def summarize_demand(
    df: DataFrame, keys: Sequence[str], label: str = "demand"
) -> DataFrame:
    """Summarize labelled demand per group (see `functions.moments`), including null keys."""
    return labelled(df, label).groupBy(*keys).agg(*moments.summary_aggregates(label))


def compute_global_statistics(
    summaries_df: DataFrame,
) -> tuple[float | None, float | None]:
    """Merge per-group summaries into the global mean and sample standard deviation."""
    merged_df = summaries_df.agg(*moments.merge_aggregates())
    return tuple(merged_df.select(moments.mean(), moments.deviation()).first())


@dataclass(frozen=True)
class GroupStatistics:
    """Training demand statistics per group of key columns and over all labelled rows."""

    keys: tuple[str, ...]
    summaries: DataFrame
    global_mean: float | None
    global_std: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, keys: Sequence[str], label: str = "demand"
    ) -> Self:
        """Fit group and global statistics in one pass. Rows with a null key only count globally."""
        summaries_df = materialize(summarize_demand(train_df, keys, label))
        return cls(
            tuple(keys),
            summaries_df.dropna(subset=list(keys)),
            *compute_global_statistics(summaries_df),
        )

    def attach(
        self, df: DataFrame, mean: str, std: str | None = None, count: str | None = None
    ) -> DataFrame:
        """Add the statistics of each row's group under the given column names.

        Each statistic falls back independently to its global value, or to 0 for the count. A
        single-row group therefore keeps its own mean but uses the global standard deviation.
        """
        statistics = {
            mean: (moments.mean(), double(self.global_mean)),
            std: (moments.deviation(), double(self.global_std)),
            count: (col("n"), lit(0)),
        }
        statistics.pop(None, None)
        group_stat_exprs = (
            value.alias(name) for name, (value, _) in statistics.items()
        )
        lookup_df = self.summaries.select(
            *self.keys, *group_stat_exprs, col("n").alias("_rows")
        )
        joined_df = lookup_join(df, lookup_df, self.keys, counts="_rows").drop("_rows")
        return joined_df.withColumns(
            {
                name: coalesce(name, fallback)
                for name, (_, fallback) in statistics.items()
            }
        )


def fit_cell_hour_statistics(train_df: DataFrame) -> GroupStatistics:
    """Fit demand statistics per cell and hour of day, which serve as the baseline forecast."""
    return GroupStatistics.fit(with_hour(train_df), CELL_HOUR)


def nest_hourly_summaries(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge hourly summaries into one per key, with an `hour_means` map of at most 24 entries."""
    entry = when(isnotnull("hour"), struct("hour", moments.mean()))
    hour_means = map_from_entries(collect_list(entry))
    return hourly_df.groupBy(*keys).agg(
        *moments.merge_aggregates(), hour_means.alias("hour_means")
    )


def join_nested_statistics(
    df: DataFrame, cells_df: DataFrame, keys: Sequence[str], mean: Column, std: Column
) -> DataFrame:
    """Add `DEMAND_FEATURES` from `nest_hourly_summaries` output, falling back to `mean` and `std`."""
    statistics_df = cells_df.select(
        *keys,
        moments.mean().alias("geohash_demand_mean"),
        moments.deviation().alias("geohash_demand_std"),
        col("n").alias("geohash_count"),
        col("hour_means").alias("_hour_means"),
    )
    hour_mean = try_element_at("_hour_means", times.hour("clock"))
    feature_exprs = {
        "geohash_demand_mean": coalesce("geohash_demand_mean", mean),
        "geohash_demand_std": coalesce("geohash_demand_std", std),
        "geohash_count": coalesce("geohash_count", lit(0)),
        "geo_hour_demand_mean": coalesce(hour_mean, mean),
    }
    joined_df = lookup_join(df, statistics_df, keys, counts="geohash_count")
    return joined_df.withColumns(feature_exprs).drop("_hour_means")


@dataclass(frozen=True)
class CellStatistics:
    """Training demand statistics per cell and per (cell, hour), stored in one table.

    Hourly means are nested in each cell's row, so attaching them takes one join instead of two.
    """

    cells: DataFrame
    global_mean: float | None
    global_std: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit all statistics in one pass over the labelled rows."""
        hourly_df = summarize_demand(with_hour(train_df), CELL_HOUR)
        cells_df = materialize(nest_hourly_summaries(hourly_df, ["geohash"]))
        return cls(
            cells_df.filter(isnotnull("geohash")), *compute_global_statistics(cells_df)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `DEMAND_FEATURES`. Unseen hours fall back to the global mean, not the cell mean."""
        fallbacks = double(self.global_mean), double(self.global_std)
        return join_nested_statistics(df, self.cells, ["geohash"], *fallbacks)
