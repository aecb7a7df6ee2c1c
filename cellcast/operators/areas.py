"""Demand aggregates over nested geohash areas.

Observations are pre-aggregated per grid cell and hour before being exploded to their enclosing
areas, so each zoom level costs a pass over the aggregates rather than the raw observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from cellcast.functions import exact_sums, geohash, moments
from cellcast.functions.columns import ColumnLike
from cellcast.functions.numbers import double
from cellcast.operators.joins import lookup_join
from cellcast.operators.splits import labelled
from cellcast.operators.target import with_hour
from cellcast.storage import materialize


def area_rollup(train_df: DataFrame, min_prefix_length: int = 3) -> DataFrame:
    """Return one row per area at every zoom level from `min_prefix_length` down to the grid cell.

    `peak_hour` is the hour with the highest mean demand; ties go to the earliest hour. Demand is
    summed as decimals so that floating-point rounding cannot break a tie.
    """
    hourly_df = _roll_up_to_areas(
        _aggregate_finest_hourly(train_df, exact_sums.to_decimal("demand")),
        min_prefix_length,
    )
    peak_sort_key = when(isnotnull("hour"), struct(moments.mean(), -col("hour")))
    areas_df = hourly_df.groupBy("area").agg(
        F.sum("n").alias("row_count"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean_demand"),
        F.max("highest").cast("double").alias("max_demand"),
        max_by("hour", peak_sort_key).alias("peak_hour"),
    )
    decoded_df = areas_df.withColumns(
        {"prefix_length": length("area"), **geohash.decode("area")}
    )
    return decoded_df.select(
        "area", "prefix_length", "latitude", "longitude", *areas_df.columns[1:]
    )


def with_area_backoff(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the mean training demand of the smallest enclosing area with data for the row's hour.

    `prefix_length` is the zoom level used, `source_rows` is the number of training rows at that
    level and `area_hour_mean` is their mean. Level 0, the fallback, uses all labelled training rows.
    """
    cell_hourly_df = materialize(_aggregate_finest_hourly(train_df))
    total_rows, total_demand = cell_hourly_df.agg(F.sum("n"), F.sum("total")).first()

    join_keys = ["_finest", "hour"]
    keyed_df = _with_hour_and_finest_area(df)
    candidates_df = (
        keyed_df.select(*join_keys)
        .distinct()
        .withColumn("area", explode(geohash.geohash_prefixes("_finest")))
    )
    matched_df = lookup_join(
        candidates_df,
        _roll_up_to_areas(cell_hourly_df, 1),
        ["area", "hour"],
        spread_by=["_finest"],
        how="inner",
    )
    prefix_length = length("area")
    smallest_area_df = matched_df.groupBy(*join_keys).agg(
        F.max(prefix_length).alias("prefix_length"),
        max_by("n", prefix_length).alias("source_rows"),
        max_by(moments.mean(), prefix_length).alias("area_hour_mean"),
    )
    fallbacks = {
        "prefix_length": lit(0),
        "source_rows": lit(total_rows or 0),
        "area_hour_mean": double(total_demand / total_rows if total_rows else None),
    }
    joined_df = lookup_join(keyed_df, materialize(smallest_area_df), join_keys).drop(
        "_finest"
    )
    return joined_df.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def _with_hour_and_finest_area(df: DataFrame) -> DataFrame:
    return with_hour(df).withColumn("_finest", geohash.truncate_to_grid("geohash"))


def _aggregate_finest_hourly(
    train_df: DataFrame, sum_column: ColumnLike = "demand"
) -> DataFrame:
    return (
        _with_hour_and_finest_area(labelled(train_df))
        .groupBy("_finest", "hour")
        .agg(
            count("*").alias("n"),
            F.sum(sum_column).alias("total"),
            F.max("demand").alias("highest"),
        )
    )


def _roll_up_to_areas(cell_hourly_df: DataFrame, min_prefix_length: int) -> DataFrame:
    return (
        cell_hourly_df.withColumn(
            "area", explode(geohash.geohash_prefixes("_finest", min_prefix_length))
        )
        .groupBy("area", "hour")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.max("highest").alias("highest"),
        )
    )
