"""Split conformal prediction intervals, calibrated on holdout residuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, when

from cellcast.functions.numbers import clip, double
from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_row_number
from cellcast.storage import materialize

COVERAGE_PERCENT = 90


def with_prediction_intervals(
    predictions_df: DataFrame,
    holdout_df: DataFrame,
    coverage_percent: int = COVERAGE_PERCENT,
) -> DataFrame:
    """Add an interval around each `prediction` with `coverage_percent` coverage of true demand.

    `holdout_df` contains `prediction` and `demand` for rows excluded from training. A row's
    calibration `pool` is the holdout rows of its `cell` if there are enough for the requested
    coverage, and `all` holdout rows otherwise. Of the pool's n absolute residuals (`pool_rows`),
    `margin` is the one at rank ceil((n + 1) * coverage_percent / 100), or null if there is no such
    rank.
    """
    residual = F.abs(clip("prediction") - col("demand")).alias("margin")
    residuals_df = materialize(holdout_df.select("geohash", "row_id", residual))
    sort_keys = ["margin", "row_id"]

    def quantile_rank(row_count: Column) -> Column:
        return ceil((row_count.cast("long") + 1) * coverage_percent / 100)

    total_rows = residuals_df.count()
    quantile_df = with_row_number(residuals_df.select(*sort_keys), sort_keys).filter(
        col("pos") == quantile_rank(lit(total_rows))
    )
    global_margin = quantile_df.agg(F.max("margin")).first()[0]

    pool_size = col("pool_rows")
    cell_counts_df = (
        residuals_df.dropna(subset="geohash")
        .groupBy("geohash")
        .agg(count("*").alias("pool_rows"))
    )
    pools_df = materialize(cell_counts_df.filter(quantile_rank(pool_size) <= pool_size))
    pooled_df = lookup_join(
        residuals_df, pools_df, ["geohash"], how="inner", counts="pool_rows"
    )
    margins_df = with_row_number(pooled_df, sort_keys, ["geohash"]).filter(
        col("pos") == quantile_rank(pool_size)
    )
    lookup_df = materialize(margins_df.select("geohash", "pool_rows", "margin"))
    calibrated_df = lookup_join(
        predictions_df, lookup_df, ["geohash"], counts="pool_rows"
    ).withColumns(
        {
            "pool": when(pool_size.isNull(), "all").otherwise("cell"),
            "pool_rows": coalesce(pool_size, lit(total_rows)),
            "margin": coalesce("margin", double(global_margin)),
        }
    )
    prediction = col("prediction")
    margin = col("margin")
    bounds = {
        "lower_bound": clip(prediction - margin),
        "upper_bound": clip(prediction + margin),
    }
    return calibrated_df.withColumns(bounds)
