"""Leakage-free evaluation of group-mean demand baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from cellcast.functions import metrics, moments
from cellcast.operators import history
from cellcast.operators.folds import NUM_FOLDS, fold_from_row_id
from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_exclusive_prefix_sums
from cellcast.operators.splits import labelled, union_by_name
from cellcast.operators.target import CELL_HOUR, summarize_demand, with_hour
from cellcast.storage import literal_table, materialize

ENCODING_KEYS = {"cell": ("geohash",), "cell_hour": CELL_HOUR}


def leakage_audit(train_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Compute the in-sample and out-of-fold R2 of each demand encoding.

    The difference shows how much target leakage inflates a validation score. `lone_rows` counts
    rows in singleton groups, whose in-sample encoding equals their label. All rows in a group and
    fold share one prediction, so errors are derived from aggregates and the input is scanned once.
    """
    train_folds_df = with_hour(train_df).withColumn("fold", fold_from_row_id(num_folds))
    stats_df = materialize(summarize_demand(train_folds_df, [*CELL_HOUR, "fold"]))
    fallback_df = _compute_fallback_means(stats_df)
    return union_by_name(
        _audit_encoding(name, keys, stats_df, fallback_df)
        for name, keys in ENCODING_KEYS.items()
    )


def _compute_fallback_means(stats_df: DataFrame) -> DataFrame:
    """Return one row per fold with the global and the out-of-fold mean demand."""
    fold_stats = stats_df.groupBy("fold").agg(*moments.merge_aggregates()).collect()

    def mean_excluding_fold(fold: int | None) -> float | None:
        included = [row for row in fold_stats if row.fold != fold]
        return (
            sum(row.total for row in included) / sum(row.n for row in included)
            if included
            else None
        )

    means = [
        (row.fold, mean_excluding_fold(None), mean_excluding_fold(row.fold))
        for row in fold_stats
    ]
    return literal_table(
        stats_df.sparkSession, means, "fold int, overall double, others double"
    )


def _audit_encoding(
    name: str, keys: Sequence[str], stats_df: DataFrame, fallback_df: DataFrame
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    group_sums = {
        f"group_{stat}": when(keys_not_null, F.sum(stat).over(group_window))
        for stat in ("n", "total")
    }
    fold_stats_df = (
        stats_df.groupBy(*keys, "fold")
        .agg(*moments.merge_aggregates())
        .withColumns(group_sums)
        .join(broadcast(fallback_df), "fold")
    )
    in_sample_mean = coalesce(col("group_total") / col("group_n"), "overall")
    oof_mean = coalesce(expr("try_divide(group_total - total, group_n - n)"), "others")
    totals_df = fold_stats_df.agg(
        *moments.merge_aggregates(),
        count_if(col("group_n") == 1).alias("lone_rows"),
        F.sum(moments.sum_squared_errors(in_sample_mean)).alias("in_sample"),
        F.sum(moments.sum_squared_errors(oof_mean)).alias("out_of_fold"),
    )
    return totals_df.select(
        lit(name).alias("encoding"),
        col("n").alias("row_count"),
        "lone_rows",
        *(
            metrics.r2_from_sums(col("n"), col(sse_column), col("m2")).alias(
                f"r2_{sse_column}"
            )
            for sse_column in ("in_sample", "out_of_fold")
        ),
    )


def daily_backtest(train_df: DataFrame) -> DataFrame:
    """Run a walk-forward backtest of the cell-hour mean, forecasting each day from prior days.

    `fallback_rows` counts rows with no cell-hour history, which use the global mean of prior days.
    The first day has no history and is excluded.
    """
    labelled_df = labelled(train_df).dropna(subset="day_no")
    daily_df = summarize_demand(labelled_df, ["day_no"]).withColumnsRenamed(
        {"n": "rows", "total": "sum"}
    )
    prior_totals_df = with_exclusive_prefix_sums(
        daily_df, ["day_no"], {"n": "rows", "total": "sum"}
    )
    fallback_df = prior_totals_df.filter("n > 0").select(
        "day_no", moments.mean().alias("overall_mean")
    )
    backtest_df = lookup_join(
        history.with_past_days(labelled_df), fallback_df, ["day_no"], how="inner"
    )
    forecast = coalesce("cell_hour_mean", "overall_mean")
    return backtest_df.groupBy("day_no").agg(
        count("*").alias("row_count"),
        count_if(isnull("cell_hour_mean")).alias("fallback_rows"),
        metrics.mean_absolute_error("demand", forecast).alias("mae"),
        metrics.r2("demand", forecast).alias("r2"),
    )
