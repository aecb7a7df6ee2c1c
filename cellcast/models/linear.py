"""Linear models: a baseline for the ensemble and a short-horizon autoregressive forecast."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, posexplode, struct

from cellcast.concurrency import run_concurrently
from cellcast.functions.numbers import clip
from cellcast.functions.text import parse_number
from cellcast.models.least_squares import LinearModel, fit_linear, fit_linear_per_fold
from cellcast.operators import history
from cellcast.operators.enrich import impute_numeric, with_flags
from cellcast.operators.folds import NUM_FOLDS, fold_from_row_id
from cellcast.operators.quantiles import exact_median
from cellcast.operators.splits import labelled, union_splits
from cellcast.operators.target import CellStatistics
from cellcast.storage import materialize

BASELINE_PREDICTORS = (
    "geohash_demand_mean",
    "geo_hour_demand_mean",
    "temperature",
    "large_vehicles",
    "landmarks",
)

# Eight 15-minute slots, for a two-hour horizon.
FORECAST_STEPS = 8


def linear_baseline(
    train_df: DataFrame, test_df: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Predict with a linear model on `BASELINE_PREDICTORS`, using the ensemble's k-fold scheme.

    Labelled training rows get their unclipped out-of-fold `prediction`. Test rows get the clipped
    mean prediction of all fold models.
    """
    fit_median = partial(exact_median, train_df, parse_number("temperature"))
    fit_cell_stats = partial(CellStatistics.fit, train_df)
    median_temperature, cell_stats = run_concurrently(
        train_df.sparkSession, [fit_median, fit_cell_stats]
    )

    def with_predictors(df: DataFrame) -> DataFrame:
        # If every temperature is missing, the predictor is constant and the fill value is irrelevant.
        return impute_numeric(
            with_flags(cell_stats.attach(df)), "temperature", median_temperature or 0.0
        )

    examples_df = with_predictors(labelled(train_df)).withColumn(
        "fold", fold_from_row_id(num_folds)
    )
    models = list(
        fit_linear_per_fold(
            examples_df, BASELINE_PREDICTORS, "demand", num_folds
        ).values()
    )
    fold_predictions = array(*(model.predict(BASELINE_PREDICTORS) for model in models))
    mean_prediction = LinearModel.average(models).predict(BASELINE_PREDICTORS)
    return union_splits(
        examples_df.withColumn("prediction", get(fold_predictions, col("fold") - 1)),
        with_predictors(test_df).withColumn("prediction", clip(mean_prediction)),
    )


def recursive_forecast(train_df: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Forecast `steps` slots ahead per cell, using one autoregressive model for all cells.

    Each cell starts from its latest three consecutive observed slots. Each clipped `forecast` is
    then used as a lag for the next step. The recursion is unrolled into columns, so it needs no
    additional pass over the data.
    """
    lags = history.lags()
    series_df = (
        history.slot_series(labelled(train_df))
        .withColumns(lags)
        .drop("readings", "_rows")
    )
    input_columns = ["slot_demand", *lags][:-1]
    complete_df = materialize(series_df.dropna(subset=input_columns))
    model = fit_linear(complete_df, list(lags), "slot_demand")

    latest = F.max(struct("slot", *input_columns)).alias("origin")
    forecasts_df = (
        complete_df.groupBy("geohash").agg(latest).select("geohash", "origin.*")
    )
    step_columns = [f"step_{step}" for step in range(1, steps + 1)]
    for name in step_columns:
        forecasts_df = forecasts_df.withColumn(name, clip(model.predict(input_columns)))
        input_columns = [name, *input_columns[:-1]]

    step = col("index") + 1
    exploded_df = forecasts_df.select(
        "*", posexplode(array(*step_columns)).alias("index", "forecast")
    )
    return exploded_df.select(
        "geohash", step.alias("step"), (col("slot") + step).alias("slot"), "forecast"
    )
