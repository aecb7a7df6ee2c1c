"""Day-ahead demand forecast for every known grid cell and 15-minute slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from cellcast.functions import geohash, times
from cellcast.functions.numbers import clip
from cellcast.models.ensemble import BOOSTED_A
from cellcast.models.examples import training_examples, vectorize
from cellcast.models.learners import Learner
from cellcast.operators.grid import with_grid_cell
from cellcast.operators.history import ROLLING_DAYS, with_slot
from cellcast.operators.splits import labelled, union_by_name
from cellcast.reports.errors import report_scores
from cellcast.storage import materialize, write_output

_KEY_COLUMNS = ["grid_cell", "slot"]

# Extra window partition keys for averaging past demand per cell, per hour and per 15-minute slot.
_SCOPES = {"cell": (), "hour": ("hour",), "slot": ("time_minutes",)}


def run_day_ahead(
    train_df: DataFrame,
    output_dir: str,
    day: int | None = None,
    learner: Learner = BOOSTED_A,
) -> DataFrame:
    """Write and return the `forecast` for `day`, which defaults to the latest observed day.

    The model is trained only on earlier days, each with features from the days preceding it.
    `baseline` is the cell's mean for that hour, falling back to its overall mean, and `actual` is
    the observed demand, if any. Only the `target_day=<day>` partition is overwritten.
    """
    demand_df = materialize(
        with_slot(with_grid_cell(labelled(train_df)))
        .dropna(subset="slot")
        .groupBy(*_KEY_COLUMNS, col("day_no").cast("bigint").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("demand").alias("total"))
        .withColumn("demand", col("total") / col("n"))
    )
    if day is None:
        day = demand_df.agg(F.max("day")).first()[0] or 0
    history_df = demand_df.filter(col("day") < day)
    slots = range(day * times.SLOTS_PER_DAY, (day + 1) * times.SLOTS_PER_DAY)
    cells_df = history_df.select("grid_cell").distinct()
    target_slots_df = cells_df.withColumn("day", lit(day)).withColumn(
        "slot", explode(lit(list(slots)))
    )

    features = _build_feature_columns()
    features_df = materialize(
        _with_time_columns(union_by_name([history_df, target_slots_df])).withColumns(
            features
        )
    )
    feature_names = ["day_of_week", "time_minutes", *features]
    model = learner.fit(training_examples(features_df, feature_names))
    vectors_df = vectorize(
        features_df.filter(col("day") == day),
        feature_names,
        [*_KEY_COLUMNS, "baseline"],
    )
    actuals_df = demand_df.filter(col("day") == day).select(
        *_KEY_COLUMNS, col("demand").alias("actual")
    )
    forecasts_df = model.transform(vectors_df).withColumn(
        "forecast", clip("prediction")
    )
    result_df = forecasts_df.select(*_KEY_COLUMNS, "forecast", "baseline").join(
        actuals_df, _KEY_COLUMNS, "left"
    )

    partition_path = f"{output_dir}/target_day={day}"
    write_output(result_df, partition_path)
    output_df = train_df.sparkSession.read.schema(result_df.schema).parquet(
        partition_path
    )
    report_scores(
        labelled(output_df.withColumnRenamed("actual", "demand")),
        "forecast",
        "baseline",
    )
    return output_df


def _with_time_columns(df: DataFrame) -> DataFrame:
    minutes = pmod("slot", lit(times.SLOTS_PER_DAY)) * times.SLOT_MINUTES
    return df.withColumns(
        {
            "row_id": xxhash64(*_KEY_COLUMNS),
            "day_of_week": times.day_of_week("day"),
            "time_minutes": minutes,
            "hour": floor(minutes / times.MINUTES_PER_HOUR),
        }
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build cell coordinates and point-in-time demand features that use only prior days."""
    coordinates = geohash.decode("grid_cell")
    features = {name: coordinates[name] for name in ("latitude", "longitude")}
    frame_starts = {
        **{f"{days}d": -days for days in (1, *ROLLING_DAYS)},
        "all": Window.unboundedPreceding,
    }
    for scope, partition_keys in _SCOPES.items():
        window = Window.partitionBy("grid_cell", *partition_keys).orderBy("day")
        for lookback, start in frame_starts.items():
            total, count = (
                F.sum(c).over(window.rangeBetween(start, -1)) for c in ("total", "n")
            )
            features[f"{scope}_mean_{lookback}"] = try_divide(total, count)
        features[f"{scope}_count"] = F.sum("n").over(
            window.rangeBetween(frame_starts["all"], -1)
        )
    return features | {
        "baseline": coalesce(features["hour_mean_all"], features["cell_mean_all"])
    }
