"""Reports on demand by time, location, road type and weather."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    floor,
    get,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    stack,
    stddev_pop,
    stddev_samp,
    try_divide,
    try_multiply,
    when,
)

from cellcast.functions import exact_sums, moments, text, times
from cellcast.functions.numbers import nan_to_null
from cellcast.operators import history
from cellcast.operators.joins import lookup_join
from cellcast.operators.quantiles import exact_quantiles
from cellcast.operators.splits import labelled
from cellcast.operators.target import CELL_HOUR, summarize_demand, with_hour
from cellcast.schema import CATEGORY_COLUMNS, FLAG_COLUMNS
from cellcast.storage import literal_table, materialize

TOP_CELL_COUNT = 10
TEMPERATURE_BAND_WIDTH = 5
CONGESTION_THRESHOLD = 0.7
MIN_EPISODE_SLOTS = 4
OUTLIER_Z_THRESHOLD = 3.0

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _labelled_with_valid_hour(train_df: DataFrame) -> DataFrame:
    """Filter to labelled rows with a valid `clock` and add the `hour` column."""
    return with_hour(labelled(train_df).filter(times.is_valid_time("clock")))


def weekly_profile(train_df: DataFrame) -> DataFrame:
    """Compute row and cell counts and mean, exact median and p95 demand per weekday and time bin."""
    keys = {
        "day_of_week": times.day_of_week("day_no"),
        "time_bin": times.time_bin("hour"),
    }
    labelled_df = (
        _labelled_with_valid_hour(train_df).dropna(subset="day_no").withColumns(keys)
    )
    stats_df = labelled_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct("geohash").alias("cells"),
        avg("demand").alias("mean_demand"),
    )
    quantiles_df = exact_quantiles(
        labelled_df, "demand", {"median_demand": 0.5, "p95_demand": 0.95}, list(keys)
    )
    return stats_df.join(quantiles_df, list(keys))


def cell_quantiles(train_df: DataFrame) -> DataFrame:
    """Compute each cell's labelled row count and approximate `p50`, `p90` and `p99` demand."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "demand", list(probabilities.values()), QUANTILE_ACCURACY
    )
    by_cell = labelled(train_df).dropna(subset="geohash").groupBy("geohash")
    return by_cell.agg(
        count("*").alias("row_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def busiest_cells(train_df: DataFrame, top_n: int = TOP_CELL_COUNT) -> DataFrame:
    """Return the `top_n` cells by mean demand for each day and time bin.

    Spark applies the rank limit before the shuffle too, so no task receives a whole day's cells.
    """
    cell_stats_df = (
        _labelled_with_valid_hour(train_df)
        .dropna(subset=["geohash", "day_no"])
        .groupBy("day_no", times.time_bin("hour").alias("time_bin"), "geohash")
        .agg(
            count("*").alias("row_count"),
            exact_sums.average("demand").alias("mean_demand"),
        )
    )
    rank_window = Window.partitionBy("day_no", "time_bin").orderBy(
        desc("mean_demand"), desc("row_count"), "geohash"
    )
    ranked_df = cell_stats_df.withColumn("pos", row_number().over(rank_window)).filter(
        col("pos") <= top_n
    )
    return ranked_df.select(
        "day_no", "time_bin", "pos", "geohash", "row_count", "mean_demand"
    )


def road_weather_cube(train_df: DataFrame) -> DataFrame:
    """Aggregate demand over a cube of road type and weather. `*` marks a rolled-up dimension."""
    raw_stats_df = summarize_demand(train_df, CATEGORY_COLUMNS)
    normalized_df = raw_stats_df.withColumns(
        {column: text.normalize_category(column) for column in CATEGORY_COLUMNS}
    )
    level_names = lit(["pair", "road_type", "weather", "all"])
    cube_df = normalized_df.cube(*CATEGORY_COLUMNS).agg(
        grouping_id().alias("id"), *moments.merge_aggregates()
    )
    return cube_df.fillna("*", CATEGORY_COLUMNS).select(
        get(level_names, col("id").cast("int")).alias("level"),
        *CATEGORY_COLUMNS,
        col("n").alias("row_count"),
        moments.mean().alias("mean_demand"),
        moments.deviation().alias("std_demand"),
    )


def compute_correlations(train_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of demand, lanes, temperature and the two flags.

    Missing values are dropped pairwise. The correlation is null if either variable is constant
    over the remaining rows.
    """
    variables = {
        "demand": nan_to_null("demand"),
        "lanes": col("lanes"),
        "temperature": text.parse_number("temperature"),
        **{column: text.parse_binary_flag(column) for column in FLAG_COLUMNS},
    }
    pairs = [list(pair) for pair in combinations(sorted(variables), 2)]
    numeric_df = train_df.select(
        *(value.cast("double").alias(name) for name, value in variables.items())
    )
    stack_args = (
        arg for index, (a, b) in enumerate(pairs) for arg in (lit(index), a, b)
    )
    stacked_df = numeric_df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y")
    )

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations_df = (
        stacked_df.dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("row_count"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
    records = [(index, *pair) for index, pair in enumerate(pairs)]
    schema = "pair int, variable_a string, variable_b string"
    pair_names_df = literal_table(train_df.sparkSession, records, schema)
    return (
        pair_names_df.join(broadcast(correlations_df), "pair", "left")
        .fillna(0, "row_count")
        .drop("pair")
    )


def weather_effect(
    train_df: DataFrame, band_width: int = TEMPERATURE_BAND_WIDTH
) -> DataFrame:
    """Compute demand lift over the cell-hour mean for each weather and temperature band.

    The cell-hour baseline controls for where and when each weather condition occurs.
    """
    keys = ["weather", "band_from"]
    band_from = try_multiply(
        floor(text.parse_number("temperature") / band_width), lit(band_width)
    )
    group_stats_df = (
        _labelled_with_valid_hour(train_df)
        .dropna(subset="geohash")
        .withColumns(
            {"weather": text.normalize_category("weather"), "band_from": band_from}
        )
        .groupBy(*CELL_HOUR, *keys)
        .agg(count("*").alias("n"), F.sum("demand").alias("total"))
    )
    cell_hour_window = Window.partitionBy(*CELL_HOUR)
    cell_hour_mean = F.sum("total").over(cell_hour_window) / F.sum("n").over(
        cell_hour_window
    )
    effects_df = (
        group_stats_df.withColumn("usual_total", cell_hour_mean * col("n"))
        .dropna(subset="band_from")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("row_count"),
            (F.sum("total") / F.sum("n")).alias("mean_demand"),
            (F.sum("usual_total") / F.sum("n")).alias("usual_demand"),
        )
    )
    return effects_df.withColumn("lift", try_divide("mean_demand", "usual_demand"))


def congestion_episodes(
    train_df: DataFrame,
    threshold: float = CONGESTION_THRESHOLD,
    min_slots: int = MIN_EPISODE_SLOTS,
) -> DataFrame:
    """Find each cell's runs of `min_slots` or more consecutive slots with demand >= `threshold`."""
    series_df = history.slot_series(labelled(train_df), exact_sums.average)
    congested_df = series_df.filter(col("slot_demand") >= threshold)
    # Gaps and islands: slot minus row number is constant within a run of consecutive slots.
    run_id = col("slot") - row_number().over(history.cell_timeline())
    by_run = congested_df.withColumn("run", run_id).groupBy("geohash", "run")
    episodes_df = by_run.agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        count("*").alias("slots"),
        avg("slot_demand").alias("mean_demand"),
        F.max("slot_demand").alias("peak_demand"),
    )
    return episodes_df.filter(col("slots") >= min_slots).drop("run")


def detect_outliers(
    train_df: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return the rows more than `z_threshold` standard deviations from their cell-hour mean."""
    labelled_df = (
        _labelled_with_valid_hour(train_df)
        .dropna(subset="geohash")
        .select("row_id", *CELL_HOUR, "demand")
    )
    stats_df = labelled_df.groupBy(*CELL_HOUR).agg(
        avg("demand").alias("usual_demand"),
        stddev_samp("demand").alias("deviation"),
        F.min("demand").alias("lowest"),
        F.max("demand").alias("highest"),
    )

    def z_score(column: str) -> Column:
        return try_divide(col(column) - col("usual_demand"), "deviation")

    # A group has outliers only if its min or max is one, so pre-filter to keep the join small.
    has_outlier = (z_score("lowest") < -z_threshold) | (
        z_score("highest") > z_threshold
    )
    outlier_groups_df = materialize(
        stats_df.filter((col("lowest") < col("highest")) & has_outlier)
    )
    return (
        lookup_join(labelled_df, outlier_groups_df, CELL_HOUR, how="inner")
        .select(
            *labelled_df.columns, "usual_demand", z_score("demand").alias("z_score")
        )
        .filter(F.abs("z_score") > z_threshold)
    )
