"""Demand features derived from training labels: target encodings, lags and rolling means."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.jobs.features import build_history_tables
from cellcast.operators import areas, enrich, history, out_of_fold, target
from cellcast.operators.folds import fold_from_row_id
from cellcast.operators.splits import union_splits
from cellcast.schema import ROW_KEY
from cellcast.sources.tables import read_splits, read_combined_splits, read_train
from cellcast.storage import new_temp_path


def typical_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's coordinates and the mean training demand for its cell and hour.

    `history_rows` is the sample size. If it is zero, the forecast falls back to the global mean.
    """
    train_df, test_df = read_splits(spark, data_dir)
    forecast_df = target.fit_cell_hour_statistics(train_df).attach(
        target.with_hour(test_df), mean="geo_hour_demand_mean", count="history_rows"
    )
    return enrich.with_location(forecast_df).select(
        "row_id",
        "latitude",
        "longitude",
        "hour",
        "history_rows",
        "geo_hour_demand_mean",
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row with the mean, standard deviation and count of its cell's training demand."""
    cell_stats = target.GroupStatistics.fit(read_train(spark, data_dir), ["geohash"])
    encoded_df = cell_stats.attach(
        read_combined_splits(spark, data_dir), *target.CELL_FEATURES
    )
    return encoded_df.select(*ROW_KEY, *target.CELL_FEATURES)


def composite_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each row by cell and hour, falling back to the global training mean."""
    cell_hour_stats = target.fit_cell_hour_statistics(read_train(spark, data_dir))
    df = target.with_hour(read_combined_splits(spark, data_dir))
    return cell_hour_stats.attach(df, "geo_hour_demand_mean").select(
        *ROW_KEY, "geo_hour_demand_mean"
    )


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode road type and weather with their out-of-fold mean demand."""
    train_df, test_df = read_splits(spark, data_dir)
    train_folds_df = train_df.withColumn("fold", fold_from_row_id())
    encoded_df = out_of_fold.CategoryMeans.fit(train_folds_df).attach(
        union_splits(train_folds_df, test_df)
    )
    return encoded_df.select(*ROW_KEY, "fold", "road_type_te", "weather_te")


def oof_cell_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training row with out-of-fold cell and cell-hour demand statistics."""
    train_folds_df = read_train(spark, data_dir).withColumn("fold", fold_from_row_id())
    encoded_df = out_of_fold.with_out_of_fold_cell_statistics(train_folds_df)
    return encoded_df.select("row_id", "fold", *target.DEMAND_FEATURES)


def past_days_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time cell and cell-hour demand statistics from prior days only."""
    encoded_df = history.with_past_days(read_combined_splits(spark, data_dir))
    return encoded_df.select(
        *ROW_KEY, "cell_count", "cell_mean", "cell_hour_count", "cell_hour_mean"
    )


def area_backoff_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode test rows, backing off to shorter geohash prefixes until one has history."""
    train_df, test_df = read_splits(spark, data_dir)
    encoded_df = areas.with_area_backoff(test_df, train_df)
    return encoded_df.select("row_id", "prefix_length", "source_rows", "area_hour_mean")


def slot_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand in each row's cell lagged by one, two and three 15-minute slots."""
    lags = history.lags()
    return history.with_history(read_combined_splits(spark, data_dir), lags).select(
        *ROW_KEY, "slot", *lags
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean demand in each row's cell over the preceding three and seven days."""
    means = history.rolling_means()
    return history.with_history(read_combined_splits(spark, data_dir), means).select(
        *ROW_KEY, *means
    )


def rolling_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `rolling_means`, but restricted to the same 15-minute slot of each day."""
    means = history.same_slot_means()
    return history.with_history(read_combined_splits(spark, data_dir), means).select(
        *ROW_KEY, *means
    )


def build_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split's history feature table, then read both back and union them."""
    output_folder = build_history_tables(
        *read_splits(spark, data_dir), new_temp_path(spark, "history")
    )
    train_df, test_df = output_folder.read(spark)
    return union_splits(train_df, test_df).select("split", *train_df.columns)
