"""Queries for the end-to-end feature build and its individual steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellcast.features import layout, state
from cellcast.features.encoder import FeatureEncoder
from cellcast.functions.text import parse_number
from cellcast.jobs.features import run_feature_build
from cellcast.operators import enrich, quantiles
from cellcast.operators.categories import (
    INDICATOR_ARRAYS,
    CategoryEncoder,
    InteractionEncoder,
    distinct_category_combinations,
)
from cellcast.operators.splits import separate_splits, union_splits
from cellcast.operators.target import DEMAND_FEATURES
from cellcast.reports.quality import summarize_features
from cellcast.schema import FLAG_COLUMNS, ROW_KEY
from cellcast.sources.tables import (
    read_splits,
    read_combined_splits,
    read_table,
    read_train,
    table_path,
)
from cellcast.storage import new_temp_path

logger = logging.getLogger(__name__)


def build_features(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Run the feature build, then read both output tables back and union them.

    The one-hot columns, whose number depends on the data, are packed into two arrays.
    """
    input_paths = (
        table_path(data_dir, name) for name in ("traffic_train", "traffic_test")
    )
    build_result = run_feature_build(
        spark, *input_paths, new_temp_path(spark, "features"), file_format
    )
    features_df = union_splits(*build_result.folder.read(spark))
    packed_df = build_result.encoder.context.categories.pack_indicator_columns(
        features_df
    )
    return packed_df.select(
        "split", *layout.LEADING_TYPES, *INDICATOR_ARRAYS, *layout.TRAILING_TYPES
    )


def features_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_features` with gzipped CSV output. The round trip must be lossless."""
    return build_features(spark, data_dir, file_format="csv.gz")


def _load_model_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    encoder = FeatureEncoder.fit(*read_splits(spark, data_dir))
    features_df = encoder.transform(read_combined_splits(spark, data_dir))
    feature_names = layout.select_feature_columns(*separate_splits(features_df))
    logger.info("%d features: %s", len(feature_names), ", ".join(feature_names))
    return features_df, feature_names


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's `label` and unscaled `features` in model order, keeping missing values."""
    features_df, feature_names = _load_model_features(spark, data_dir)
    feature_vector = layout.feature_array(features_df, feature_names)
    return features_df.select(
        *ROW_KEY, col("demand").alias("label"), feature_vector.alias("features")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model feature's position, missing-value count and range per split."""
    return summarize_features(*_load_model_features(spark, data_dir))


def _save_and_reload_encoder(spark: SparkSession, data_dir: str) -> FeatureEncoder:
    state_dir = new_temp_path(spark, "encoder-state")
    state.save_encoder(FeatureEncoder.fit(*read_splits(spark, data_dir)), state_dir)
    return state.load_encoder(spark, state_dir)


def encoder_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted encoder state, reload it and list its contents."""
    return state.list_state(_save_and_reload_encoder(spark, data_dir))


def encode_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the deduplicated feed deliveries using only the saved encoder state."""
    feed_df = read_table(spark, data_dir, "traffic_feed")
    deliveries_df = feed_df.drop("received_at", "demand").distinct()
    encoder = _save_and_reload_encoder(spark, data_dir)
    return encoder.transform(deliveries_df, packed=True).select(
        *("delivery_id", "row_id", "temperature", "day_sin", "day_cos"),
        *("road_type_le", "weather_le", "road_weather_le"),
        *INDICATOR_ARRAYS,
        *DEMAND_FEATURES,
    )


def geohash_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row's geohash into its bounding-box centre, error margins and precision."""
    location_df = enrich.with_location(read_combined_splits(spark, data_dir))
    bbox_columns = ("latitude", "longitude", "lat_err", "lon_err")
    return location_df.select(*ROW_KEY, *bbox_columns, "geohash_precision")


def time_of_day_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's `clock` into numeric time fields and a time-of-day bin."""
    time_df = enrich.with_time_of_day(read_combined_splits(spark, data_dir))
    return time_df.select(
        *ROW_KEY, "hour", "minute", "second", "time_minutes", "time_bin"
    )


def cyclical_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the time fields as sine/cosine pairs, so that 23:45 is close to midnight."""
    df = read_combined_splits(spark, data_dir)
    encoded_df = enrich.with_time_cycles(
        enrich.with_time_of_day(df), enrich.fit_day_period(df)
    )
    return encoded_df.select(*ROW_KEY, "day_of_week", *enrich.CYCLE_COLUMNS)


def binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the large-vehicle and landmark flags as 1 or 0."""
    return enrich.with_flags(read_combined_splits(spark, data_dir)).select(
        *ROW_KEY, *FLAG_COLUMNS
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and label-encode road type and weather, using the same codes for both splits."""
    df = read_combined_splits(spark, data_dir)
    encoded_df = CategoryEncoder.fit(distinct_category_combinations(df)).with_codes(df)
    return encoded_df.select(
        *ROW_KEY, "road_type_raw", "weather_raw", "road_type_le", "weather_le"
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, named: bool = False
) -> DataFrame:
    """One-hot encode road type and weather as two arrays, or as separate columns if `named`."""
    df = read_combined_splits(spark, data_dir)
    encoder = CategoryEncoder.fit(distinct_category_combinations(df))
    code_columns = ("road_type_le", "weather_le")
    add_indicators = (
        encoder.with_indicator_columns if named else encoder.with_indicator_arrays
    )
    return add_indicators(encoder.with_codes(df).select(*ROW_KEY, *code_columns)).drop(
        *code_columns
    )


def interaction_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each observed road type and weather pair to capture their interaction."""
    df = read_combined_splits(spark, data_dir)
    combinations_df = distinct_category_combinations(df)
    category_encoder = CategoryEncoder.fit(combinations_df)
    interaction_encoder = InteractionEncoder.fit(
        category_encoder.with_codes(combinations_df)
    )
    encoded_df = interaction_encoder.with_code(category_encoder.with_codes(df))
    return encoded_df.select(*ROW_KEY, "road_weather_interaction", "road_weather_le")


def _impute_temperatures(df: DataFrame, fill_value: float | None) -> DataFrame:
    imputed_df = enrich.impute_numeric(
        df, "temperature", fill_value, marker="was_filled"
    )
    return imputed_df.select(*ROW_KEY, "temperature", "was_filled")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse temperatures, imputing missing or invalid values with the exact training median."""
    median = quantiles.exact_median(
        read_train(spark, data_dir), parse_number("temperature")
    )
    return _impute_temperatures(read_combined_splits(spark, data_dir), median)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `median_impute`, but with an approximate median that always takes a single pass."""
    median = quantiles.approximate_median(
        read_train(spark, data_dir), parse_number("temperature")
    )
    return _impute_temperatures(read_combined_splits(spark, data_dir), median)
