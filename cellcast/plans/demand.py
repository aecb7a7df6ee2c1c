"""Demand analysis queries over the training data."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.reports import demand
from cellcast.sources.tables import read_train


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and peak demand for each weekday and time of day."""
    return demand.weekly_profile(read_train(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's median and upper quantiles, which are more outlier-robust than its mean."""
    return demand.cell_quantiles(read_train(spark, data_dir))


def busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by demand for each day and time of day."""
    return demand.busiest_cells(read_train(spark, data_dir))


def road_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate demand by road type and weather, with totals."""
    return demand.road_weather_cube(read_train(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between demand, road attributes and temperature."""
    return demand.compute_correlations(read_train(spark, data_dir))


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of demand to its baseline for each weather type and temperature band."""
    return demand.weather_effect(read_train(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one hour during which a cell is continuously congested."""
    return demand.congestion_episodes(read_train(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand outliers per cell and hour, which may indicate an incident or a fault."""
    return demand.detect_outliers(read_train(spark, data_dir))
