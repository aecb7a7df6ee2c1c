"""Data quality checks to run on the input before relying on features or scores."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.reports import quality
from cellcast.sources.tables import read_splits, read_table, read_train, table_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, coordinate range and time coverage, per split and overall."""
    table_names = ("traffic_train", "traffic_test")
    return quality.profile_splits(
        *(spark.read.parquet(table_path(data_dir, name)) for name in table_names)
    )


def sorted_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct raw values of each text column and count them per split."""
    return quality.distinct_values(*read_splits(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values the feature build would silently repair, so they can be fixed upstream."""
    return quality.find_observation_issues(*read_splits(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's rejected lines, duplicate ids and extra or missing columns."""
    return quality.audit_files(read_table(spark, data_dir, "traffic_csv"))


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each cell's 15-minute series, to gauge lag feature reliability."""
    return quality.slot_coverage(read_train(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test splits."""
    return quality.measure_drift(*read_splits(spark, data_dir))


def fallback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows by time of day and by the history available for their demand encodings."""
    return quality.fallback_coverage(*read_splits(spark, data_dir))


def approx_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active cells, for sizing lookup tables and detecting outages."""
    return quality.estimate_active_cells(read_train(spark, data_dir))
