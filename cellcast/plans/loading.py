"""Ingestion of raw files, late-arriving rows and corrections."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.jobs import feed, ingest
from cellcast.sources.tables import read_table, read_train
from cellcast.storage import new_temp_path

FEED_BATCHES = 3


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV lines as typed rows or rejects, and return each with its status."""
    lines_df = read_table(spark, data_dir, "traffic_csv")
    return ingest.ingest_lines(lines_df, new_temp_path(spark, "ingested")).drop(
        "line_text", "table"
    )


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches into a stored copy of the training table and return the result."""
    batches = feed.by_arrival(read_table(spark, data_dir, "traffic_feed"), FEED_BATCHES)
    return feed.merge_deliveries(
        read_train(spark, data_dir), batches, new_temp_path(spark, "merged")
    )


def refresh_cell_hour_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved cell-hour statistics before and after an incremental update from the feed."""
    state = feed.CellHourState(spark, new_temp_path(spark, "cell-hour-state"))
    state.initialize(read_train(spark, data_dir))
    before_df = state.read()
    state.update(read_table(spark, data_dir, "traffic_feed"))
    return feed.compare_states(before_df, state.read())
