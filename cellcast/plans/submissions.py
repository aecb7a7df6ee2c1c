"""Queries that publish predictions as submission files and validate external submissions."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.jobs.submissions import publish, publish_aligned
from cellcast.models.blending import average_folds
from cellcast.operators.acceptance import acceptance_report, expected_order
from cellcast.operators.ranking import with_row_number
from cellcast.operators.target import fit_cell_hour_statistics, with_hour
from cellcast.sources.prediction_files import read_prediction_file
from cellcast.sources.tables import read_splits, read_table, read_test
from cellcast.storage import new_temp_path


def blend_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the members' stored test predictions, average across folds and publish if valid.

    Rows are returned even if validation fails, so that missing predictions can be identified.
    """
    predictions_df = average_folds(read_table(spark, data_dir, "member_test"))
    submission = publish(
        predictions_df, read_test(spark, data_dir), new_temp_path(spark, "submission")
    )
    return submission.lines.fillna(0, "folds_used").select(
        "row_id", "pos", "folds_used", "demand"
    )


def baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cell-hour mean as a prediction file and return its lines in order.

    It requires no model, so it serves as both a fallback submission and a benchmark for models.
    """
    train_df, test_df = read_splits(spark, data_dir)
    forecast_df = fit_cell_hour_statistics(train_df).attach(
        with_hour(test_df), mean="demand"
    )
    output_path = new_temp_path(spark, "submission")
    publish(
        forecast_df.select("row_id", "demand"), test_df, output_path
    ).require_accepted()
    return read_prediction_file(spark, output_path)


def submission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted file's row count, header and id order, and check for missing values."""
    lines_df = read_table(spark, data_dir, "submission_rows")
    return acceptance_report(
        read_table(spark, data_dir, "submission_files"),
        with_row_number(lines_df, ["line_no"], group_by=["submission_id"]),
        expected_order(read_test(spark, data_dir)),
    )


def align_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align submissions to one line per test row, in test order, and publish the complete ones."""
    lines_df = read_table(spark, data_dir, "submission_rows")
    return publish_aligned(
        lines_df, read_test(spark, data_dir), new_temp_path(spark, "aligned")
    )
