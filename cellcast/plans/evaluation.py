"""Metrics and error analysis for stored out-of-fold predictions and model-free baselines."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.models import blending
from cellcast.reports import baselines, errors
from cellcast.sources.tables import read_table, read_train


def _load_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "member_holdout")
    return blending.blend_held_out(predictions_df, read_train(spark, data_dir))


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 and score for each ensemble member and the blend, per fold and pooled."""
    member_columns = {
        name: blending.prediction_column(name) for name in blending.DEFAULT_WEIGHTS
    }
    return errors.score_table(
        _load_oof_predictions(spark, data_dir),
        {**member_columns, "blend": "prediction"},
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the blend's error by time of day, weekday, road type and weather."""
    return errors.error_breakdown(_load_oof_predictions(spark, data_dir))


def worst_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cells where a better forecast would improve the score most."""
    return errors.worst_cells(_load_oof_predictions(spark, data_dir))


def blend_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blend's calibration across demand levels."""
    return errors.calibration(_load_oof_predictions(spark, data_dir))


def blend_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights on out-of-fold predictions and report the gain over the fixed weights."""
    return blending.fit_weights(_load_oof_predictions(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing in-sample and out-of-fold demand encodings."""
    return baselines.leakage_audit(read_train(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cell-hour mean baseline and report its accuracy per day."""
    return baselines.daily_backtest(read_train(spark, data_dir))
