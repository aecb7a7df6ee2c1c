"""Tests for report edge cases (ties, thresholds, empty input) against hand-computed results."""

from cellcast.operators.areas import area_rollup
from cellcast.reports.demand import busiest_cells, congestion_episodes
from cellcast.reports.quality import measure_drift
from tests.builders import make_df
from tests.support import assert_same_rows, values


def test_mean_of_three_readings_at_threshold_counts_as_congested(spark):
    rows = [{"clock": f"8:{minute}", "demand": 0.7} for minute in (0, 15, 30, 45)] * 3
    assert_same_rows(
        congestion_episodes(make_df(spark, rows)), [("tdr000", 128, 131, 4, 0.7, 0.7)]
    )


def test_busiest_cells_breaks_ties_by_highest_reading_count(spark):
    rows = [{"geohash": "a", "demand": 0.7}] + [{"geohash": "b", "demand": 0.7}] * 3
    expected = [
        (1, "morning_rush", 1, "b", 3, 0.7),
        (1, "morning_rush", 2, "a", 1, 0.7),
    ]
    assert_same_rows(busiest_cells(make_df(spark, rows)), expected)


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    rows = [{"clock": "7:00", "demand": 0.7}] * 3 + [{"clock": "9:00", "demand": 0.7}]
    peak_hours = values(area_rollup(make_df(spark, rows)), "area", "peak_hour")
    assert sorted(peak_hours) == [("tdr", 7), ("tdr0", 7), ("tdr00", 7), ("tdr000", 7)]


def test_drift_returns_one_row_per_feature_for_empty_tables(spark):
    features = ("geohash", "road_type", "weather", "lanes", "hour", "day_of_week")
    drift_df = measure_drift(make_df(spark, []), make_df(spark, [], "traffic_test"))
    assert_same_rows(drift_df, [(feature, 0, 0, 0, None) for feature in features])
