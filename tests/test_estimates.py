"""Sketch-based estimates stay within their stated error bounds of the exact results."""

import numpy as np
from pyspark.sql.functions import col, lit

from cellcast.plans import sql
from cellcast.plans.demand import approx_demand_quantiles
from cellcast.plans.features import approx_median_impute
from cellcast.plans.quality import approx_active_cells
from cellcast.reports.quality import estimate_active_cells
from tests.support import assert_same_rows, run_sql_to_pandas


def test_imputed_median_is_within_rank_error_bound(spark, medium_data):
    imputed = approx_median_impute(spark, medium_data).toPandas()
    observations = run_sql_to_pandas(medium_data, sql.load_statement("observations"))[
        ["split", "row_id", "degrees"]
    ]
    joined = imputed.merge(observations, how="outer", validate="1:1")
    assert (joined.was_filled == joined.degrees.isna()).all()
    assert (joined.temperature == joined.degrees)[~joined.was_filled].all()

    [fill_value] = joined.temperature[joined.was_filled].unique()
    train_values = joined.degrees[joined.split == "train"].dropna()
    assert (
        max((train_values < fill_value).mean(), (train_values > fill_value).mean())
        <= 0.501
    )


def test_cell_quantiles_are_within_rank_error_bound(spark, medium_data):
    labelled = run_sql_to_pandas(medium_data, sql.load_statement("labelled"))
    demand_by_cell = dict(list(labelled.groupby("geohash").demand))
    estimates = approx_demand_quantiles(spark, medium_data).collect()
    assert sorted(row.geohash for row in estimates) == sorted(demand_by_cell)
    for row in estimates:
        sample = demand_by_cell[row.geohash]
        assert row.row_count == len(sample)
        assert sample.min() <= row.p50 <= row.p90 <= row.p99 <= sample.max()
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (sample < estimate).sum() <= (q + 0.005) * len(sample) + 1
            assert (sample > estimate).sum() <= (1 - q + 0.005) * len(sample) + 1


def test_active_cell_counts_are_exact_at_low_cardinality(spark, untidy_data):
    train_pdf = run_sql_to_pandas(
        untidy_data, sql.load_statement("observations")
    ).query("split == 'train'")
    expected = [
        (
            int(day),
            len(day_pdf),
            day_pdf.geohash.nunique(),
            len(day_pdf[["geohash", "hour"]].dropna().drop_duplicates()),
            train_pdf.geohash[train_pdf.day_no.between(day - 6, day)].nunique(),
        )
        for day, day_pdf in train_pdf.groupby("day_no")
    ]
    assert_same_rows(approx_active_cells(spark, untidy_data), expected)


def test_active_cell_counts_are_close_and_ignore_duplicates_at_high_cardinality(spark):
    df = spark.range(200_000).select(
        (col("id") % 2).cast("int").alias("day_no"),
        col("id").cast("string").alias("geohash"),
        lit("8:00").alias("clock"),
    )
    estimates = estimate_active_cells(df).drop("row_count").orderBy("day_no").collect()
    exact_counts = [(0, 100_000, 100_000, 100_000), (1, 100_000, 100_000, 200_000)]
    np.testing.assert_allclose(estimates, exact_counts, rtol=0.05)
    duplicated_df = df.union(df).repartition(3)
    assert_same_rows(estimate_active_cells(duplicated_df).drop("row_count"), estimates)
