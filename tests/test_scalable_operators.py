"""Tests that joins, ranks and quantiles match naive implementations and handle data skew."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from cellcast.operators import folds, quantiles, ranking
from cellcast.operators.joins import compute_salt_buckets, lookup_join
from cellcast.operators.sizing import fits_broadcast, repartition_small_input
from cellcast.storage import literal_table, materialize
from tests.support import assert_same_rows, settings, values


def largest_partition_share(df):
    partition_sizes = Counter(values(df, spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS INT) AS key"
    return spark.range(30_000).selectExpr("id AS row_id", key_expr)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_with_wider_key_type(spark, skewed, how):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how=how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(20_000).selectExpr("CAST(id AS INT) AS key", "id AS found")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert largest_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.2


def test_salt_buckets_are_proportional_to_hot_key_row_counts(spark):
    num_partitions = 2000
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 54000 THEN 1 + id DIV 45 ELSE id END AS key"
    df = spark.range(60_000, numPartitions=2).selectExpr("id AS row_id", key_expr)
    lookup_df = materialize(df.groupBy("key").count())
    salt_buckets = dict(compute_salt_buckets(lookup_df, num_partitions).collect())
    assert set(salt_buckets) == set(range(1201))
    assert (salt_buckets[0], salt_buckets[1]) == (2667, 4)
    assert sum(salt_buckets.values()) - len(salt_buckets) < 4 * num_partitions

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with settings(spark, conf):
        joined_rows = lookup_join(df, lookup_df, ["key"], counts="count").collect()
    assert sorted(joined_rows) == sorted(df.join(lookup_df, "key").collect())


def test_fits_broadcast_respects_threshold(spark):
    df = materialize(spark.range(5000).select(xxhash64("id")))
    assert fits_broadcast(df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not fits_broadcast(df)


@pytest.mark.parametrize("count", [10, 10**12])
def test_tiny_and_large_tables_are_not_repartitioned(spark, count):
    df = spark.range(count).toDF("row_id")
    assert repartition_small_input(df) is df


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_restart_per_group_when_groups_span_partitions(spark):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, "a", "z"]
    rows = [(rng.choice(groups), n) for n in rng.sample(range(9999), 2000)]
    ranked_df = ranking.with_row_number(
        literal_table(spark, rows, "g string, n int"), ["n"], ["g"]
    )
    expected = [
        (group, n, row_number)
        for group in ("hot", None, "a", "z")
        for row_number, n in enumerate(
            sorted(n for g, n in rows if g == group), start=1
        )
    ]
    assert_same_rows(ranked_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_prefix_sums_exclude_current_row(spark):
    weights = [n % 5 / 4 for n in range(500)]
    df = literal_table(spark, list(enumerate(weights))[::-1], "n int, weight double")
    sums_df = ranking.with_exclusive_prefix_sums(df, ["n"], {"before": "weight"})
    assert values(sums_df.orderBy("n"), "before") == list(
        accumulate(weights[:-1], initial=0)
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "two": [-1.0, 1e6],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "narrow": [0.5 + rng.random() * 1e-9 for _ in range(1001)],
        "wide": [
            rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 200) for _ in range(1000)
        ],
        None: [rng.gauss(0, 1) for _ in range(64)],
    }
    rows = [
        (name, x) for name, sample in groups.items() for x in [*sample, None, math.nan]
    ]
    probabilities = {"lowest": 0.0, "median": 0.5, "peak": 0.95, "highest": 1.0}
    df = literal_table(spark, rows, "g string, x double")
    expected = [
        (name, *np.quantile(sample, list(probabilities.values())).tolist())
        for name, sample in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(df, "x", probabilities, ["g"]), expected, 1e-13
    )


@pytest.mark.parametrize("direct_values", [2, 100])
@pytest.mark.parametrize(
    ("sample", "median"),
    [
        ([10, 20, 30, 40, None, math.nan], 25.0),
        ([1, 1, 1, 2, 9], 1.0),
        ([None], None),
        ([], None),
    ],
)
def test_median_is_exact_on_both_code_paths(spark, sample, median, direct_values):
    df = literal_table(spark, [(x,) for x in sample], "x double")
    assert quantiles.exact_median(df, "x", direct_values) == median


def test_folds_are_balanced_shuffled_and_deterministic(spark):
    ids_df = spark.range(-3, 4000).select(col("id").alias("row_id"))
    fold_ids = values(folds.with_shuffled_folds(ids_df).orderBy("row_id"), "fold")
    assert Counter(fold_ids) == {1: 801, 2: 801, 3: 801, 4: 800, 5: 800}
    assert 0.15 < np.mean([a == b for a, b in pairwise(fold_ids)]) < 0.25

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_df = folds.with_shuffled_folds(ids_df.repartition(3))
    assert values(repartitioned_df.orderBy("row_id"), "fold") == fold_ids
    assert (
        values(folds.with_shuffled_folds(ids_df, seed=1).orderBy("row_id"), "fold")
        != fold_ids
    )
