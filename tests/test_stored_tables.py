"""Tests that incremental tables give the same result regardless of batching, replays or restarts."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from cellcast import storage
from cellcast.concurrency import run_concurrently
from cellcast.plans import sql
from tests.builders import make_df, make_dirty_tables
from tests.support import values


def make_shuffled_batches(spark, num_batches):
    feed_rows = make_dirty_tables()["traffic_feed"]
    random.Random(0).shuffle(feed_rows)
    return [
        make_df(spark, feed_rows[i::num_batches], "traffic_feed")
        for i in range(num_batches)
    ]


def get_input_partitions(df):
    return {"/".join(path.split("/")[-4:-1]) for path in df.inputFiles()}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3).withColumn("draw", rand()))
    assert all(
        storage.get_checkpoint_dir(spark) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.discarding_intermediates(spark):
        [inner_df] = run_concurrently(spark, [lambda: storage.materialize(outer_df)])
        assert inner_df.count() == 3
    assert not any(storage.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_cleanup_deletes_checkpoints(spark):
    pattern = f"{storage.get_checkpoint_dir(spark)}/{{,*/}}rdd-*"
    with storage.discarding_intermediates(spark):
        existing_paths = set(storage.glob_paths(spark, pattern))
        checkpointed_df = storage.checkpoint(spark.range(3))
        [checkpoint_path] = set(storage.glob_paths(spark, pattern)) - existing_paths
        assert checkpointed_df.count() == 3
    assert not storage.exists(spark, checkpoint_path)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
