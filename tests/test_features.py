"""Tests for the feature encoders, their persisted state and the feature pipeline."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from cellcast.features.encoder import FeatureEncoder
from cellcast.operators.categories import CategoryEncoder, Vocabulary
from cellcast.operators.target import DEMAND_FEATURES
from cellcast.plans import sql
from cellcast.plans.features import (
    assemble_features,
    feature_summary,
    features_through_csv,
)
from cellcast.storage import literal_table
from tests.builders import make_df
from tests.support import close, values


def test_each_statistic_falls_back_independently(spark):
    def make_observations(*rows):
        columns = ("geohash", "clock", "demand", "temperature")
        return make_df(spark, [dict(zip(columns, row, strict=True)) for row in rows])

    train_df = make_observations(
        ("tdr000", "8:00", 0.2, "10"),
        ("tdr000", "9:00", 0.4, "20"),
        ("tdr001", "8:00", 0.6, "30"),
        (None, "8:00", 0.4, "40"),
    )
    test_df = make_observations(
        ("tdr000", "23:00", 1.0, None), ("TDR000", "8:00", 1.0, "99")
    )
    encoder = FeatureEncoder.fit(train_df, test_df)

    def collect_features(df):
        return values(
            encoder.transform(df).orderBy("row_id"), "temperature", *DEMAND_FEATURES
        )

    cell_std = math.sqrt(0.02)
    global_std = math.sqrt(0.08 / 3)
    assert close(
        collect_features(train_df),
        [
            (10.0, 0.3, cell_std, 2, 0.2),
            (20.0, 0.3, cell_std, 2, 0.4),
            (30.0, 0.6, global_std, 1, 0.6),
            (40.0, 0.4, global_std, 0, 0.4),
        ],
    )
    assert close(
        collect_features(test_df),
        [(25.0, 0.3, cell_std, 2, 0.4), (99.0, 0.4, global_std, 0, 0.4)],
    )


@pytest.mark.parametrize("small", [3, 100])
def test_vocabulary_is_in_code_point_order_at_any_size(spark, small):
    categories = ["", "10_0", "1_0", "2_0", "Fog", "fog", "nan", "Ｆｏｇ", "🌧"]
    train_df = literal_table(
        spark, [(value,) for value in categories[::-1] * 2], "text string"
    )
    test_df = literal_table(
        spark, list(enumerate([*categories, "new"])), "row_id int, text string"
    )
    encoded_df = Vocabulary.fit(train_df, "text", small).encode(test_df, "text", "code")
    assert values(encoded_df.orderBy("row_id"), "code") == list(
        range(len(categories) + 1)
    )


def test_one_hot_columns_distinguish_similar_categories(spark):
    train_df = make_df(
        spark, [{"road_type": name} for name in ("Local", "a b", "a.b", "local")]
    )
    encoder = CategoryEncoder.fit(train_df)
    names = encoder.indicator_names()["road_type"]
    assert names == [
        "road_type_0_Local",
        "road_type_1_a_b",
        "road_type_2_a_b",
        "road_type_3_local",
    ]

    encoded_df = encoder.with_codes(
        make_df(spark, [{"road_type": " local"}, {"road_type": "Bridge"}])
    )
    one_hot_df = encoder.with_indicator_arrays(
        encoder.with_indicator_columns(encoded_df)
    ).orderBy("row_id")
    assert values(one_hot_df, *names) == [(0, 0, 0, 1), (0, 0, 0, 0)]
    assert values(one_hot_df, "road_type_onehot") == [[0, 0, 0, 1], [0, 0, 0, 0]]


def overwrite_labels(df, condition):
    return df.withColumn("demand", when(condition, 0.123).otherwise(col("demand")))
