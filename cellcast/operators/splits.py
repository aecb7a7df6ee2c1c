"""Helpers to union the train and test splits and to separate them again."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cellcast.functions.numbers import is_present, nan_to_null
from cellcast.schema import SOURCE_COLUMNS, TEST, TRAIN


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both splits with a `split` column. Demand is set to null for NaN and in test rows."""
    tagged_train_df = train_df.withColumns(
        {"split": lit(TRAIN), "demand": nan_to_null("demand")}
    )
    return union_by_name(
        [tagged_train_df, test_df.drop("demand").withColumn("split", lit(TEST))]
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, without the `split` column."""
    return df.filter(col("split") == split).drop("split")


def separate_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate a combined DataFrame into train and test, dropping `demand` from the test split."""
    return filter_split(df, TRAIN), filter_split(df, TEST).drop("demand")


def labelled(df: DataFrame, label: str = "demand") -> DataFrame:
    """Return the rows whose label is neither null nor NaN."""
    return df.filter(is_present(label))


def identity_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row, even if a file or feed has duplicate `row_id`s."""
    return [
        name
        for name in ("row_id", "delivery_id", *SOURCE_COLUMNS)
        if name in df.columns
    ]
