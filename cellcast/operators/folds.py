"""Cross-validation fold assignment. Folds are numbered from 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_row_number

NUM_FOLDS = 5
SEED = 42


def fold_from_row_id(num_folds: int = NUM_FOLDS) -> Column:
    """Derive the fold from `row_id` alone, so the assignment is consistent across jobs."""
    return (pmod("row_id", lit(num_folds)) + 1).cast("int")


def with_shuffled_folds(
    df: DataFrame,
    keys: Sequence[str] = ("row_id",),
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a pseudo-random `fold`. Fold sizes differ by at most one, with the larger folds first.

    Rows are assigned round-robin in the order of a seeded hash of `keys`, so the result does not
    depend on the order or partitioning of the input.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), *keys))
    numbered_df = with_row_number(hashed_df, ["_draw", *keys], name="_turn")
    fold = (pmod(col("_turn") - 1, lit(num_folds)) + 1).cast("int")
    return numbered_df.withColumn("fold", fold).drop("_draw", "_turn")


def with_group_folds(
    df: DataFrame, group_column: str, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a `fold` shared by all rows of a group. Groups are distributed evenly across folds."""
    group_folds_df = with_shuffled_folds(
        df.select(group_column).distinct(), [group_column], num_folds, seed
    )
    return lookup_join(df, group_folds_df, [group_column])
