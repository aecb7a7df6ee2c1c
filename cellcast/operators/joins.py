"""A many-to-one join that handles data skew by salting hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from cellcast.operators.sizing import fits_broadcast, shuffle_partitions
from cellcast.operators.splits import identity_columns

# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_KEY_LOAD_THRESHOLD = 0.25

_KEY_HASH = "_key_hash"
_COPIES = "_copies"
_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `keys`. Null keys never match.

    A small lookup table is broadcast to avoid shuffling `df`. Otherwise both sides are shuffled,
    and each hot key is salted into a number of buckets proportional to its row count, with the
    lookup row replicated to each bucket. The salt is a hash of `spread_by` (the identity columns
    by default), so it is deterministic across task retries. `how` is "left" or "inner".

    `counts` names a column of `lookup_df` that holds each key's frequency, which avoids a pass
    over `df` to count the keys. Hot keys that these counts miss are left to Spark's adaptive
    skew join handling.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)

    # Equal values of different types hash differently, so cast both sides to the key types of `df`.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    if counts is None:
        key_counts_df = df.groupBy(key_hash).count()
    else:
        key_counts_df = lookup_df.select(key_hash, counts)
    hot_keys_df = compute_salt_buckets(key_counts_df, shuffle_partitions(df))

    def with_bucket_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(broadcast(hot_keys_df), key_hash == col(_KEY_HASH), "left")

    num_buckets = coalesce(_COPIES, lit(1))
    row_hash = xxhash64(*(spread_by or identity_columns(df) or df.columns))
    salt = when(_any_null(keys), row_hash).otherwise(pmod(row_hash, num_buckets))
    salted_df = with_bucket_count(df).withColumn(_SALT, salt)
    replicated_df = with_bucket_count(lookup_df).withColumn(
        _SALT, explode(sequence(lit(0), num_buckets - 1))
    )
    salted_df, replicated_df = (
        side_df.drop(_KEY_HASH, _COPIES) for side_df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def compute_salt_buckets(key_counts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the number of salt buckets per hot key, given a table of (key hash, row count).

    Key shares sum to 1, so there are fewer than `num_partitions / HOT_KEY_LOAD_THRESHOLD` hot keys,
    and salting adds fewer buckets than that. The result is thus small enough to embed in the plan.
    """
    key_counts_df = key_counts_df.toDF(_KEY_HASH, "n")
    total_rows = key_counts_df.agg(F.sum("n")).scalar()
    target_buckets = ceil(
        try_divide("n", total_rows) * (num_partitions / HOT_KEY_LOAD_THRESHOLD)
    )
    buckets_df = key_counts_df.select(
        _KEY_HASH, least(target_buckets, col("n").cast("long")).alias(_COPIES)
    )
    return key_counts_df.sparkSession.createDataFrame(
        buckets_df.filter(col(_COPIES) > 1).toArrow()
    )


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, keys))
