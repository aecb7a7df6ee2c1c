"""Global row numbers and running totals without a single-partition sort.

The table is range-partitioned, sorted and materialized, which fixes the partition boundaries. Each
partition computes local totals and is then offset by the totals of the preceding partitions. Only
those totals, one row per partition, are collected. A large group can span several partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from cellcast.operators.joins import lookup_join
from cellcast.storage import materialize

_PARTITION_ID_COLUMN = "_slice"
_ROW_INDEX_COLUMN = "_index"

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending `order_by` order."""
    partitioned_df = _sort_into_partitions(df, [*group_by, *order_by])
    global_index = _compute_partition_offsets(partitioned_df, {name: lit(1)})[
        name
    ] + col(_ROW_INDEX_COLUMN)
    indexed_df = _reset_totals_per_group(
        partitioned_df.withColumn(name, global_index), group_by, [name]
    )
    return indexed_df.withColumn(name, col(name) + 1).drop(
        _PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_columns: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add sums over the preceding rows in each group. The first row of a group gets 0.

    `sum_columns` maps each output column to the non-negative input column to sum.
    """
    partitioned_df = _sort_into_partitions(df, [*group_by, *order_by])
    offsets = _compute_partition_offsets(partitioned_df, sum_columns)
    preceding_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(_ROW_INDEX_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed_df = partitioned_df.withColumns(
        {
            name: offsets[name] + coalesce(F.sum(value).over(preceding_window), lit(0))
            for name, value in sum_columns.items()
        }
    )
    return _reset_totals_per_group(summed_df, group_by, list(sum_columns)).drop(
        _PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows in ascending `order_by` order, with a 1-based `pos` column."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    sorted_entries = sort_array(collect_list(entry))
    top_df = df.orderBy(*order_by).limit(n).agg(sorted_entries.alias("all"))
    numbered_df = top_df.select(posexplode("all").alias("index", "entry"))
    return numbered_df.select("entry.row.*", (col("index") + 1).alias("pos"))


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns(
            {_PARTITION_ID_COLUMN: spark_partition_id(), _ROW_INDEX_COLUMN: row_index}
        )
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, values: Mapping[str, Column | str]
) -> dict[str, Column]:
    """Return, for each value, an expression for its sum over all preceding partitions."""
    sum_exprs = [F.sum(value).alias(name) for name, value in values.items()]
    totals_by_partition = {
        row[_PARTITION_ID_COLUMN]: row
        for row in partitioned_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(*sum_exprs)
        .collect()
    }
    partition_ids = range(max(totals_by_partition, default=0))
    offsets = {}
    for name in values:
        totals = (
            totals_by_partition[pid][name] or 0 if pid in totals_by_partition else 0
            for pid in partition_ids
        )
        offsets[name] = get(
            lit(list(accumulate(totals, initial=0))), col(_PARTITION_ID_COLUMN)
        )
    return offsets


def _reset_totals_per_group(
    df: DataFrame, group_by: Sequence[str], total_columns: list[str]
) -> DataFrame:
    """Convert global running totals into per-group totals that start at 0."""
    if not group_by:
        return df
    # A struct key makes the join null-safe for null grouping values.
    keyed_df = df.withColumn("_group", struct(*group_by))
    group_start = struct(*(F.min(name).alias(name) for name in total_columns))
    groups_df = keyed_df.groupBy("_group").agg(
        group_start.alias("_start"), count("*").alias("_rows")
    )
    joined_df = lookup_join(
        keyed_df,
        materialize(groups_df),
        ["_group"],
        [_PARTITION_ID_COLUMN, _ROW_INDEX_COLUMN],
        counts="_rows",
    )
    reset_df = joined_df.withColumns(
        {name: col(name) - col("_start")[name] for name in total_columns}
    )
    return reset_df.drop("_group", "_start", "_rows")
