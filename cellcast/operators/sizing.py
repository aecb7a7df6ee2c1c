"""Table size estimates for broadcast and partitioning decisions."""

import math
import re

from pyspark.sql import DataFrame

from cellcast.operators.splits import identity_columns

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

# Spark's minimum file split is 4 MiB, but 128 KiB of observations already justify a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the file size of a materialized table, or otherwise the optimizer's size estimate.

    The estimate is conservative: it assumes that filters and aggregations remove no rows.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(df) <= int(number) * 1024 ** _BYTE_UNITS.index(unit)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, ahead of expensive per-row work.

    An input whose file splits already use half of the cores, as any large one does, is unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES):
        return df
    return df.repartition(num_partitions, *identity_columns(df))
