"""Streaming demand aggregates that handle late, duplicate and corrected readings.

Late data is never dropped, so each table matches a batch computation over all deliveries so far,
regardless of micro-batch boundaries. Each micro-batch rewrites only the rows it changes.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, when

from cellcast.functions import exact_sums, times
from cellcast.operators.history import LAG_SLOTS, in_series
from cellcast.operators.splits import labelled
from cellcast.sources.batch_tables import (
    KeyedTable,
    RunningTotals,
    area_ranges,
    number_ranges,
)
from cellcast.sources.versioned import VersionedObservations
from cellcast.streaming.job import StreamJob, distinct_deliveries

# Start of day 0, in the same time zone as `received_at`.
DAY_ZERO = datetime(2025, 3, 2)

# How long after the end of its hourly window a reading still counts as on time.
ALLOWED_LATENESS = timedelta(hours=2)


class CellStatisticsStream(StreamJob):
    """Maintain per-cell demand mean, standard deviation and count over the latest row versions.

    A correction retracts the previous version's contribution, even if the cell has changed.
    Streaming aggregations do not support retractions, so versions and totals are stored in tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        types = {"geohash": "string", **exact_sums.AGGREGATE_TYPES}
        self.totals = RunningTotals(
            spark, f"{folder}/totals", types, ["geohash"], area_ranges()
        )
        self.rows = VersionedObservations(
            spark, f"{folder}/rows", ["geohash", "demand"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "delivery_id", "received_at", "row_id", "geohash", "demand"
        )

    def is_stored(self, batch_id: int) -> bool:
        return self.totals.changes.has(batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.apply(batch_df, batch_id)
        changes = self.rows.changes(batch_id).dropna(subset="geohash")
        deltas = changes.select(
            "geohash", *exact_sums.signed_sum_terms("demand", col("sign"))
        )
        self.totals.add(batch_id, deltas)

    def read(self) -> DataFrame:
        non_empty_cells = self.totals.read().filter("n > 0")
        return non_empty_cells.select(
            "geohash",
            exact_sums.mean().alias("geohash_demand_mean"),
            exact_sums.deviation().alias("geohash_demand_std"),
            col("n").alias("geohash_count"),
        )


class _AggregateUpsertStream(StreamJob):
    """Upsert the updated groups of a streaming aggregation in each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: dict[str, str],
        values: dict[str, str],
        key_range: Column,
    ):
        super().__init__(folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", {**keys, **values}, list(keys), key_range
        )

    def is_stored(self, batch_id: int) -> bool:
        return self.table.changes.has(batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def _distinct_valid_readings(feed_df: DataFrame) -> DataFrame:
    """Return deduplicated, labelled deliveries that have a cell, a day and a valid time of day."""
    valid_df = labelled(feed_df).filter(in_series())
    return distinct_deliveries(
        valid_df.select(
            "delivery_id", "received_at", "geohash", "day_no", "clock", "demand"
        )
    )


class HourlyDemandStream(_AggregateUpsertStream):
    """Aggregate on-time demand per cell and event-time hour, counting late readings separately.

    Lateness is measured from the end of the hour to `received_at`, so replays are deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day_zero: datetime = DAY_ZERO,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        keys = {"geohash": "string", "day_no": "int", "hour": "int"}
        counts = dict.fromkeys(["on_time_rows", "late_rows"], "bigint")
        stats = dict.fromkeys(["mean_demand", "max_demand"], "double")
        super().__init__(
            spark, folder, keys, {**counts, **stats}, number_ranges("day_no", 1)
        )
        self.day_zero = day_zero
        self.grace = allowed_lateness

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        first_deadline = self.day_zero + timedelta(hours=1) + self.grace
        elapsed = col("received_at") - lit(first_deadline.isoformat()).cast(
            "timestamp_ntz"
        )
        hour_index = col("day_no").cast("bigint") * times.HOURS_PER_DAY + col("hour")
        is_late = elapsed.cast("decimal(24,6)") > hour_index * 3600
        on_time_demand = when(~is_late, col("demand"))
        return (
            _distinct_valid_readings(stream_df)
            .withColumn("hour", times.hour("clock"))
            .groupBy("geohash", "day_no", "hour")
            .agg(
                count(on_time_demand).alias("on_time_rows"),
                count_if(is_late).alias("late_rows"),
                avg(on_time_demand).alias("mean_demand"),
                F.max(on_time_demand).alias("max_demand"),
            )
        )


class SlotLagStream(_AggregateUpsertStream):
    """Maintain mean demand per cell and time slot, with lags of one, two and three slots.

    Each reading is exploded to its own slot and the later slots that use it as a lag. A single
    aggregation then computes all columns, and late readings update those lags without a join.
    """

    def __init__(self, spark: SparkSession, folder: str):
        means = dict.fromkeys(
            ["slot_demand", *(f"lag_{lag}" for lag in LAG_SLOTS)], "double"
        )
        keys = {"geohash": "string", "slot": "bigint"}
        key_range = number_ranges("slot", times.SLOTS_PER_DAY)
        super().__init__(
            spark, folder, keys, {"readings": "bigint", **means}, key_range
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot_offset = col("ahead")
        slot_groups = (
            _distinct_valid_readings(stream_df)
            .withColumn("slot", times.slot("day_no", "clock"))
            .withColumn("ahead", explode(lit([0, *LAG_SLOTS])))
            .groupBy("geohash", (col("slot") + slot_offset).alias("slot"))
        )
        lag_demand = {
            lag: when(slot_offset == lag, col("demand")) for lag in (0, *LAG_SLOTS)
        }
        return slot_groups.agg(
            count(lag_demand[0]).alias("readings"),
            avg(lag_demand[0]).alias("slot_demand"),
            *(avg(lag_demand[lag]).alias(f"lag_{lag}") for lag in LAG_SLOTS),
        ).filter("readings > 0")
