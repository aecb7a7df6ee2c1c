"""Row-level features. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length

from cellcast.functions import geohash, times
from cellcast.functions.numbers import double, cyclical_encode
from cellcast.functions.text import parse_binary_flag, parse_number
from cellcast.schema import FLAG_COLUMNS

# Cyclical time fields and their periods. The period of `day_no` is fitted from the data instead.
FIXED_CYCLE_PERIODS = {
    "hour": times.HOURS_PER_DAY,
    "minute": times.MINUTES_PER_HOUR,
    "time_minutes": times.MINUTES_PER_DAY,
    "day_of_week": times.DAYS_PER_WEEK,
}

CYCLE_COLUMNS = tuple(
    f"{cycle}_{component}"
    for cycle in (*FIXED_CYCLE_PERIODS, "day")
    for component in ("sin", "cos")
)


def with_location(rows: DataFrame, column: str = "geohash") -> DataFrame:
    """Add `latitude`, `longitude`, `lat_err`, `lon_err` and the length `geohash_precision`."""
    return rows.withColumns(
        {**geohash.decode(column), "geohash_precision": length(column)}
    )


def with_time_of_day(rows: DataFrame, column: str = "clock") -> DataFrame:
    """Add `hour`, `minute`, `second`, `time_minutes` since midnight and the `time_bin` label."""
    parsed_df = rows.withColumns(
        {
            "hour": times.hour(column),
            "minute": times.minute(column),
            "second": times.second(column),
        }
    )
    minutes_since_midnight = col("hour") * times.MINUTES_PER_HOUR + col("minute")
    return parsed_df.withColumns(
        {"time_minutes": minutes_since_midnight, "time_bin": times.time_bin("hour")}
    )


def day_period() -> Column:
    """Return an aggregate expression for the cycle length: day 0 to the last day, inclusive."""
    return F.max("day_no").cast("bigint") + 1


def fit_day_period(rows: DataFrame) -> int | None:
    """Compute `day_period` over `rows`; return None if no row has a `day_no`."""
    return rows.agg(day_period()).first()[0]


def with_cyclical_encoding(
    rows: DataFrame, column: str, period: float | None, name: str
) -> DataFrame:
    """Add `<name>_sin` and `<name>_cos`, so that the end of a period is adjacent to its start."""
    sine, cosine = cyclical_encode(column, period)
    return rows.withColumns({f"{name}_sin": sine, f"{name}_cos": cosine})


def with_time_cycles(rows: DataFrame, days_in_cycle: int | None) -> DataFrame:
    """Add `day_of_week` and all `CYCLE_COLUMNS` to the output of `with_time_of_day`."""
    rows = rows.withColumn("day_of_week", times.day_of_week("day_no"))
    for column, period in FIXED_CYCLE_PERIODS.items():
        rows = with_cyclical_encoding(rows, column, period, name=column)
    return with_cyclical_encoding(rows, "day_no", days_in_cycle, name="day")


def with_flags(rows: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Convert yes/no string columns to 1 or 0."""
    return rows.withColumns({column: parse_binary_flag(column) for column in columns})


def impute_numeric(
    rows: DataFrame, column: str, fill_value: float | None, marker: str | None = None
) -> DataFrame:
    """Parse a string column as a number, imputing missing or invalid values with `fill_value`.

    If `marker` is set, add a boolean column of that name that flags the imputed rows.
    """
    parsed_df = rows.withColumn(column, parse_number(column))
    if marker is not None:
        parsed_df = parsed_df.withColumn(marker, isnull(column))
    return parsed_df.withColumn(column, coalesce(column, double(fill_value)))
