"""Data quality reports: profiling, validation, coverage and train/test drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from cellcast.functions import geohash, text, times
from cellcast.functions.columns import as_column, unpivot
from cellcast.functions.numbers import is_present
from cellcast.operators import enrich, history
from cellcast.operators.ranking import with_row_number
from cellcast.operators.splits import labelled, union_by_name, union_splits
from cellcast.operators.target import with_hour
from cellcast.schema import CATEGORY_COLUMNS, CSV_HEADERS, FLAG_COLUMNS, TEST, TRAIN
from cellcast.sources import csv_files
from cellcast.storage import literal_table

TEXT_COLUMNS = ("geohash", *CATEGORY_COLUMNS, *FLAG_COLUMNS)

# A theta sketch keeps the 2^14 smallest hashes: exact below that cardinality, about 1% error above.
SKETCH_BITS = 14


def _hour_bitmask() -> Column:
    """Aggregate a group's hours into a bitmask, which is cheaper than a distinct count."""
    return coalesce(bit_or(F.expr("shiftleft(1, hour)")), lit(0))


def profile_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Profile size, coordinate range and time coverage for `train`, `test` and `all` rows."""
    bound_aggs = {
        "min_latitude": (F.min, "latitude"),
        "max_latitude": (F.max, "latitude"),
        "min_longitude": (F.min, "longitude"),
        "max_longitude": (F.max, "longitude"),
    }

    def profile_split(df: DataFrame, split: str) -> DataFrame:
        return enrich.with_location(with_hour(df)).agg(
            lit([split, "all"]).alias("counts_for"),
            count("*").alias("row_count"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in bound_aggs.items()
            ),
            count_if(isnull("latitude")).alias("null_latitudes"),
            _hour_bitmask().alias("hours"),
            enrich.day_period().alias("day_period"),
        )

    split_col = col("split")
    column_count = (
        when(split_col == TRAIN, len(train_df.columns))
        .when(split_col == TEST, len(test_df.columns))
        .otherwise(len({*train_df.columns, *test_df.columns}))
    )
    profiles_df = union_by_name(
        [profile_split(train_df, TRAIN), profile_split(test_df, TEST)]
    )
    return (
        profiles_df.withColumn("split", explode("counts_for"))
        .groupBy("split")
        .agg(
            F.sum("row_count").alias("row_count"),
            column_count.alias("column_count"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in bound_aggs.items()),
            F.sum("null_latitudes").alias("null_latitudes"),
            bit_count(bit_or("hours")).alias("distinct_hours"),
            F.max("day_period").alias("day_period"),
        )
    )


def summarize_features(
    features_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's list position, null count, min, max and mean per `split`."""

    def build_summary(name: str) -> Column:
        value = as_column(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            lit(feature_names.index(name) + 1).alias("pos"),
            (count("*") - count(value)).alias("missing_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )

    summaries_df = features_df.groupBy("split").agg(
        array(*map(build_summary, feature_names)).alias("summaries")
    )
    return summaries_df.select("split", inline("summaries"))


def _value_counts(
    df: DataFrame, expressions: Mapping[str, Column], name_column: str
) -> DataFrame:
    """Count the training and test rows for each `value` of each named expression."""
    string_exprs = {name: expr.cast("string") for name, expr in expressions.items()}
    return (
        df.select("split", unpivot(string_exprs, name_column, "value"))
        .groupBy(name_column, "value")
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            )
        )
    )


def distinct_values(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Rank each column's distinct raw non-null values by code point and count them per split."""
    counts_df = _value_counts(
        union_splits(train_df, test_df), {c: col(c) for c in columns}, "column_name"
    )
    ranked_df = with_row_number(
        counts_df.dropna(subset="value"), ["value"], group_by=["column_name"]
    )
    return ranked_df.select("column_name", "value", "pos", "train_rows", "test_rows")


def measure_drift(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute each feature's value overlap and total variation `distance` between the splits.

    The distance is 0 for identical distributions and 1 for distributions with no value in common.
    """
    features = {
        "geohash": col("geohash"),
        **{column: text.normalize_category(column) for column in CATEGORY_COLUMNS},
        "lanes": col("lanes"),
        "hour": times.hour("clock"),
        "day_of_week": times.day_of_week("day_no"),
    }
    in_train = col("train_rows") > 0
    in_test = col("test_rows") > 0
    train_share = try_divide("train_rows", lit(train_df.count()))
    test_share = try_divide("test_rows", lit(test_df.count()))
    distance = F.sum(F.abs(train_share - test_share)) / 2
    drift_df = (
        _value_counts(union_splits(train_df, test_df), features, "feature")
        .groupBy("feature")
        .agg(
            count_if(in_train & in_test).alias("shared_values"),
            count_if(~in_test).alias("train_only_values"),
            count_if(~in_train).alias("test_only_values"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )
    feature_names_df = literal_table(
        train_df.sparkSession, [(name,) for name in features], "feature string"
    )
    count_columns = [name for name in drift_df.columns if name.endswith("_values")]
    return feature_names_df.join(broadcast(drift_df), "feature", "left").fillna(
        0, count_columns
    )


def find_observation_issues(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row per input value that the feature build would null out, impute or default."""

    def build_issue(
        name: str, condition: Column, raw_column: str | None = None
    ) -> Column:
        raw_value = lit(None).cast("string") if raw_column is None else col(raw_column)
        return when(
            condition, struct(lit(name).alias("issue"), raw_value.alias("raw_value"))
        )

    issues = array(
        build_issue(
            "bad_geohash", geohash.normalize_geohash("geohash").isNull(), "geohash"
        ),
        build_issue("bad_clock", ~times.is_valid_time("clock"), "clock"),
        build_issue(
            "bad_temperature", text.parse_number("temperature").isNull(), "temperature"
        ),
        *(
            build_issue(f"bad_{column}", ~text.is_valid_flag(column), column)
            for column in FLAG_COLUMNS
        ),
        build_issue("no_day", isnull("day_no")),
        *(build_issue(f"no_{column}", isnull(column)) for column in CATEGORY_COLUMNS),
        build_issue("no_label", (col("split") == TRAIN) & ~is_present("demand")),
    )
    issues_df = union_splits(train_df, test_df).select(
        "split", "row_id", explode(issues).alias("found")
    )
    return issues_df.dropna(subset="found").select("split", "row_id", "found.*")


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each CSV file's data lines, rejected lines, duplicate ids and header mismatches.

    `clashing_lines` counts accepted lines that share an id with another accepted line of the same
    split, in any file.
    """
    headers_df = csv_files.file_headers(lines_df)
    parsed_df = csv_files.parse_lines(lines_df, headers_df)

    # Only unique ids are traced back to their file, so a hot key is never joined or collected.
    # The per-file line counts come from the same pass, as a second grouping set.
    id_keys = ["split", "row_id"]
    file_keys = ["file_name"]
    is_ok = col("status") == csv_files.OK
    grouped_df = (
        parsed_df.withColumn("source", col("file_name"))
        .groupingSets([id_keys, file_keys], *id_keys, *file_keys)
        .agg(
            F.min("source").alias("source"),
            count("*").alias("lines"),
            count_if(is_ok).alias("accepted"),
        )
    )
    is_file_total = isnotnull("file_name")
    accepted_lines = F.sum(when(is_file_total, col("accepted")))
    data_lines = F.sum(when(is_file_total, col("lines")))
    counts_df = grouped_df.groupBy(col("source")).agg(
        data_lines.alias("data_lines"),
        (data_lines - accepted_lines).alias("rejected_lines"),
        (accepted_lines - count_if(~is_file_total & (col("accepted") == 1))).alias(
            "clashing_lines"
        ),
    )

    full_header = lit(list(CSV_HEADERS))
    is_train = csv_files.split_of_file() == TRAIN
    expected_header = when(is_train, full_header).otherwise(
        array_remove(full_header, "demand")
    )
    return headers_df.join(counts_df, col("file_name") == col("source"), "left").select(
        "file_name",
        *(coalesce(name, lit(0)).alias(name) for name in counts_df.columns[1:]),
        sort_array(array_except(expected_header, "header")).alias("missing_columns"),
        sort_array(array_except("header", expected_header)).alias("extra_columns"),
    )


def slot_coverage(train_df: DataFrame) -> DataFrame:
    """Report each cell's 15-minute slot range, gaps and slots with multiple readings."""
    gap = col("slot") - lag("slot").over(history.cell_timeline()) - 1
    return (
        history.slot_series(labelled(train_df))
        .withColumn("gap", coalesce(gap, lit(0)))
        .groupBy("geohash")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            count("*").alias("slots_seen"),
            count_if(col("readings") > 1).alias("crowded_slots"),
            count_if(col("gap") > 0).alias("gaps"),
            F.max("gap").alias("longest_gap"),
        )
    )


def fallback_coverage(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count test rows by time bin and available history: `cell_hour`, `cell` or `none`.

    Both sides are pre-aggregated before the join, to at most 25 rows per cell.
    """
    train_hours_df = (
        with_hour(labelled(train_df))
        .groupBy("geohash")
        .agg(_hour_bitmask().alias("hours"))
    )
    test_counts_df = (
        with_hour(test_df).groupBy("geohash", "hour").agg(count("*").alias("n"))
    )
    coverage = (
        when(getbit("hours", "hour") == 1, "cell_hour")
        .when(isnotnull("hours"), "cell")
        .otherwise("none")
    )
    counts_df = (
        test_counts_df.join(train_hours_df, "geohash", "left")
        .groupBy(times.time_bin("hour").alias("time_bin"), coverage.alias("coverage"))
        .agg(F.sum("n").alias("row_count"), count_distinct("geohash").alias("cells"))
    )
    bin_total = F.sum("row_count").over(Window.partitionBy("time_bin"))
    return counts_df.withColumn("share", col("row_count") / bin_total)


def estimate_active_cells(train_df: DataFrame) -> DataFrame:
    """Estimate each day's distinct `cells` and `cell_hours`, and the trailing 7-day distinct cells.

    Each task emits one bounded-size sketch per day. The 7-day estimate unions the daily sketches.
    """
    hour = times.hour("clock")
    cell_hash = when(isnotnull("geohash"), xxhash64("geohash"))
    cell_hour_hash = when(
        isnotnull("geohash") & hour.isNotNull(), xxhash64("geohash", hour)
    )
    daily_df = (
        train_df.dropna(subset="day_no")
        .groupBy("day_no")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(cell_hash, SKETCH_BITS).alias("sketch"),
            theta_sketch_estimate(theta_sketch_agg(cell_hour_hash, SKETCH_BITS)).alias(
                "cell_hours"
            ),
        )
        .withColumn("cells", theta_sketch_estimate("sketch"))
    )
    daily_stats = struct("day_no", "row_count", "cells", "cell_hours")
    weekly_df = (
        daily_df.withColumn(
            "age", explode(sequence(lit(0), lit(times.DAYS_PER_WEEK - 1)))
        )
        .groupBy(col("day_no").cast("bigint") + col("age"))
        .agg(
            F.max(when(col("age") == 0, daily_stats)).alias("day"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "cells_7d"
            ),
        )
    )
    return weekly_df.dropna(subset="day").select("day.*", "cells_7d")
