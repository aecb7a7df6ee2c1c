"""Feature table schema and selection of model input columns."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from cellcast.functions.columns import as_column, quote_identifier
from cellcast.functions.text import parse_number
from cellcast.operators.categories import parse_compact_size, indicator_array
from cellcast.operators.enrich import CYCLE_COLUMNS
from cellcast.schema import CATEGORY_COLUMNS, SOURCE_COLUMNS

# Feature table column order: leading columns, one indicator per category, then trailing columns.
LEADING_TYPES = {
    "row_id": "bigint",
    "day_no": "int",
    "demand": "double",
    "road_type": "string",
    "lanes": "int",
    "large_vehicles": "int",
    "landmarks": "int",
    "temperature": "double",
    "weather": "string",
    "latitude": "double",
    "longitude": "double",
    "geohash_precision": "int",
    "hour": "int",
    "minute": "int",
    "second": "int",
    "time_minutes": "int",
    "day_of_week": "int",
    **dict.fromkeys(CYCLE_COLUMNS, "double"),
    "road_type_le": "int",
    "weather_le": "int",
}
TRAILING_TYPES = {
    "geohash_demand_mean": "double",
    "geohash_demand_std": "double",
    "geohash_count": "bigint",
    "road_weather_le": "int",
    "geo_hour_demand_mean": "double",
}

# Raw string and intermediate columns that are superseded by features and dropped from the output.
INTERMEDIATE_COLUMNS = (
    "geohash",
    "clock",
    "time_bin",
    "lat_err",
    "lon_err",
    "road_type_raw",
    "weather_raw",
    "road_weather_interaction",
)

# Identifier, label, metadata and unencoded category columns. These must never be model inputs.
NON_FEATURES = (
    "split",
    "fold",
    "row_id",
    "delivery_id",
    "received_at",
    "demand",
    *SOURCE_COLUMNS,
    *CATEGORY_COLUMNS,
)

_STORED_TYPES = {**LEADING_TYPES, **TRAILING_TYPES, "line_no": "bigint"}
_INDICATOR = re.compile(rf"({'|'.join(CATEGORY_COLUMNS)})_\d+(_\w+)?")


def get_column_type(name: str) -> str:
    """Return the SQL type of a feature table column. Extra input columns default to string."""
    is_indicator = _INDICATOR.fullmatch(name) or parse_compact_size(name)
    return _STORED_TYPES.get(name, "int" if is_indicator else "string")


def order_feature_columns(df: DataFrame, indicator_columns: Sequence[str]) -> DataFrame:
    """Select features in standard order, dropping intermediates and placing extra columns last."""
    standard_columns = ["split", *LEADING_TYPES, *indicator_columns, *TRAILING_TYPES]
    input_columns = df.columns
    extra_columns = [
        name
        for name in input_columns
        if name not in (*standard_columns, *INTERMEDIATE_COLUMNS)
    ]
    return df.selectExpr(
        *(
            quote_identifier(name)
            for name in [*standard_columns, *extra_columns]
            if name in input_columns
        )
    )


def select_feature_columns(train_df: DataFrame, *other_dfs: DataFrame) -> list[str]:
    """Return the names of the feature columns common to all inputs, in `train_df` order."""
    common_columns = set(train_df.columns).intersection(
        *(df.columns for df in other_dfs)
    )
    return [
        name
        for name in train_df.columns
        if name in common_columns and name not in NON_FEATURES
    ]


def feature_width(name: str) -> int:
    """Return a column's width in the feature vector: 1, except for compact indicators."""
    return parse_compact_size(name) or 1


def feature_array(df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Assemble the given columns into an unscaled array of doubles. Missing values stay null."""
    dtypes = dict(df.dtypes)
    arrays = (
        (
            indicator_array(compact_name, parse_compact_size(compact_name))
            if compact_name
            else F.array(*(_to_numeric(name, dtypes[name]) for name in group))
        )
        for compact_name, group in groupby(
            feature_names, lambda name: parse_compact_size(name) and name
        )
    )
    return concat(*(array.cast("array<double>") for array in arrays))


def _to_numeric(name: str, sql_type: str) -> Column:
    if sql_type in ("int", "bigint", "double"):
        return as_column(name)
    return (
        as_column(name).cast("double") if sql_type == "boolean" else parse_number(name)
    )
