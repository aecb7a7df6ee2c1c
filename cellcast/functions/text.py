"""Parse categories, boolean flags and numbers from raw strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_replace, when

from cellcast.functions.columns import ColumnLike, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted values for boolean flag columns, in lowercase.
TRUE_VALUES = ("true", "yes", "allowed", "1")
FALSE_VALUES = ("false", "no", "not allowed", "0")

# Placeholder category for missing values.
MISSING_CATEGORY = "nan"

_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"


def strip(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return btrim(as_column(text).cast("string"), lit(WHITE_SPACE))


def normalize_category(text: ColumnLike) -> Column:
    """Strip whitespace and replace null with `MISSING_CATEGORY`. Case is preserved."""
    return coalesce(strip(text), lit(MISSING_CATEGORY))


def _is_one_of(text: ColumnLike, accepted_values: tuple[str, ...]) -> Column:
    return coalesce(lower(strip(text)).isin(*accepted_values), lit(False))


def parse_binary_flag(text: ColumnLike) -> Column:
    """Return 1 for `TRUE_VALUES`, ignoring case and padding, and 0 otherwise, including for null."""
    return _is_one_of(text, TRUE_VALUES).cast("int")


def is_valid_flag(text: ColumnLike) -> Column:
    """Check whether `text` is a recognized true or false value."""
    return _is_one_of(text, TRUE_VALUES + FALSE_VALUES)


def parse_number(text: ColumnLike) -> Column:
    """Parse `text` as a finite decimal number, returning null if it is invalid.

    A cast alone is too lenient: it parses `70F` as 70 and accepts `NaN` and `Infinity`.
    """
    text = as_column(text).cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_as(
    text: ColumnLike, sql_type: str, allow_zero_fraction: bool = False
) -> Column:
    """Parse `text` as a string, double, int or bigint, returning null if it is invalid.

    With `allow_zero_fraction`, `2.0` is also accepted as an integer, since some tools export
    integer columns that contain nulls as floats.
    """
    text = as_column(text)
    if sql_type == "string":
        return text
    if sql_type == "double":
        return parse_number(text)
    if allow_zero_fraction:
        text = regexp_replace(text, r"\.0++\z", "")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))
