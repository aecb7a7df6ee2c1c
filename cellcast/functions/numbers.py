"""Numeric column helpers with explicit null and NaN handling."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    sin,
    when,
)

from cellcast.functions.columns import ColumnLike, as_column

CYCLICAL_DECIMALS = 12


def double(value: float | None) -> Column:
    """Return a nullable literal of type double."""
    return lit(value).cast("double")


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null, since NaN propagates through sums and is included in counts."""
    return nanvl(value, double(None))


def is_present(value: ColumnLike) -> Column:
    """Check that a number is neither null nor NaN."""
    return isnotnull(value) & ~isnan(value)


def clip(value: ColumnLike, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip `value` to [low, high]. Null and NaN return null rather than one of the bounds."""
    return when(is_present(value), least(greatest(value, lit(low)), lit(high)))


def cyclical_encode(value: ColumnLike, period: float | None) -> tuple[Column, Column]:
    """Encode `value` as a (sine, cosine) pair, or as nulls if `period` is None or 0.

    Both are rounded to twelve decimals so that multiples of pi/2 give an exact 0.0, never -0.0.
    """
    angle = as_column(value) * math.tau / double(period or None)
    scale = 10.0**CYCLICAL_DECIMALS
    sine, cosine = (
        rint(trig_fn(angle) * scale) / scale + 0.0 for trig_fn in (sin, cos)
    )
    return sine, cosine
