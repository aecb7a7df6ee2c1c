"""Small helpers for naming and reshaping columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """A column name in the form that SQL reads literally, dots and backticks included."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def as_column(value: ColumnLike) -> Column:
    """A column as it is, or the column with exactly this name."""
    return value if isinstance(value, Column) else col(quote_identifier(value))


def unpivot(values: Mapping[str, Column], label: str, value: str) -> Column:
    """Generator: one row per entry of `values`, with its name as `label` and itself as `value`."""
    entries = (
        struct(lit(name).alias(label), column.alias(value))
        for name, column in values.items()
    )
    return inline(array(*entries))
