"""Label encoding and one-hot encoding for road type, weather and their interaction."""

import re
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
)

from cellcast.concurrency import run_concurrently
from cellcast.functions.text import normalize_category
from cellcast.operators.joins import lookup_join
from cellcast.operators.ranking import with_row_number
from cellcast.schema import CATEGORY_COLUMNS
from cellcast.storage import literal_table, materialize

# Vocabularies up to this size are sorted on the driver.
SMALL_VOCABULARY_LIMIT = 10_000

# Above this cardinality, a column's one-hot encoding is stored in compact form by default: a single
# column such as `weather_one_of_25000`, which holds the index of the indicator that is 1.
MAX_NAMED_CATEGORIES = 1000

INDICATOR_ARRAYS = tuple(f"{column}_onehot" for column in CATEGORY_COLUMNS)

_NAME_HINT_LENGTH = 32
_COMPACT_COLUMN_PATTERN = re.compile(rf"(?:{'|'.join(CATEGORY_COLUMNS)})_one_of_(\d+)")


def parse_compact_size(name: str) -> int | None:
    """Parse the number of indicators from a compact column name; return None for other names."""
    return int(match[1]) if (match := _COMPACT_COLUMN_PATTERN.fullmatch(name)) else None


def indicator_array(code_column: str, size: int) -> Column:
    """One-hot encode `code_column` as an array of length `size`; all 0 for an unseen category."""
    zero = lit(0)
    trailing_zeros = array_repeat(zero, size - col(code_column))
    return F.slice(
        concat(array_repeat(zero, code_column), array(lit(1)), trailing_zeros), 1, size
    )


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from a column's distinct strings (`item`) to 0-based `code`s in code point order."""

    table: DataFrame
    size: int

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_local_size: int = SMALL_VOCABULARY_LIMIT
    ) -> Self:
        """Index a non-null column's values, using a distributed sort above `max_local_size`."""
        distinct_df = df.select(col(column).alias("item")).distinct()
        items = sorted(
            row.item for row in distinct_df.limit(max_local_size + 1).collect()
        )
        if len(items) <= max_local_size:
            records = [(item, code) for code, item in enumerate(items)]
            vocabulary_df = literal_table(
                df.sparkSession, records, "item string, code int"
            )
            return cls(vocabulary_df, len(items))
        ranked_df = with_row_number(distinct_df, ["item"])
        vocabulary_df = ranked_df.select(
            "item", (col("pos") - 1).cast("int").alias("code")
        )
        return cls(vocabulary_df, vocabulary_df.count())

    @cached_property
    def _items(self) -> list[str]:
        return sorted(row.item for row in self.table.collect())

    def encode(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Label-encode `column` as `output_column`. Unseen values get the code `self.size`."""
        codes_df = self.table.select(
            col("item").alias(column), col("code").alias(output_column)
        )
        joined_df = lookup_join(df, codes_df, [column])
        return joined_df.withColumn(
            output_column, coalesce(output_column, lit(self.size))
        )

    def indicator_names(self, prefix: str, max_named: int) -> list[str]:
        """Return one column name per item, such as `weather_3_Fog`, or the single compact name.

        The code prevents name collisions in Spark and many file formats between items that differ
        only in case or punctuation. The suffix after it is only for readability.
        """
        if self.size > max_named:
            return [f"{prefix}_one_of_{self.size}"]
        hints = (
            re.sub(r"[^A-Za-z0-9]+", "_", item)[:_NAME_HINT_LENGTH]
            for item in self._items
        )
        return [
            f"{prefix}_{code}_{hint}".rstrip("_") for code, hint in enumerate(hints)
        ]


def with_categories(df: DataFrame) -> DataFrame:
    """Add the normalized category columns `road_type_raw` and `weather_raw`."""
    return df.withColumns(
        {f"{column}_raw": normalize_category(column) for column in CATEGORY_COLUMNS}
    )


def distinct_category_combinations(df: DataFrame) -> DataFrame:
    """Return the distinct (road type, weather) pairs, which are sufficient to fit the encoders."""
    return materialize(df.select(*CATEGORY_COLUMNS).distinct())


@dataclass(frozen=True)
class CategoryEncoder:
    """Label and one-hot encoder for road type and weather, with one vocabulary per column."""

    vocabularies: dict[str, Vocabulary]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit a vocabulary for each category column of `df`."""
        normalized_df = with_categories(df)
        fit_tasks = [
            partial(Vocabulary.fit, normalized_df, f"{column}_raw")
            for column in CATEGORY_COLUMNS
        ]
        return cls(
            dict(
                zip(
                    CATEGORY_COLUMNS,
                    run_concurrently(df.sparkSession, fit_tasks),
                    strict=True,
                )
            )
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add each column's normalized value as `<column>_raw` and its code as `<column>_le`."""
        df = with_categories(df)
        for column, vocabulary in self.vocabularies.items():
            df = vocabulary.encode(df, f"{column}_raw", f"{column}_le")
        return df

    def with_indicator_arrays(self, encoded_df: DataFrame) -> DataFrame:
        """Add each column's one-hot encoding as the array `<column>_onehot`."""
        return encoded_df.withColumns(
            {
                f"{column}_onehot": indicator_array(f"{column}_le", vocabulary.size)
                for column, vocabulary in self.vocabularies.items()
            }
        )

    def indicator_names(
        self, max_named: int = MAX_NAMED_CATEGORIES
    ) -> dict[str, list[str]]:
        """Return the indicator column names for each category column, ordered by code."""
        return {
            column: vocabulary.indicator_names(column, max_named)
            for column, vocabulary in self.vocabularies.items()
        }

    def with_indicator_columns(
        self, encoded_df: DataFrame, max_named: int = MAX_NAMED_CATEGORIES
    ) -> DataFrame:
        """Add one named 0/1 column per category, or the compact form above `max_named`."""
        indicator_exprs = [
            (
                f"{column}_le AS {name}"
                if parse_compact_size(name)
                else f"INT({column}_le = {code}) {name}"
            )
            for column, names in self.indicator_names(max_named).items()
            for code, name in enumerate(names)
        ]
        return encoded_df.selectExpr("*", *indicator_exprs)

    def pack_indicator_columns(self, df: DataFrame) -> DataFrame:
        """Replace the named or compact indicator columns with the two one-hot arrays."""
        for column, names in self.indicator_names().items():
            size = self.vocabularies[column].size
            one_hot = (
                array(*names) if len(names) == size else indicator_array(*names, size)
            )
            df = df.withColumn(f"{column}_onehot", one_hot.cast("array<int>")).drop(
                *names
            )
        return df


@dataclass(frozen=True)
class InteractionEncoder:
    """Label encoder for the observed combinations of road type code and weather code."""

    vocabulary: Vocabulary

    @classmethod
    def fit(cls, encoded_df: DataFrame) -> Self:
        """Fit the interaction vocabulary on the output of `CategoryEncoder.with_codes`."""
        return cls(
            Vocabulary.fit(cls._with_pair(encoded_df), "road_weather_interaction")
        )

    def with_code(self, encoded_df: DataFrame) -> DataFrame:
        """Add the string column `road_weather_interaction` and its code `road_weather_le`."""
        interaction_df = self._with_pair(encoded_df)
        return self.vocabulary.encode(
            interaction_df, "road_weather_interaction", "road_weather_le"
        )

    @staticmethod
    def _with_pair(encoded_df: DataFrame) -> DataFrame:
        interaction = concat_ws("_", "road_type_le", "weather_le")
        return encoded_df.withColumn("road_weather_interaction", interaction)
