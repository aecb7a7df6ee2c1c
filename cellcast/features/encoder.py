"""Feature encoders that are fitted once and can then be applied to any observations."""

from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.concurrency import run_concurrently
from cellcast.features import layout
from cellcast.functions.text import parse_number
from cellcast.operators import enrich
from cellcast.operators.categories import (
    INDICATOR_ARRAYS,
    MAX_NAMED_CATEGORIES,
    CategoryEncoder,
    InteractionEncoder,
)
from cellcast.operators.quantiles import exact_median
from cellcast.operators.sizing import repartition_small_input
from cellcast.operators.splits import union_by_name
from cellcast.operators.target import CellStatistics
from cellcast.schema import CATEGORY_COLUMNS
from cellcast.storage import materialize


def with_parsed_features(rows: DataFrame) -> DataFrame:
    """Add the stateless features parsed from string columns: location, flags and time of day."""
    return enrich.with_time_of_day(enrich.with_flags(enrich.with_location(rows)))


@dataclass(frozen=True)
class ContextEncoder:
    """Encoder for location, time, road and weather features. It never uses labels."""

    categories: CategoryEncoder
    interaction: InteractionEncoder
    day_period: int | None
    temperature_median: float | None

    @classmethod
    def fit(cls, train_df: DataFrame, *unlabelled_dfs: DataFrame) -> Self:
        """Fit the temperature median on `train_df`, and vocabularies and day period on all inputs."""
        combined_df = union_by_name(
            df.select(*CATEGORY_COLUMNS, "day_no") for df in (train_df, *unlabelled_dfs)
        )
        fit_actions = [
            partial(_fit_categories_and_days, combined_df),
            partial(exact_median, train_df, parse_number("temperature")),
        ]
        categories_and_days, median = run_concurrently(
            train_df.sparkSession, fit_actions
        )
        return cls(*categories_and_days, median)

    def transform(
        self,
        rows: DataFrame,
        packed: bool = False,
        max_named_categories: int = MAX_NAMED_CATEGORIES,
    ) -> DataFrame:
        """Return the feature table with one row per input row. Unknown columns pass through.

        Categories are one-hot encoded with one indicator column each. Above `max_named_categories`,
        they share a single compact column that produces the same feature vectors. With `packed`, the
        indicators are returned as two arrays instead, so the schema does not depend on the data.
        """
        return self.complete(with_parsed_features(rows), packed, max_named_categories)

    def complete(
        self,
        parsed_df: DataFrame,
        packed: bool = False,
        max_named_categories: int = MAX_NAMED_CATEGORIES,
    ) -> DataFrame:
        """Like `transform`, but take the output of `with_parsed_features`, so encoders can share it."""
        df = enrich.with_time_cycles(parsed_df, self.day_period)
        df = enrich.impute_numeric(df, "temperature", self.temperature_median)
        df = self.interaction.with_code(self.categories.with_codes(df))
        if packed:
            return layout.order_feature_columns(
                self.categories.with_indicator_arrays(df), INDICATOR_ARRAYS
            )
        indicator_columns = list(
            chain(*self.categories.indicator_names(max_named_categories).values())
        )
        return layout.order_feature_columns(
            self.categories.with_indicator_columns(df, max_named_categories),
            indicator_columns,
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """All fitted state of the feature build: the context encoder and the demand statistics."""

    context: ContextEncoder
    demand: CellStatistics

    @classmethod
    def fit(cls, train_df: DataFrame, *unlabelled_dfs: DataFrame) -> Self:
        """Fit on `train_df`. `unlabelled_dfs` only extend the vocabularies and the day period."""
        fit_actions = [
            partial(ContextEncoder.fit, train_df, *unlabelled_dfs),
            partial(CellStatistics.fit, train_df),
        ]
        return cls(*run_concurrently(train_df.sparkSession, fit_actions))

    def transform(
        self,
        rows: DataFrame,
        packed: bool = False,
        max_named_categories: int = MAX_NAMED_CATEGORIES,
    ) -> DataFrame:
        """Return the feature table for `rows`. Any input labels pass through but are never used.

        Demand statistics are joined first so that any shuffle moves only the raw columns.
        """
        return self.context.transform(
            self.demand.attach(repartition_small_input(rows)),
            packed,
            max_named_categories,
        )


def _fit_categories_and_days(
    rows: DataFrame,
) -> tuple[CategoryEncoder, InteractionEncoder, int | None]:
    """Fit the category encoder, interaction encoder and day period with a single input scan.

    The input is pre-aggregated to one row per distinct raw (road type, weather) pair.
    """
    aggregated_df = materialize(
        rows.groupBy(*CATEGORY_COLUMNS).agg(F.max("day_no").alias("day_no"))
    )
    fit_actions = [
        partial(CategoryEncoder.fit, aggregated_df),
        partial(enrich.fit_day_period, aggregated_df),
    ]
    category_encoder, day_period = run_concurrently(rows.sparkSession, fit_actions)
    return (
        category_encoder,
        InteractionEncoder.fit(category_encoder.with_codes(aggregated_df)),
        day_period,
    )
