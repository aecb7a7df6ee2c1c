"""Optional history features: lags, rolling means and out-of-fold target encodings."""

from functools import partial

from pyspark.sql import DataFrame

from cellcast.concurrency import run_concurrently
from cellcast.functions.numbers import nan_to_null
from cellcast.operators import history
from cellcast.operators.folds import fold_from_row_id
from cellcast.operators.out_of_fold import CategoryMeans
from cellcast.operators.sizing import repartition_small_input
from cellcast.operators.splits import union_by_name
from cellcast.schema import CATEGORY_COLUMNS

HISTORY_FEATURES = (
    *(f"lag_{offset}" for offset in history.LAG_SLOTS),
    *(
        f"{kind}_{days}d"
        for kind in ("mean", "slot_mean")
        for days in history.ROLLING_DAYS
    ),
    *(f"{column}_te" for column in CATEGORY_COLUMNS),
)


def add_history_features(
    train_df: DataFrame, test_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `slot` and `HISTORY_FEATURES` to both splits without leaking a row's own label."""
    train_folds_df = train_df.withColumns(
        {"fold": fold_from_row_id(), "demand": nan_to_null("demand")}
    )
    splits = repartition_small_input(train_folds_df), test_df.drop("demand")
    build_history = partial(
        history.history_table, union_by_name(splits), history.all_history()
    )
    actions = [partial(CategoryMeans.fit, train_folds_df), build_history]
    category_means, history_df = run_concurrently(train_df.sparkSession, actions)
    train_history_df, test_history_df = (
        history.attach_history(df, history_df) for df in splits
    )
    return category_means.attach(train_history_df).drop("fold"), category_means.attach(
        test_history_df
    )
