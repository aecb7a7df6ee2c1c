"""Command-line interface: `python -m cellcast <job> ...`, or `spark-submit` with `__main__.py`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellcast.catalog import all_queries
from cellcast.jobs.end_to_end import run_end_to_end
from cellcast.jobs.features import run_feature_build
from cellcast.jobs.ingest import run_ingest
from cellcast.jobs.training import TrainingOptions, run_training
from cellcast.models.ensemble import DEFAULT_MEMBERS, with_fewer_trees
from cellcast.operators.categories import MAX_NAMED_CATEGORIES
from cellcast.operators.folds import NUM_FOLDS, SEED
from cellcast.session import create_session
from cellcast.sources.feature_tables import FILE_FORMATS
from cellcast.sources.observations import STRICT, CsvPolicy, read_test_ids
from cellcast.storage import discarding_intermediates, write_output


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellcast").setLevel(logging.INFO)
    spark = create_session()
    with discarding_intermediates(spark):
        args.run(spark, args)


def _run_ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    run_ingest(spark, args.input, args.out)


def _run_features_command(spark: SparkSession, args: argparse.Namespace) -> None:
    policy = CsvPolicy(args.quarantine, args.max_extra_columns)
    build_options = args.format, args.history, policy, args.max_named_categories
    run_feature_build(spark, args.train, args.test, args.out, *build_options)


def _run_train_command(spark: SparkSession, args: argparse.Namespace) -> None:
    test_ids = None if args.test_ids is None else read_test_ids(spark, args.test_ids)
    run_training(
        spark, args.train, args.test, args.out, _build_training_options(args), test_ids
    )


def _run_forecast_command(spark: SparkSession, args: argparse.Namespace) -> None:
    run_end_to_end(
        spark, args.train, args.test, args.out, _build_training_options(args)
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.data)
    if args.out is None:
        result_df.show()
    else:
        write_output(result_df, args.out)


def _build_training_options(args: argparse.Namespace) -> TrainingOptions:
    members = (
        DEFAULT_MEMBERS if args.max_trees is None else with_fewer_trees(args.max_trees)
    )
    return TrainingOptions(members, args.folds, args.seed, args.single_file)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellcast", description="Forecast road-traffic demand."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    ingest = subparsers.add_parser(
        "ingest", help="load raw CSV files into typed tables"
    )
    ingest.add_argument(
        "--input", required=True, help="folder with the subfolders train and test"
    )
    ingest.add_argument(
        "--out", required=True, help="folder for the tables and the quarantine"
    )
    ingest.set_defaults(run=_run_ingest_command)

    features = subparsers.add_parser(
        "features", help="build the feature tables and the encoder state"
    )
    _add_path_arguments(features, "observations, as CSV or Parquet", "output folder")
    features.add_argument("--format", choices=FILE_FORMATS, default=FILE_FORMATS[0])
    features.add_argument(
        "--history", action="store_true", help="add lags and rolling means"
    )
    features.add_argument(
        "--quarantine", help="put malformed CSV lines here instead of failing"
    )
    features.add_argument(
        "--max-extra-columns", type=int, default=STRICT.max_extra_columns
    )
    features.add_argument(
        "--max-named-categories",
        type=int,
        default=MAX_NAMED_CATEGORIES,
        help="most categories to get an indicator column each; more share a compact one",
    )
    features.set_defaults(run=_run_features_command)

    train = subparsers.add_parser(
        "train", help="train on feature tables and write checked predictions"
    )
    _add_path_arguments(train, "feature table", "folder for the prediction file")
    train.add_argument(
        "--test-ids", help="raw test input, all of whose rows must be predicted"
    )
    _add_training_options(train)
    train.set_defaults(run=_run_train_command)

    forecast = subparsers.add_parser(
        "forecast", help="run both stages, resuming if they were stopped"
    )
    _add_path_arguments(forecast, "CSV file or folder", "output folder")
    _add_training_options(forecast)
    forecast.set_defaults(run=_run_forecast_command)

    query = subparsers.add_parser(
        "query", help="run one of the ready-made queries on a data folder"
    )
    query_subparsers = query.add_subparsers(required=True, dest="name", metavar="name")
    for name, query_fn in all_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query_fn.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--out", help="write the result here as Parquet instead of showing it"
        )
    query.set_defaults(run=_run_query_command)
    return parser


def _add_path_arguments(
    parser: argparse.ArgumentParser, input_help: str, output_help: str
) -> None:
    parser.add_argument("--train", required=True, help=f"training {input_help}")
    parser.add_argument("--test", required=True, help=f"test {input_help}")
    parser.add_argument("--out", required=True, help=output_help)


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folds", type=int, default=NUM_FOLDS, help="number of cross-validation folds"
    )
    parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of the fold shuffle"
    )
    parser.add_argument(
        "--max-trees", type=int, help="cut each model short, for a quick trial"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write one part file, by one task"
    )
