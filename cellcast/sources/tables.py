"""Schemas and readers for input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.splits import union_splits
from cellcast.schema import OBSERVATION_TYPES, to_ddl

_UNLABELLED_TYPES = {
    name: dtype for name, dtype in OBSERVATION_TYPES.items() if name != "demand"
}
_MEMBER_PREDICTIONS_SCHEMA = (
    "row_id bigint, fold int, pred_a double, pred_b double, pred_c double"
)

SCHEMAS = {
    "traffic_train": to_ddl(OBSERVATION_TYPES),
    "traffic_test": to_ddl(
        {"row_id": "bigint", "line_no": "bigint", **_UNLABELLED_TYPES}
    ),
    "traffic_feed": f"delivery_id bigint, received_at timestamp_ntz, {to_ddl(OBSERVATION_TYPES)}",
    "traffic_csv": "file_name string, line_no bigint, line_text string",
    "member_holdout": _MEMBER_PREDICTIONS_SCHEMA,
    "member_test": _MEMBER_PREDICTIONS_SCHEMA,
    "submission_files": "submission_id bigint, file_name string, header_names array<string>",
    "submission_rows": "submission_id bigint, line_no bigint, row_id bigint, demand double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training observations."""
    return read_table(spark, data_dir, "traffic_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test observations."""
    return read_table(spark, data_dir, "traffic_test")


def read_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test splits as separate DataFrames."""
    return read_train(spark, data_dir), read_test(spark, data_dir)


def read_combined_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the training and test splits, tagging each row with its `split`."""
    return union_splits(*read_splits(spark, data_dir))


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream deliveries from a Parquet landing directory or a single Parquet file."""
    reader = spark.readStream.schema(SCHEMAS["traffic_feed"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source only accepts a single file as a glob, which also works for directories.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
