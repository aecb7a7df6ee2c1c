"""Hadoop file system utilities and intermediate storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_tracked_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_made", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    Uses `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory. Only a
    local session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cellcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return _track_folder(
        f"{get_checkpoint_dir(spark)}/cellcast-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def _track_folder(folder: str) -> str:
    if (tracked := _tracked_folders.get()) is not None:
        tracked.append(folder)
    return folder


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary directories and checkpoints created in this context.

    DataFrames built in the context may depend on those files and must not be used afterwards.
    """
    tracked: list[str] = []
    token = _tracked_folders.set(tracked)
    try:
        yield
    finally:
        _tracked_folders.reset(token)
        for folder in tracked:
            remove_temp_folder(spark, folder)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the checkpoint directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, preserving partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _track_folder(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


def literal_table(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def write_output(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write `df` to `path`, overwriting any previous output.

    Raises FileExistsError if `path` contains anything other than output with the same layout, so
    a mistyped path cannot delete unrelated files.
    """
    fs, target = _resolve_hadoop_path(df.sparkSession, path)
    if fs.exists(target):
        partitions = (f"{column}=*" for column in partition_by)
        output_globs = [
            "_SUCCESS",
            "_temporary",
            ".*.crc",
            f"part-*.{file_format}*",
            *partitions,
        ]
        output_entries = (
            fs.globStatus(target.suffix(f"/{{{','.join(output_globs)}}}")) or ()
        )
        if len(output_entries) < len(fs.listStatus(target)):
            raise FileExistsError(
                f"Not replacing {path}, which is not an earlier output."
            )
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.format(file_format).partitionBy(*partition_by).save(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so it resolves the same way on every node."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, with `description` in the message, if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether `output_dir` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{output_dir}/_SUCCESS")


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` below the root, using the parent directory for a file."""
    fs, qualified_path = _resolve_hadoop_path(spark, path)
    return qualified_path.depth() - int(fs.getFileStatus(qualified_path).isFile())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, such as a progress marker."""
    fs, qualified_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(qualified_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if it does not exist."""
    fs, qualified_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(qualified_path):
        return None
    stream = fs.open(qualified_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
