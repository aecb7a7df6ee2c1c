"""Shared Spark and DuckDB test helpers, including comparisons with floating-point tolerance."""

import math
import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd

from cellcast.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_to_pandas(data_dir, statement):
    """Return the result of `run_sql` as a pandas DataFrame."""
    columns, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=columns)


def close(left, right, tolerance=1e-9):
    """Return whether two values or sequences are equal, comparing floats within `tolerance`."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right, strict=False)
        return len(left) == len(right) and all(close(a, b, tolerance) for a, b in pairs)
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return type(left) is type(right) and left == right


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of rows match within `tolerance`, ignoring row order."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else rows.collect()),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    pairs = zip(actual, expected, strict=True)
    mismatches = [(a, b) for a, b in pairs if not close(a, b, tolerance)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that a DataFrame matches a DuckDB result: columns in order, rows in any order."""
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df, rows)


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session config, restoring it on exit."""
    previous = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


# Disable auto-broadcast joins and AQE coalescing so small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing an executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def values(df, *columns):
    """Collect one column or expression as values, or several as tuples, preserving row order."""
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def r2(pdf, prediction_col="prediction"):
    """Return the R2 score of `prediction_col` against `demand` in a pandas DataFrame."""
    return 1 - ((pdf[prediction_col] - pdf.demand) ** 2).mean() / pdf.demand.var(ddof=0)


def read_csv_parts(directory):
    """Read CSV part files in filename order and return the distinct headers and all data lines."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return {lines[0] for lines in parts}, [
        line for lines in parts for line in lines[1:]
    ]


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
