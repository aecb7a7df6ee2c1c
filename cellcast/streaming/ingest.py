"""Streaming ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cellcast.jobs.ingest import INGESTED_TYPES, QUARANTINE, route_lines
from cellcast.operators.splits import union_by_name
from cellcast.sources import csv_files
from cellcast.sources.batch_tables import BatchTable
from cellcast.streaming.job import StreamJob

# Audit table with one row per ingested file, so files without data rows are also recorded.
FILES = "files"


class CsvIngestStream(StreamJob):
    """Append lines from `csv_files.watch_folder` to typed per-split tables or a quarantine table.

    Files must be moved into the directory atomically. Each is read once, using its own header.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.tables = BatchTable(spark, f"{folder}/tables", INGESTED_TYPES)

    def is_stored(self, batch_id: int) -> bool:
        return self.tables.has(batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = csv_files.number_lines(batch_df)
        headers = csv_files.file_headers(lines)
        files = headers.select(
            "file_name",
            csv_files.split_of_file().alias("split"),
            lit(FILES).alias("table"),
        )
        routed_lines = route_lines(csv_files.parse_lines(lines, headers))
        self.tables.write(
            batch_id, union_by_name([routed_lines, files]), partition_by=["table"]
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows ingested so far into the `train`, `test` or `quarantine` table."""
        return self.tables.read().filter(col("table") == name).drop("table", "batch")

    def read(self) -> DataFrame:
        """Return the loaded, labelled and rejected row counts and the day range for each file."""
        return (
            self.tables.read()
            .groupBy("file_name", "split")
            .agg(
                count_if(col("status") == csv_files.OK).alias("loaded_rows"),
                count("demand").alias("labelled_rows"),
                count_if(col("table") == QUARANTINE).alias("rejected_rows"),
                F.min("day_no").alias("first_day"),
                F.max("day_no").alias("last_day"),
            )
        )
