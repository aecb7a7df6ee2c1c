"""Helpers for reading, sanitizing and sampling the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod

from cellcast.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_OVERSAMPLE_ROWS = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns are not shuffled and cannot collide."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def hash_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected and ordered by `hash_col`.

    Prefiltering avoids having every task send its own top `limit` rows to the final merge.
    """
    prefiltered_df = df.filter(
        pmod(hash_col, max(df.count(), 1)) < 2 * limit + _OVERSAMPLE_ROWS
    )
    return prefiltered_df.orderBy(hash_col).limit(limit)
