"""From raw documents to packed training sequences, in five stages.

Each stage consumes the output of the previous one. All but the last return exactly the columns of
`documents`. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cellcast.llm.near_duplicates import keep_one_of_each, cluster_near_duplicates
from cellcast.llm.pii.redaction import Redactor
from cellcast.llm.queries import standard_classifier, standard_mix, standard_packing
from cellcast.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from cellcast.session import create_session
from cellcast.storage import discarding_intermediates, materialize, write_output


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7.

    The classifier is trained on the labelled documents in `data_dir`. Each row is scored only on
    its full text, and null text is treated as empty.
    """
    return standard_classifier(spark, data_dir).keep_good(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID in each cluster.

    Repeated rows are kept once. Rows with no words or a null ID are never treated as duplicates.
    """
    return keep_one_of_each(
        docs.select(*DOCUMENT_COLUMNS), cluster_near_duplicates(docs)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No rows are dropped.

    Null text stays null and keeps its original `n_chars`.
    """
    redacted = Redactor.from_made_up_examples().redact(docs.select(*DOCUMENT_COLUMNS))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that sources reach their target weights.

    Copies keep their `doc_id`. Null counts as a separate source. Texts with no words are excluded.
    """
    return standard_mix(docs).apply(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences, returning one row per chunk.

    Null or empty text yields only the end-of-text token. Long texts are split into several chunks.
    """
    return standard_packing(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline on the data directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the packed pieces, as Parquet"
    )
    args = parser.parse_args()
    spark = create_session()
    with discarding_intermediates(spark):
        write_output(run(spark, args.data), args.out)


if __name__ == "__main__":
    main()
