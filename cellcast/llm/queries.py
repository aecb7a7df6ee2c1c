"""Queries that run the corpus operators on a data directory's full tables with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from cellcast.llm.embedding_duplicates import cluster_duplicate_embeddings
from cellcast.llm.mixing import MixPlan, cyclic_weights, plan_mix
from cellcast.llm.near_duplicates import cluster_near_duplicates
from cellcast.llm.packing import pack_documents
from cellcast.llm.pii.formats import STRICT_FORMATS
from cellcast.llm.pii.redaction import Redactor
from cellcast.llm.quality import MIN_SCORE, QualityClassifier
from cellcast.llm.tables import read_corpus_table
from cellcast.llm.token_files import read_token_files, write_token_files
from cellcast.llm.tokens import Vocabulary
from cellcast.llm.url_filter import ALLOW, BLOCK, UrlRule, is_noisy_page, classify_urls
from cellcast.storage import new_temp_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document by the standard mix, with its source's target."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its duplicate cluster."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return standard_packing(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), 0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and `held_out` flag."""
    score = standard_classifier(spark, data_dir).score().alias("score")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_docs = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored_docs.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its path template."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, is_noisy_page()
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back, with a checksum per document."""
    output_dir = new_temp_path(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, vocabulary
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", Redactor.from_made_up_examples().spans().alias("found")
    )
    strict_spans = F.filter("found", lambda span: span["strict"])
    return spans_df.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_FORMATS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def standard_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on a 75% split of the labels in `data_dir`."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a 150% word budget, source weights cycling 3, 1, 2, and at most two epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 word-level tokens, with an `ids_crc32` per chunk."""
    chunks = pack_documents(docs, Vocabulary.load("word_bpe_49k.json", end_id=1))
    return chunks.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "cost", "ids"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
