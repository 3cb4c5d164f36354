"""Jobs that run each operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url), each stored as a Parquet file or directory named ``<name>.parquet``.
"""

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.corpus import in_fold, select_texts, words
from tripmetrics.llm.encoding import get_tokenizer_path
from tripmetrics.llm.exact_dedup import find_duplicate_groups
from tripmetrics.llm.jaccard_join import find_similarity_clusters
from tripmetrics.llm.language_model import fit_language_model
from tripmetrics.llm.packing import pack_best_fit, split_documents
from tripmetrics.llm.quality_classifier import (
    DEFAULT_MIN_SCORE,
    QualityModel,
    fit_quality_model,
)
from tripmetrics.llm.quality_rules import evaluate_quality
from tripmetrics.llm.segmentations import sample_segmentations
from tripmetrics.llm.substring_dedup import remove_repeated_spans
from tripmetrics.llm.token_counts import compute_length_histogram
from tripmetrics.llm.url_filter import classify_urls
from tripmetrics.sources.datasets import locate

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Holdout split for each model, as (fold index, number of folds).
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (0, 10)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(locate(spark, data_dir, name).path)


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL that reproduces a job's result, or its model-independent part, from the same tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of document lengths in tokens, with truncation totals for each context limit."""
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_similarity_clusters(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the words left after deduplication."""
    deduplicated = remove_repeated_spans(
        select_texts(read_table(spark, data_dir, "documents")).drop("text_hash")
    )
    return deduplicated.withColumn("kept", words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = split_documents(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the directory's labels, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and return each document's score and predicted label."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    held_out = in_fold(*QUALITY_HOLDOUT).alias("held_out")
    scored = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", held_out, score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_MIN_SCORE).cast("int")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with inclusion scores and a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that is kept from its group of exact duplicates."""
    groups = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.drop("text_hash").withColumnRenamed("digest", "text_sha256")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the corpus with a 10% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    scored = fit_language_model(docs.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


JOBS = {
    job.__name__: job
    for job in (
        token_histogram,
        jaccard_join,
        substring_dedup,
        best_fit_packing,
        quality_rules,
        quality_classifier,
        sampled_segmentations,
        url_filter,
        exact_dedup,
        lm_scoring,
    )
}
