"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Filters run first to reduce the input to the expensive stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.corpus import WHITESPACE
from tripmetrics.llm.exact_dedup import drop_exact_duplicates
from tripmetrics.llm.jaccard_join import drop_near_duplicates
from tripmetrics.llm.quality_classifier import drop_low_quality
from tripmetrics.llm.queries import (
    build_packing_layout,
    train_quality_model,
    read_table,
)
from tripmetrics.llm.substring_dedup import remove_repeated_spans
from tripmetrics.session import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long repeated span and update ``n_chars``.

    Documents that lose all their words are dropped. Documents that were already blank are kept.
    """
    removed_count_col = "removed" + "_" * max(map(len, docs.columns))
    is_unchanged = F.col(removed_count_col) == 0
    deduped_df = remove_repeated_spans(docs, count_as=removed_count_col).filter(
        is_unchanged | F.col("text").rlike(f"[^{WHITESPACE}]")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(removed_count_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its position in a training sequence. Null text yields one end token."""
    return build_packing_layout(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet to a new directory ``<output_dir>/<stage>`` and read back for the next stage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
