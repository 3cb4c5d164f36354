"""Exact token statistics for a corpus, derived from a single histogram of document lengths.

The distinct lengths sum to at most the total token count, so the histogram has at most about
``sqrt(2 * total_tokens)`` rows. Its suffix sums give the totals for any context limit without rescanning the texts.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.encoding import map_encoded
from tripmetrics.operators.running import running


def count_document_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``length`` per row, including duplicates. Null and empty texts have length 0."""

    def build_length_batch(doc_ids, _, counts) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "length": counts})

    return map_encoded(
        docs, tokenizer_path, build_length_batch, "doc_id bigint, length bigint"
    )


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct ``length`` with its ``n_documents``, or no rows for an empty corpus.

    With that length as the context limit, ``longer_documents`` is the number of truncated documents and
    ``truncated_tokens`` is the number of tokens remaining after truncation. ``quantile`` is the fraction of documents
    that fit. ``total_documents`` and ``total_tokens`` are the same in every row.
    """
    length = F.col("length")
    count = F.col("n_documents")
    histogram = (
        count_document_tokens(docs, tokenizer_path)
        .groupBy("length")
        .agg(F.count("*").alias("n_documents"))
    )
    totals = running(
        histogram.withColumn("n_tokens", length * count),
        [],
        [length.desc()],
        ["n_documents", "n_tokens"],
    )
    total_documents = F.col("overall_n_documents")
    total_tokens = F.col("overall_n_tokens")
    longer_documents = F.col("running_n_documents") - count
    dropped_tokens = F.col("running_n_tokens") - length * F.col("running_n_documents")
    return totals.select(
        "length",
        "n_documents",
        longer_documents.alias("longer_documents"),
        (total_tokens - dropped_tokens).alias("truncated_tokens"),
        ((total_documents - longer_documents) / total_documents).alias("quantile"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def _aggregate_to_rows(histogram: DataFrame, aggregates: list[Column]) -> DataFrame:
    return histogram.agg(F.array(*aggregates).alias("answers")).select(
        F.inline("answers")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``longer_documents`` and ``truncated_tokens`` per ``context_limit``, even if not an observed length."""

    def build_aggregate(limit: int) -> Column:
        # Start from the smallest length above the limit and subtract the difference for each longer document.
        is_longer = F.col("length") > limit
        n_at_or_above = F.col("longer_documents") + F.col("n_documents")
        remaining_tokens = (
            F.col("truncated_tokens") - (F.col("length") - limit) * n_at_or_above
        )
        tokens_at_limit = F.min_by(remaining_tokens, F.when(is_longer, F.col("length")))
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            F.coalesce(F.max(F.when(is_longer, n_at_or_above)), F.lit(0)).alias(
                "longer_documents"
            ),
            F.coalesce(tokens_at_limit, F.max("total_tokens"), F.lit(0)).alias(
                "truncated_tokens"
            ),
        )

    return _aggregate_to_rows(histogram, [build_aggregate(limit) for limit in limits])


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` covering each fraction (``share``) of documents, or null for an empty corpus."""

    def build_aggregate(quantile: float) -> Column:
        length = F.min(F.when(F.col("quantile") >= quantile, F.col("length")))
        return F.struct(F.lit(float(quantile)).alias("share"), length.alias("length"))

    return _aggregate_to_rows(
        histogram, [build_aggregate(quantile) for quantile in quantiles]
    )
