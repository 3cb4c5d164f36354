"""Exact deduplication with skew-safe salted aggregation, using only built-in Spark functions.

Duplicates are aggregated in three stages: within each task, per digest and salt, and then globally. The full text is
part of the grouping key at every stage, so hash collisions cannot merge different texts, and a text with a billion
duplicates reaches the final stage as at most one row per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.corpus import (
    DOCUMENT_KEY,
    select_kept_rows,
    lower_ascii,
    select_texts,
)
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

# Maximum number of 64-bit rows in the bitmap of duplicate digests, regardless of corpus size.
_BITMAP_WORDS = 1 << 21


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _find_duplicate_candidates(contents: DataFrame, digests: DataFrame) -> DataFrame:
    """Return all rows with a duplicate digest, plus a few false positives. The rest are unique and skip the shuffle."""
    word_index = (
        F.shiftright(F.xxhash64("digest"), 6)
        .bitwiseAND(_BITMAP_WORDS - 1)
        .alias("word")
    )
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(digest) & 63))")
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    bitmap = duplicate_digests.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    return (
        contents.select("*", word_index)
        .join(F.broadcast(bitmap), "word")
        .filter(bit_mask.bitwiseAND(F.col("bits")) != 0)
    )


def _select_canonical_ids(contents: DataFrame, salts: int) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` for each distinct content."""
    aggregations = [
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    # Each task uses a single salt, so its partial aggregation emits one row per content.
    salt = (F.spark_partition_id() % salts).alias("salt")
    salted = contents.select(
        "digest",
        "content",
        salt,
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
    )
    partial_groups = salted.groupBy("digest", "salt", "content").agg(*aggregations)
    return partial_groups.groupBy("digest", "content").agg(*aggregations)


def find_duplicate_groups(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each input row.

    Texts are duplicates if they are identical after ASCII lowercasing; null and empty texts are treated as equal.
    Each group keeps its largest ``doc_id``, and a null id only if it has no other. Repeated rows all count towards
    ``group_size``, and all rows with the canonical id are marked as kept. Empty input produces empty output.
    """
    contents = select_texts(docs).select(
        *DOCUMENT_KEY, lower_ascii(F.col("text")).alias("content")
    )
    contents = contents.withColumn("digest", digest(F.col("content")))
    digests = materialize(contents.drop("content"))
    canonical_ids = _select_canonical_ids(
        _find_duplicate_candidates(contents, digests), salts
    )
    groups = materialize(canonical_ids.drop("content"))
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no hash collisions, so the digest alone is a sufficient join key.
        members = lookup_join(digests, groups.filter("group_size > 1"), ["digest"])
    else:
        members = lookup_join(
            contents, materialize(canonical_ids), ["digest", "content"]
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, with all their columns. Repeated rows are returned once."""
    return select_kept_rows(docs, find_duplicate_groups(docs))
