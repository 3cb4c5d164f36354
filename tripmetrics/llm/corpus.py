"""Shared helpers for corpus operators: document keys, tokenization and joining results back to the input rows.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Ids should
be unique, but this is not required: a document is keyed by its id and a hash of its text, and rows with the same
key are duplicates of one document.
"""

import pickle
import string
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

# Word delimiters, for use in a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

DOCUMENT_KEY = ["doc_id", "text_hash"]

# By default Spark sends Arrow batches of up to 64 MB to Python and holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, ``text`` and ``extra_cols``, to avoid column name collisions.

    Also sets an Arrow batch size suited to text, unless one is already configured on the session.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs.select(*_document_key(), text_or_empty().alias("text"), *extra_cols)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda inside ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row's ``doc_id`` deterministically hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


class _CodeBundledValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A broadcast would otherwise pickle the value's class by reference, requiring executors to import it.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with its code, to the executors that will process ``df``."""
    return df.sparkSession.sparkContext.broadcast(_CodeBundledValue(model))


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs`` on the document key.

    Returns ``key``, the document's columns as the struct ``row``, and the non-key columns of ``results``.
    """
    # A struct join key is null-safe: null fields compare equal, unlike null columns.
    keyed_docs = docs.select(
        F.struct(*_document_key()).alias("key"), F.struct("*").alias("row")
    )
    keyed_results = results.withColumn("key", F.struct(*DOCUMENT_KEY)).drop(
        *DOCUMENT_KEY
    )
    return lookup_join(keyed_docs, keyed_results, ["key"], how)


def select_kept_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept`` in ``results``, which must have a row for every row of ``docs``."""
    by_document = results.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicate_keys = materialize(
        by_document.filter("NOT kept OR n_rows > 1")
    )
    unique_docs = (
        join_document_results(docs, dropped_or_duplicate_keys)
        .filter("kept IS NULL")
        .select("row.*")
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, duplicate_keys, "inner")
        .dropDuplicates(["key"])
        .select("row.*")
    )
