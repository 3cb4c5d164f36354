"""Score texts with a hidden Markov language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The vocabulary contains every training
token and remains a distributed table. Each state emits a symbol, and each symbol emits a token in proportion to its
smoothed count. The most frequent tokens have dedicated symbols. The rest share one symbol per spelling class, and
each class has an extra out-of-vocabulary token. This bounds the size of per-task tables while covering every word.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    Words,
    to_binary_array,
    from_binary,
    mix64,
    lengths_to_offsets,
    sum_segments,
    slice_batches,
)
from tripmetrics.llm.corpus import broadcast_model, select_texts
from tripmetrics.llm.hmm import SLICE_BYTES, SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

# Additive smoothing: the pseudocount added to every token's count.
SMOOTHING = 0.1
# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

_TEXT_SLICE_BYTES = 4 << 20
_SPELLING_CLASSES = 1024
_MAX_COMMON_TOKEN_BYTES = 64


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes, lengths_to_offsets(words.counts)[1:], len(words.distinct)
    )
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        codes,
        words.counts + 1,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the corpus with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "token string, count bigint")
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _CommonTokens:
    """The top tokens and their counts, most frequent first. The first ``own_symbols`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    def find(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if it is not a common token) and its symbol."""
        rank = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        # The first two bytes hint at the language, and the last byte at a suffix or punctuation mark.
        data, lengths = from_binary(tokens)
        data = np.append(data, [0, 0])
        offsets = lengths_to_offsets(lengths)
        first = data[offsets[:-1]]
        second = data[offsets[:-1] + 1]
        last = data[offsets[1:] - 1]
        spelling_key = (lengths > 0) * (
            first << 16 | (lengths > 1) * second << 8 | last
        )
        shared_symbol = self.own_symbols + (
            mix64(spelling_key) % _SPELLING_CLASSES
        ).astype(np.int64)
        return rank, np.where(
            (rank >= 0) & (rank < self.own_symbols), rank, shared_symbol
        )


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short tokens, most frequent first.

    The cutoff comes from a histogram of the counts, as a top-k would send ``limit`` rows per partition to one task.
    """
    short_tokens = vocabulary.filter(F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES)
    count_bucket = F.floor(16 * F.log2("count")).alias("level")
    histogram = sorted(
        short_tokens.groupBy(count_bucket).count().collect(), reverse=True
    )
    cumulative_sizes = itertools.accumulate(size for _, size in histogram)
    cutoff = next(
        (row.level for row, total in zip(histogram, cumulative_sizes) if total > limit),
        -1,
    )
    return (
        short_tokens.filter(count_bucket > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )


def _compute_symbol_weights(
    vocabulary: DataFrame, tokens_broadcast: Broadcast
) -> np.ndarray:
    """Sum the smoothed token counts for each symbol."""

    def map_to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_dedicated = tokens_broadcast.value.own_symbols
        lookup = _CommonTokens(
            tokens_broadcast.value.tokens[:n_dedicated],
            tokens_broadcast.value.counts[:n_dedicated],
            n_dedicated,
        )
        for batch in batches:
            yield pa.record_batch(
                {"symbol": lookup.find(batch["token"])[1], "count": batch["count"]}
            )

    symbols = vocabulary.mapInArrow(map_to_symbols, "symbol bigint, count bigint")
    totals = (
        symbols.groupBy("symbol")
        .agg((F.sum("count") + SMOOTHING * F.count("*")).alias("weight"))
        .toArrow()
    )
    weights = np.repeat(
        [0, SMOOTHING], [tokens_broadcast.value.own_symbols, _SPELLING_CLASSES]
    )
    weights[totals["symbol"].to_numpy()] += totals["weight"].to_numpy()
    return weights


def _encode(docs: DataFrame, tokens_broadcast: Broadcast) -> DataFrame:
    """Return each row's ``symbols``, its common tokens' score contribution, and its space-separated ``rare`` tokens.

    Rows are sorted by length within each partition, so sequences batched together finish at about the same time step.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(tokens_broadcast.value.counts + SMOOTHING), 0)
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            rank, symbol = tokens_broadcast.value.find(tokens.distinct)
            is_rare = (rank < 0)[tokens.codes]
            n_rare = sum_segments(is_rare, tokens.counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "n_known": tokens.counts - n_rare,
                    "log_counts": sum_segments(
                        log_counts[rank][tokens.codes], tokens.counts
                    ),
                    "rare": tokens.joined(np.flatnonzero(is_rare), n_rare),
                    "symbols": to_binary_array(
                        symbol.astype(SYMBOL_TYPE)[tokens.codes], tokens.counts
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, rare string, symbols binary"
    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, schema)
        .sortWithinPartitions("n_tokens")
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted HMM and its ``vocabulary``, trained on ``train_tokens`` tokens (``distinct_tokens`` of them unique)."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: Broadcast
    symbol_weights: np.ndarray
    chain: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``score`` is the exact log10 probability of the whole text. ``base_score`` is its log10 probability under a
        smoothed unigram model with one out-of-vocabulary token, and ``n_known`` counts the tokens seen in training.
        A null or empty text is just the end token. Repeated rows and rows with a null id are scored like any other.
        """
        encoded = materialize(
            _encode(docs, self.common).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        # A token's emission probability is its count times this factor, so the counts can be multiplied in afterwards.
        emissions_per_count = self.chain.emissions / self.symbol_weights[:, None]
        hmm_broadcast = broadcast_model(
            docs,
            HiddenMarkovModel(
                self.chain.initial, self.chain.transitions, emissions_per_count
            ),
        )

        @F.arrow_udf("double")
        def forward(symbols: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"symbols": symbols})], "symbols", SLICE_BYTES
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            hmm_broadcast.value.log10_likelihoods(batch["symbols"])
                            for batch in batches
                        ),
                    ]
                )
            )

        rare_tokens = encoded.filter("n_known < n_tokens").select(
            "row", F.explode(F.split("rare", " ")).alias("token")
        )
        log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
        rare_tokens = (
            lookup_join(rare_tokens, self.vocabulary, ["token"])
            .groupBy("row")
            .agg(
                F.count("count").alias("rare_known"),
                F.sum(log_count).alias("rare_log_counts"),
            )
        )
        scored = (
            encoded.withColumn("log_chain", forward("symbols"))
            .drop("symbols", "rare")
            .join(rare_tokens, "row", "left")
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
        log_total = float(
            np.log10(self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
        )
        return scored.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_chain")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    own_symbols: int = 1 << 14,
    common_tokens: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the HMM with Baum-Welch on the full texts of ``docs``, including repeated rows.

    Counts for up to ``common_tokens`` tokens are broadcast, and the rest are looked up with a join. An empty corpus
    produces a model that treats every token as out-of-vocabulary.
    """
    if own_symbols + _SPELLING_CLASSES > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError(f"{own_symbols} own symbols don't fit in 16 bits")
    vocabulary = materialize(count_tokens(docs))
    train_tokens, distinct_tokens = vocabulary.agg(F.sum("count"), F.count("*")).first()
    top_tokens = _get_top_tokens(vocabulary, max(common_tokens, own_symbols))
    token_lookup = _CommonTokens(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        min(own_symbols, len(top_tokens)),
    )
    token_lookup = broadcast_model(docs, token_lookup)

    weights = _compute_symbol_weights(vocabulary, token_lookup)
    hmm = baum_welch(
        materialize(_encode(docs, token_lookup).select("symbols")),
        weights,
        states,
        iterations,
        seed,
    )
    return LanguageModel(
        vocabulary, train_tokens or 0, distinct_tokens, token_lookup, weights, hmm
    )
