"""Near-duplicate candidate generation with an LSH forest over MinHash signatures of word shingles.

Each text has one label per tree, whose digits are MinHash values. Two texts with Jaccard similarity ``s`` match
on a digit with probability ``s``. A tree is stored as its sorted labels, so texts that share a prefix are
adjacent. Shorter prefixes improve recall but also produce more false positives, so the prefix is shortened only
until the target recall is reached.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    Words,
    to_list_array,
    mix64,
    factorize_rows,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    window_hashes,
)

_DIGITS, _DIGIT_BITS = 7, 9
# Small enough to keep a slice's shingles in the CPU cache while all hash functions are applied.
_SLICE_BYTES = 1 << 20


class Shingles:
    """Shingles of ``width`` consecutive words for a batch of texts. Shorter texts are padded to one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self.words, self.width = Words.of(texts), width
        lengths = np.maximum(self.words.counts, width)
        starts = lengths_to_offsets(lengths)[:-1]
        self.codes = np.full(lengths.sum(), len(self.words.distinct), np.int32)
        self.codes[concat_ranges(starts, self.words.counts)] = self.words.codes
        self.first_word = concat_ranges(starts, lengths - width + 1)
        self.owner = get_segment_ids(lengths - width + 1)

    def hashes(self) -> np.ndarray:
        """Return a hash of each shingle that is stable across tasks."""
        word_hashes = np.append(self.words.distinct_hashes(), np.uint64(0))
        return window_hashes(word_hashes[self.codes], self.width)[self.first_word]

    @cached_property
    def numbers(self) -> np.ndarray:
        """Zero-based shingle ids. Two shingles share an id if and only if they are identical."""
        return factorize_rows(
            sliding_window_view(self.codes, self.width)[self.first_word]
        )

    def holdings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an inverted index from distinct shingles to texts, as a ragged array ordered by shingle id."""
        n_texts = len(self.words.counts)
        pair_keys = np.sort(self.numbers.astype(np.int64) * n_texts + self.owner)
        shingle_ids, text_indices = np.divmod(
            pair_keys[find_runs(pair_keys)[0]], n_texts
        )
        return text_indices, find_runs(shingle_ids)[1]


@dataclass(frozen=True)
class LSHForest:
    """Finds candidate pairs with at least ``recall`` at similarity ``threshold``, and higher recall above it."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9995
    trees: int = 24
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a ``depth``-digit prefix in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def sign(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its MinHash ``labels`` and ``probe_depth``, the longest prefix shared with its probe.

        A probe is a synthetic near-duplicate: the text's shingles with as many removed as the threshold allows.
        """

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                labels, probe_depth = self._labels(
                    Shingles(batch["text"], self.shingle_words)
                )
                labels = to_list_array(labels.ravel(), np.full(len(labels), self.trees))
                signatures = batch.drop_columns("text").append_column("labels", labels)
                yield signatures.append_column("probe_depth", pa.array(probe_depth))

        schema = f"{df.drop('text').schema.toNullable().toDDL()}, labels array<bigint>, probe_depth bigint"
        return df.mapInArrow(compute_signatures, schema)

    def _labels(self, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            (shingles.owner.astype(np.uint64) << 32) | (shingles.hashes() >> 32)
        )
        keys = keys[find_runs(keys)[0]]
        hashes, (starts, sizes) = keys.astype(np.uint32), find_runs(keys >> 32)

        # An odd multiplier permutes the hashes, and its modular inverse recovers the shingle that gave the minimum.
        factors = (
            mix64(np.arange(self.trees * _DIGITS) + (self.seed << 32)).astype(np.uint32)
            | 1
        )
        inverses = np.array(
            [pow(factor, -1, 1 << 32) for factor in factors.tolist()], np.uint32
        )
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors], axis=1
        )
        digits = (
            (mix64(minhashes) >> (64 - _DIGIT_BITS))
            .astype(np.int64)
            .reshape(-1, self.trees, _DIGITS)
        )
        labels = (digits << (_DIGIT_BITS * np.arange(_DIGITS)[::-1])).sum(axis=2)

        max_probe_hash = hashes[
            starts + np.ceil(self.threshold * sizes).astype(np.int64) - 1
        ]
        matches_probe = (minhashes * inverses <= max_probe_hash[:, None]).reshape(
            digits.shape
        )
        return labels, matches_probe.cumprod(axis=2).sum(axis=2).max(axis=1)

    def prefix_depth(self, signatures: DataFrame) -> int:
        """Return the longest prefix length at which both measured probe recall and expected recall meet the target."""
        probe_counts = dict(signatures.groupBy("probe_depth").count().collect())
        n_matched = 0
        for depth in range(_DIGITS, 1, -1):
            n_matched += probe_counts.get(depth, 0)
            if (
                n_matched >= self.recall * sum(probe_counts.values())
                and self.expected_recall(depth) >= self.recall
            ):
                return depth
        return 1

    def shared_nodes(self, signatures: DataFrame) -> DataFrame:
        """Return ``node`` and ``text_id`` for texts that share a label prefix, plus a few singletons.

        The trees are range-partitioned and sorted, so even a skewed node is spread across tasks. Rows at a batch
        boundary are always kept because their match may be in the adjacent batch.
        """
        suffix_bits = _DIGIT_BITS * (_DIGITS - self.prefix_depth(signatures))

        def filter_shared_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, sizes = find_runs(
                    batch["tree"].to_numpy(), batch["label"].to_numpy() >> suffix_bits
                )
                is_shared = sizes > 1
                is_shared[:1] = is_shared[-1:] = True
                yield batch.filter(np.repeat(is_shared, sizes))

        leaves = signatures.select(
            F.posexplode("labels").alias("tree", "label"), "text_id"
        )
        sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
            "tree", "label"
        )
        node = F.xxhash64("tree", F.shiftright("label", suffix_bits))
        return sorted_leaves.mapInArrow(filter_shared_prefixes, leaves.schema).select(
            node.alias("node"), "text_id"
        )
