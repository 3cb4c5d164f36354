"""Document quality scoring, as the length-weighted mean of line scores from a conditional random field (CRF).

The features describe a line's structure rather than its vocabulary, so one model works for all languages.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    Words,
    to_list_array,
    from_binary,
    mix64,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    find_runs,
    sum_segments,
    slice_batches,
    window_hashes,
)
from tripmetrics.llm.corpus import DOCUMENT_KEY, select_texts, text_or_empty
from tripmetrics.llm.crf import LineChains, LinearChainCRF, fit_crf

DEFAULT_MIN_SCORE = 0.7

_SLICE_BYTES = 1 << 20
# The fraction of a line's bytes in each of these classes is a feature.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]
_BYTE_TO_CLASS = np.select(
    [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES],
    range(1, len(_BYTE_CLASSES) + 1),
)

# The longest lines of a bad document, up to this fraction of its text, are labelled bad. The rest stay unlabelled.
_BAD_FRACTION = 0.8
# Concatenate this many examples per chain. Otherwise the CRF would never see transitions between good and bad lines.
_EXAMPLES_PER_CHAIN = 2
# All chains are processed in lockstep, so the longest one determines the training time.
_MAX_TRAINING_CHAIN = 256


def _flag_duplicate_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already appeared earlier in the same group."""
    codes = pa.array(hashes + mix64(group_ids)).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


class _Lines:
    """Texts split into lines, with line ``counts`` per text (at least 1) and each ``length`` including the newline."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        self.text = split.flatten()
        self.counts = pc.list_value_length(split).to_numpy().astype(np.int64)
        self.length = pc.utf8_length(self.text).to_numpy().astype(np.int64) + 1
        self.document, self.number = get_segment_ids(self.counts), concat_ranges(
            0, self.counts
        )

    def features(self) -> np.ndarray:
        """Return one feature vector per line, computed only from that line's document."""
        data, n_bytes = from_binary(self.text)
        n_classes = len(_BYTE_CLASSES) + 1
        class_counts = np.bincount(
            get_segment_ids(n_bytes) * n_classes + _BYTE_TO_CLASS[data],
            minlength=n_classes * len(n_bytes),
        )
        byte_ratios = class_counts.reshape(-1, n_classes).T / np.maximum(n_bytes, 1)

        words = Words.of(self.text)
        line_idx = get_segment_ids(words.counts)
        word_bytes = pc.binary_length(words.distinct).to_numpy()[words.codes]
        trigrams = window_hashes(mix64(np.append([0, 0], words.codes)), 3)
        word_pos = concat_ranges(0, words.counts)
        word_masks = [
            word_bytes == 1,
            word_bytes <= 3,
            word_bytes > 15,
            (word_pos >= 1) & (np.diff(words.codes, prepend=-1) == 0),
            _flag_duplicate_hashes(line_idx, mix64(mix64(words.codes))),
            (word_pos >= 2)
            & _flag_duplicate_hashes(
                self.document[line_idx], np.where(word_pos >= 2, trigrams, 0)
            ),
        ]
        word_ratios = [
            sum_segments(mask, words.counts) / np.maximum(words.counts, 1)
            for mask in word_masks
        ]
        ratios = np.stack([*byte_ratios, *word_ratios])

        is_duplicate = _flag_duplicate_hashes(
            self.document,
            mix64(mix64(self.text.dictionary_encode().indices.to_numpy())),
        )
        ends_sentence = pc.ends_with(
            pc.ascii_rtrim_whitespace(self.text), "."
        ).to_numpy(zero_copy_only=False)
        log_words = np.log1p(words.counts) / 4
        line_features = [
            np.ones(len(log_words)),
            log_words,
            np.log(self.length) / 4,
            words.counts == 0,
            is_duplicate,
            ends_sentence,
        ]
        # Add interaction terms, since a ratio is more informative when it is computed over more words.
        return np.vstack([*line_features, ratios, ratios * log_words]).T


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and the number of labelled documents it was trained on."""

    field: LinearChainCRF
    n_examples: int

    def _judge(self, texts: pa.Array) -> tuple[_Lines, np.ndarray]:
        lines = _Lines(texts)
        return lines, self.field.marginals(lines.features(), LineChains(lines.counts))

    def score(self) -> Column:
        """Score ``text`` from 0 to 1 as the length-weighted mean of each line's probability of being good.

        A null or empty text is treated as one empty line. A model with no training examples scores every text 0.5.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            ):
                lines, p_good = self._judge(batch["text"])
                weighted_sum = sum_segments(p_good * lines.length, lines.counts)
                scores.append(weighted_sum / sum_segments(lines.length, lines.counts))
            return pa.array(np.concatenate(scores))

        return quality(text_or_empty())

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return one row per line with ``doc_id``, ``line`` (zero-based), ``text``, ``p_good`` and ``is_good``."""

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                lines, p_good = self._judge(batch["text"])
                key_cols = {
                    "doc_id": batch["doc_id"].take(lines.document),
                    "line": lines.number,
                }
                yield pa.record_batch(
                    key_cols
                    | {"text": lines.text, "p_good": p_good, "is_good": p_good >= 0.5}
                )

        return select_texts(docs).mapInArrow(
            label_batches,
            "doc_id bigint, line bigint, text string, p_good double, is_good boolean",
        )


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-line features and labels, deriving each line's label from its document's label."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        lines = _Lines(batch["text"])
        doc_lengths = sum_segments(lines.length, lines.counts)
        longest_first = np.lexsort([-lines.length, lines.document])
        cum_length = np.empty_like(lines.length)
        cum_length[longest_first] = (
            lengths_to_offsets(lines.length[longest_first])[:-1]
            - lengths_to_offsets(doc_lengths)[lines.document]
        )
        in_bad_fraction = cum_length < _BAD_FRACTION * doc_lengths[lines.document]
        is_good = batch["is_good"].to_numpy(zero_copy_only=False)[lines.document]
        features = lines.features()
        yield pa.record_batch(
            {
                "example": batch["example"].take(lines.document),
                "line": lines.number,
                "label": np.select([is_good, in_bad_fraction], [1, -1]),
                "features": to_list_array(
                    features.astype(np.float32).ravel(),
                    np.full(len(features), features.shape[1]),
                ),
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``quality``) marks as good (1) or bad (0).

    Training uses a deterministic hash-based sample of at most ``max_examples`` documents and ``max_lines`` lines.
    Null labels and ids are dropped, rows are deduplicated, and conflicting labels resolve to bad.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    matched_labels = doc_labels.join(
        select_texts(docs).select("doc_id").distinct(), "doc_id"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    # Sort oversized documents last so that they only use the remaining line budget.
    is_oversized = F.regexp_count("text", F.lit("\n")) > max_lines / 20
    example_id = F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY), 1) * F.when(
        is_oversized, 1
    ).otherwise(-1)
    examples = select_texts(docs).join(F.broadcast(sample), "doc_id")
    examples = examples.select(
        example_id.alias("example"), "text", "is_good"
    ).distinct()
    lines = examples.mapInArrow(
        _extract_labelled_lines,
        "example bigint, line bigint, label bigint, features array<float>",
    )
    lines = lines.orderBy("example", "line").limit(max_lines).toArrow()

    n_features = _Lines(pa.array([""])).features().shape[1]
    features = (
        pc.list_flatten(lines["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_features)
    )
    example_starts, _ = find_runs(lines["example"].to_numpy())
    chain_starts = np.union1d(
        example_starts[::_EXAMPLES_PER_CHAIN],
        np.arange(0, len(lines), _MAX_TRAINING_CHAIN),
    )
    chains = LineChains(np.diff(chain_starts, append=len(lines)))
    return QualityModel(
        fit_crf(features, chains, lines["label"].to_numpy(), penalty),
        len(example_starts),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, or all rows if the model has no training examples."""
    return docs.filter(model.score() >= min_score) if model.n_examples else docs
