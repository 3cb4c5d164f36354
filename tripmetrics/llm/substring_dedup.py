"""Exact substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of its word trigrams.
Identical windows have the same minimiser, so partitioning by minimiser puts them in the same bucket. Adjacent windows
usually share a minimiser and are shuffled as one string, so each word is sent about three times instead of once per
window. Within a bucket, sorting by hash finds candidate duplicates, which are verified by comparing their words.

Three techniques limit bucket size without dropping any windows. Each task deduplicates its own windows before the
shuffle. Windows with a hot minimiser are partitioned by their own hash to reduce skew. A bucket that still overflows
is processed in chunks, and its unresolved windows are repartitioned in another pass.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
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
    sum_segments,
    slice_batches,
    reduce_sliding_windows,
    window_hashes,
)
from tripmetrics.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    let,
    select_texts,
    join_document_results,
)
from tripmetrics.session import materialize

_MINIMISER_WORDS = 3
_SLICE_BYTES = 4 << 20
# A task processes one bucket at a time, so this bounds its runtime rather than its memory.
_BUCKETS_PER_TASK = 64
# A bucket overflows at this multiple of its target size.
_OVERFLOW_FACTOR = 2.5
# A task reports minimisers with at least this fraction of its load. Only the heaviest are kept as hot keys.
_HEAVY_HITTER_FRACTION = 1e-4
_MAX_HOT_KEYS = 100_000

# A span of a document, from word ``start`` up to but excluding ``stop``. ``text`` is set while its windows are
# unresolved, and null once the span is a confirmed duplicate.
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, stop int, text string"
_SPAN_KEY = [*DOCUMENT_KEY, "start", "stop"]
# The spans that one batch slice sends to one bucket, with their texts newline-delimited and compressed.
_PACKET_SCHEMA = (
    "bucket int, n_bytes int, lines binary, "
    "doc_id array<bigint>, text_hash array<bigint>, start array<int>, stop array<int>"
)


class _Windows:
    """All sliding word windows over a batch of spans, in order."""

    def __init__(self, spans: pa.RecordBatch, width: int):
        self.stretches, self.width = spans, width
        self.words = Words.of(spans["text"])
        # Release the memory used for splitting, which Arrow would otherwise retain while NumPy allocates its own.
        pa.default_memory_pool().release_unused()
        counts = np.maximum(self.words.counts - width + 1, 0)
        self.owner = get_segment_ids(counts)
        self.first_word = concat_ranges(
            lengths_to_offsets(self.words.counts)[:-1], counts
        )
        self.start = concat_ranges(spans["start"].to_numpy(), counts).astype(np.int32)

    def judge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices of each word sequence's first occurrence and of its later duplicates."""
        hashes = window_hashes(mix64(self.words.codes), self.width)[self.first_word]
        by_hash = np.argsort(hashes)
        _, counts = find_runs(hashes[by_hash])
        candidates = by_hash[np.repeat(counts > 1, counts)]
        codes = factorize_rows(
            np.stack(
                [
                    self.words.codes[self.first_word[candidates] + i]
                    for i in range(self.width)
                ],
                1,
            )
        )
        doc_ids = self.stretches["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        rows = self.owner[candidates]
        positions = np.stack(
            [
                self.start[candidates],
                self.stretches["text_hash"].to_numpy()[rows],
                doc_ids[rows],
            ]
        )

        order = np.lexsort([*positions, codes])
        candidates, positions = candidates[order], positions[:, order]
        run_starts, counts = find_runs(codes[order])
        is_duplicate = (
            positions != np.repeat(positions[:, run_starts], counts, axis=1)
        ).any(axis=0)
        is_earliest = np.ones(len(hashes), bool)
        is_earliest[np.delete(candidates, run_starts)] = False
        return np.flatnonzero(is_earliest), np.sort(candidates[is_duplicate])

    def minimisers(self, n_words: int, hot_keys: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash over ``n_words`` consecutive words, or its own hash for a hot key."""
        hashes = self.words.distinct_hashes()[self.words.codes]
        minima = reduce_sliding_windows(
            window_hashes(hashes, n_words), self.width - n_words + 1, np.minimum
        )[self.first_word]
        if not len(hot_keys):
            return minima
        is_hot = pc.is_in(minima, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
        return np.where(
            is_hot, window_hashes(hashes, self.width)[self.first_word], minima
        )

    def merged(
        self, indices: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window and word count of each run of consecutive ``indices`` with equal ``keys``."""
        starts, counts = find_runs(
            indices - np.arange(len(indices)),
            *[key[indices] for key in (self.owner, *keys)],
        )
        return indices[starts], counts + self.width - 1

    def cut(
        self, first_windows: np.ndarray, lengths: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        """Convert runs of windows to a batch of spans."""
        keys = self.stretches.select(DOCUMENT_KEY).take(self.owner[first_windows])
        start = self.start[first_windows]
        text = pa.nulls(len(first_windows), pa.string())
        if with_text:
            text = self.words.joined(
                concat_ranges(self.first_word[first_windows], lengths), lengths
            )
        return pa.record_batch(
            [*keys.columns, start, start + lengths.astype(np.int32), text],
            [*_SPAN_KEY, "text"],
        )


@dataclass
class _WindowPartitioner:
    """Partitioning settings for one pass. A window's bucket depends only on its words, never on its position."""

    width: int
    minimiser_words: int
    crowded: np.ndarray
    buckets: int
    seed: int = 0


def _estimate_minimiser_loads(
    batches: Iterator[pa.RecordBatch], width: int, minimiser_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shuffle bytes of each slice's heavy-hitter minimisers, plus the slice total under a null key."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        windows = _Windows(batch, width)
        minimisers = windows.minimisers(minimiser_words, np.empty(0))
        first_windows, lengths = windows.merged(np.arange(len(minimisers)), minimisers)
        offsets = lengths_to_offsets(
            pc.binary_length(windows.words.distinct).to_numpy()[windows.words.codes] + 1
        )
        n_bytes = (
            offsets[windows.first_word[first_windows] + lengths]
            - offsets[windows.first_word[first_windows]]
        )
        order = np.argsort(minimisers[first_windows])
        minimisers = minimisers[first_windows[order]].view(np.int64)
        starts, counts = find_runs(minimisers)
        loads = sum_segments(n_bytes[order], counts)
        total = n_bytes.sum()
        is_heavy_hitter = loads >= _HEAVY_HITTER_FRACTION * total
        minimiser = pa.array(
            [*minimisers[starts[is_heavy_hitter]].tolist(), None], pa.int64()
        )
        yield pa.record_batch(
            {
                "minimiser": minimiser,
                "n_bytes": np.append(loads[is_heavy_hitter], total),
            }
        )


def _plan_routing(
    spans: DataFrame, width: int, bucket_bytes: int
) -> _WindowPartitioner:
    """Scan the corpus to choose the bucket count and find hot minimisers that would fill over half a bucket."""
    minimiser_words = min(_MINIMISER_WORDS, width)
    estimate_loads = partial(
        _estimate_minimiser_loads, width=width, minimiser_words=minimiser_words
    )
    loads = spans.mapInArrow(estimate_loads, "minimiser bigint, n_bytes bigint")
    loads = (
        loads.groupBy("minimiser")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .filter(f"2 * n_bytes > {bucket_bytes}")
    )
    top_loads = dict(
        loads.orderBy(F.desc("n_bytes"), "minimiser").limit(_MAX_HOT_KEYS).collect()
    )
    n_buckets = max(
        math.ceil(top_loads.pop(None, 0) / bucket_bytes), _get_shuffle_partitions(spans)
    )
    return _WindowPartitioner(
        width,
        minimiser_words,
        np.array(list(top_loads), np.int64).view(np.uint64),
        n_buckets,
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_packets(
    batch: pa.RecordBatch, routing: _WindowPartitioner
) -> pa.RecordBatch:
    """Split spans into super-k-mers and pack them by bucket. Duplicates within the batch are sent without text."""
    windows = _Windows(batch, routing.width)
    minimisers = windows.minimisers(routing.minimiser_words, routing.crowded)
    earliest, duplicates = windows.judge()
    unresolved = windows.merged(earliest, minimisers)
    repeated = windows.merged(duplicates)
    spans = pa.concat_batches(
        [windows.cut(*unresolved, True), windows.cut(*repeated, False)]
    )
    bucket = (
        mix64(minimisers[np.concatenate([unresolved[0], repeated[0]])] + routing.seed)
        % routing.buckets
    )

    order = np.argsort(bucket, kind="stable")
    spans, (starts, counts) = spans.take(order), find_runs(bucket[order])
    lines = pc.binary_join(to_list_array(spans["text"].fill_null(""), counts), "\n")
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = {
        "bucket": bucket[order[starts]].astype(np.int32),
        "n_bytes": pc.binary_length(lines),
        "lines": pa.array(
            [compress(packet.as_buffer()) for packet in lines], pa.binary()
        ),
    }
    return pa.record_batch(
        packets | {name: to_list_array(spans[name], counts) for name in _SPAN_KEY}
    )


def _map_to_packets(
    batches: Iterator[pa.RecordBatch], routing: _WindowPartitioner
) -> Iterator[pa.RecordBatch]:
    return (
        _build_packets(batch, routing)
        for batch in slice_batches(batches, "text", _SLICE_BYTES)
    )


def _iter_bucket_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: float
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(chunk, is_whole_bucket)`` from packets sorted by bucket, splitting buckets at about ``max_bytes``."""
    buffered = []
    bucket = None
    n_packets = 0
    n_bytes = 0
    overflowed = False
    for batch in batches:
        start = 0
        for row, (row_bucket, row_bytes) in enumerate(
            zip(batch["bucket"].to_pylist(), batch["n_bytes"].to_pylist())
        ):
            # Allow two packets per chunk regardless of size, or copies of an oversized window would never be compared.
            is_full = n_packets > 1 and n_bytes > max_bytes
            if n_packets and (row_bucket != bucket or is_full):
                is_whole_bucket = not overflowed and row_bucket != bucket
                yield pa.concat_batches(
                    [*buffered, batch.slice(start, row - start)]
                ), is_whole_bucket
                buffered = []
                start = row
                n_packets = 0
                n_bytes = 0
                overflowed = row_bucket == bucket
            bucket = row_bucket
            n_packets = n_packets + 1
            n_bytes = n_bytes + row_bytes
        buffered.append(batch.slice(start))
    if n_packets:
        yield pa.concat_batches(buffered), not overflowed


def _find_bucket_repeats(
    packets: pa.RecordBatch, is_whole_bucket: bool, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans. For a partial bucket, also yield the unresolved spans with their text."""
    decompress = zstandard.ZstdDecompressor().decompress
    lines = (decompress(packet.as_buffer()) for packet in packets["lines"])
    text = pc.split_pattern(
        pa.array(lines, pa.binary()).view(pa.string()), "\n"
    ).flatten()
    keys = [packets[name].flatten() for name in _SPAN_KEY]
    yield pa.record_batch(
        [*keys, pa.nulls(len(text), pa.string())], [*_SPAN_KEY, "text"]
    ).filter(pc.equal(text, ""))

    windows = _Windows(pa.record_batch([*keys, text], [*_SPAN_KEY, "text"]), width)
    earliest, duplicates = windows.judge()
    yield windows.cut(*windows.merged(duplicates), False)
    if not is_whole_bucket:
        yield windows.cut(*windows.merged(earliest), True)


def _reduce_packets(
    batches: Iterator[pa.RecordBatch], width: int, max_bytes: float
) -> Iterator[pa.RecordBatch]:
    for packets, is_whole_bucket in _iter_bucket_chunks(batches, max_bytes):
        yield from _find_bucket_repeats(packets, is_whole_bucket, width)


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )


def find_repeated_spans(
    docs: DataFrame, width: int = 20, bucket_bytes: int = 12 << 20
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, ``start`` and ``stop`` of each repeated span.

    ``start`` and ``stop`` are zero-based word offsets, and ``stop`` is exclusive. A span covers the windows of
    ``width`` words that also occur earlier, either in a document with a smaller id or in the same document. Spans
    are never overlapping or adjacent. Null texts and texts shorter than ``width`` words have no spans.

    Null ids sort last, and ties on id are broken by text hash. Duplicate rows count as one document, not as repeats
    of each other. ``bucket_bytes`` bounds a task's memory and does not affect the result.
    """
    spans = select_texts(docs).withColumn("start", F.lit(0))
    routing = _plan_routing(spans, width, bucket_bytes)
    repeated = []
    for seed in itertools.count(1):
        n_partitions = max(
            math.ceil(routing.buckets / _BUCKETS_PER_TASK),
            _get_shuffle_partitions(docs),
        )
        packets = spans.mapInArrow(
            partial(_map_to_packets, routing=routing), _PACKET_SCHEMA
        )
        by_bucket = packets.repartitionById(
            n_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        reduce_partition = partial(
            _reduce_packets, width=width, max_bytes=_OVERFLOW_FACTOR * bucket_bytes
        )
        results = materialize(by_bucket.mapInArrow(reduce_partition, _SPAN_SCHEMA))
        repeated.append(results.filter("text IS NULL").drop("text"))
        spans = results.filter("text IS NOT NULL")
        pending_bytes = spans.agg(F.sum(F.octet_length("text"))).first()[0]
        if not pending_bytes:
            return _merge_overlaps(reduce(DataFrame.union, repeated))
        routing = _WindowPartitioner(
            width,
            width,
            np.empty(0),
            math.ceil(pending_bytes * width / bucket_bytes),
            seed,
        )


def remove_repeated_spans(
    docs: DataFrame, width: int = 20, count_as: str = "n_removed"
) -> DataFrame:
    """Remove the spans from ``find_repeated_spans`` from ``text`` and add the removed word count as ``count_as``.

    Remaining words keep their trailing whitespace, which preserves line breaks. Texts without repeats, including
    null texts, are unchanged. All other columns are preserved, except that an existing ``count_as`` is replaced.
    """
    docs = docs.drop(count_as)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "spans"
    )
    spans = find_repeated_spans(docs, width).groupBy(*DOCUMENT_KEY).agg(sorted_spans)
    spans = materialize(spans.select(*DOCUMENT_KEY, "spans.start", "spans.stop"))

    def drop_spans(tokens: Column) -> Column:
        starts = F.array_prepend("stop", 0)
        ends = F.array_append("start", F.size(tokens))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    tokens = F.regexp_extract_all(
        "row.text", F.lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0
    )
    text = F.when(F.col("start").isNull(), F.col("row.text")).otherwise(
        F.concat_ws("", let(tokens, drop_spans))
    )
    lengths = F.zip_with("stop", "start", lambda stop, start: stop - start)
    count = F.coalesce(
        F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length), F.lit(0)
    ).cast("bigint")
    # Use a generator so Spark cannot push down a later filter on the text and evaluate the removal twice.
    result = F.inline(F.array(F.struct(text.alias("text"), count.alias("count"))))
    columns = [
        name if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns
    ]
    return (
        join_document_results(docs, spans)
        .select("row", result)
        .select(*columns, F.col("count").alias(count_as))
    )
