"""Vectorized NumPy and Arrow helpers for processing text on executors: ragged arrays, tokenization and hashing.

A ragged array is represented as a flat array plus the lengths of its consecutive segments.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into slices containing about ``n_bytes`` of a string column."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        starts = np.searchsorted(
            offsets,
            np.linspace(0, offsets[-1], max(1, round(offsets[-1] / n_bytes)), False),
        )
        for start, stop in itertools.pairwise(np.unique([*starts, batch.num_rows])):
            yield batch.slice(start, stop - start)
    # Python workers are reused, so memory retained by Arrow's pool would add to the next task's footprint.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def interleave(
    lengths: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Interleave segments in time-major order, longest first, so that a recurrence can be vectorized across them.

    ``positions`` gives each element's step within its segment. Returns each element's new index and the step
    offsets. The segments active at each step are a prefix of those at the previous step, in the same order.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    step_offsets = lengths_to_offsets(np.bincount(positions))
    return step_offsets[positions] + np.repeat(rank, lengths), step_offsets.tolist()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each segment's bytes."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(strings: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes as a ragged array."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode the rows of a matrix as integers, with one code per distinct row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves in the final step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    return mix64(
        reduce_sliding_windows(
            hashes,
            width,
            lambda left, right: (left ^ (left >> 29)) * 0xD6E8FEB86659FD93 + right,
        )
    )


@dataclass
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` into ``distinct``, and word ``counts`` per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def distinct_hashes(self) -> np.ndarray:
        """Hash each distinct word. The hashes are deterministic across tasks."""
        return pd.util.hash_array(
            self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
            categorize=False,
        )

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated strings whose word counts are given by ``lengths``."""
        return pc.binary_join(
            to_list_array(self.distinct.take(self.codes[indices]), lengths), " "
        )
