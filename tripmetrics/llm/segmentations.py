"""Sample distinct SentencePiece segmentations for subword regularisation, and decode them back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement (Kool, van Hoof and Welling, 2019). An A* search finds the top k without enumerating the rest: each set
of paths is keyed by the maximum perturbed score of its members, which is itself a Gumbel variable. When a set is
split, one of its subsets inherits that key.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    to_list_array,
    get_segment_ids,
    concat_ranges,
    slice_batches,
)
from tripmetrics.llm.corpus import broadcast_model, select_texts
from tripmetrics.llm.lattice import SegmentationLattice, Pieces

_SLICE_BYTES = 2 << 20
_SCHEMA = (
    "doc_id bigint, sample int, ids array<int>, n_pieces bigint, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


@dataclass(order=True, slots=True)
class _PathSet:
    """A set of paths whose common prefix is the first ``shared`` edges of an emitted ``path``, ending at byte ``at``.

    If ``edge`` is set, it contains the paths that take that edge next; otherwise, all but the emitted path itself.
    ``log_prefix`` is the log probability of the prefix, and ``log_rest[i]`` that of the suffix from edge ``i``.
    """

    negated_key: float
    path: np.ndarray = field(compare=False)
    log_rest: np.ndarray = field(compare=False)
    shared: int = field(compare=False)
    at: int = field(compare=False)
    log_prefix: float = field(compare=False)
    edge: int | None = field(compare=False, default=None)


class _AStarSearch:
    """Gumbel-perturbed A* search over one text in a lattice.

    Once a set that branches off the emitted paths is at the top of the heap, the subset inheriting its key stays on
    top until the end of the text. That descent is an ordinary random path, so it is read from rollouts sampled for
    all texts at once.
    """

    def __init__(
        self, lattice: SegmentationLattice, text: int, rng: np.random.Generator
    ):
        self.lattice, self.random = lattice, rng
        self.start, self.stop = lattice.text_bounds[text : text + 2].tolist()
        self.frontier: list[_PathSet] = []

    def top(self, rollouts: list[np.ndarray]) -> list[tuple[np.ndarray, float, float]]:
        """Return the edges, log probability and log inclusion probability of up to one path per rollout."""
        sampled = [
            self._emit(
                self._follow(rollouts[0], self.start),
                0,
                self.start,
                0.0,
                self.random.gumbel(),
            )
        ]
        while self.frontier and len(sampled) < len(rollouts):
            best = heapq.heappop(self.frontier)
            if best.edge is None:
                self._split(best)
            else:
                sampled.append(self._descend(best, rollouts[len(sampled)]))
        # A path is sampled if its perturbed score exceeds the highest score among the unsampled paths.
        threshold = -self.frontier[0].negated_key if self.frontier else -math.inf
        return [
            (path, log_prob, _gumbel_log_survival(log_prob - threshold))
            for path, log_prob in sampled
        ]

    def _key_below(self, log_mass: float, upper_bound: float) -> float:
        """Sample a Gumbel variable with location ``log_mass``, truncated at ``upper_bound``."""
        untruncated = log_mass + self.random.gumbel()
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _edges_of(self, node: int) -> range:
        return range(*self.lattice.first_edge[node : node + 2].tolist())

    def _pick(self, log_masses: list[float]) -> int:
        return max(
            range(len(log_masses)),
            key=lambda index: log_masses[index] + self.random.gumbel(),
        )

    def _split(self, paths: _PathSet) -> None:
        """Split a path set at its next branching point and push the subsets onto the frontier."""
        lattice, path, log_rest, prefix_len, pos = (
            self.lattice,
            paths.path,
            paths.log_rest,
            paths.shared,
            paths.at,
        )
        while lattice.log_prob.item(taken := path.item(prefix_len)) == 0:
            prefix_len, pos = prefix_len + 1, pos + lattice.length.item(taken)
        node = lattice.first_edge.searchsorted(path[prefix_len], "right") - 1
        other_edges = [edge for edge in self._edges_of(node) if edge != taken]
        subsets = [
            _PathSet(0, path, log_rest, prefix_len, pos, paths.log_prefix, edge)
            for edge in other_edges
        ]
        log_masses = [
            paths.log_prefix + lattice.log_prob.item(edge) for edge in other_edges
        ]
        if prefix_len + 1 < len(path) and log_rest[prefix_len + 1] < 0:
            log_prefix = paths.log_prefix + lattice.log_prob.item(taken)
            subsets.append(
                _PathSet(
                    0,
                    path,
                    log_rest,
                    prefix_len + 1,
                    pos + lattice.length.item(taken),
                    log_prefix,
                )
            )
            log_masses.append(
                log_prefix + math.log(-math.expm1(log_rest[prefix_len + 1]))
            )
        best_index = self._pick(log_masses)
        key = -paths.negated_key
        for index, subset in enumerate(subsets):
            subset.negated_key = -(
                key if index == best_index else self._key_below(log_masses[index], key)
            )
            heapq.heappush(self.frontier, subset)

    def _follow(self, rollout: np.ndarray, pos: int) -> np.ndarray:
        edges = rollout[pos : self.stop]
        return edges.compress(edges >= 0)

    def _descend(
        self, paths: _PathSet, rollout: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Emit a set's best path: take its edge, sample steps until they reach the rollout, then follow the rollout."""
        lattice, steps = self.lattice, [paths.edge]
        pos = edge_end = paths.at + lattice.length.item(paths.edge)
        while pos < self.stop and rollout[pos] < 0:
            edges = self._edges_of(lattice.target.item(steps[-1]))
            steps.append(
                edges[self._pick(lattice.log_prob[edges.start : edges.stop].tolist())]
            )
            pos += lattice.length.item(steps[-1])
        path = np.concatenate(
            [
                paths.path[: paths.shared],
                np.array(steps, np.int32),
                self._follow(rollout, pos),
            ]
        )
        log_prefix = paths.log_prefix + lattice.log_prob.item(paths.edge)
        return self._emit(
            path, paths.shared + 1, edge_end, log_prefix, -paths.negated_key
        )

    def _emit(
        self, path: np.ndarray, prefix_len: int, pos: int, log_prefix: float, key: float
    ) -> tuple[np.ndarray, float]:
        """Return a path and its log probability, pushing the other paths with the same prefix onto the frontier."""
        log_rest = self.lattice.log_prob.take(path)[::-1].cumsum()[::-1]
        log_suffix = log_rest.item(prefix_len) if prefix_len < len(path) else 0.0
        if log_suffix < 0:
            remaining_key = self._key_below(
                log_prefix + math.log(-math.expm1(log_suffix)), key
            )
            heapq.heappush(
                self.frontier,
                _PathSet(-remaining_key, path, log_rest, prefix_len, pos, log_prefix),
            )
        return path, log_prefix + log_suffix


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _sample_batch(
    batch: pa.RecordBatch, pieces: Pieces, samples: int, sharpness: float
) -> pa.RecordBatch:
    lattice = SegmentationLattice(pieces, batch["text"], sharpness)
    rngs = [
        np.random.default_rng(seed)
        for seed in batch["seed"].to_numpy().view(np.uint64).tolist()
    ]
    sizes = np.diff(lattice.text_bounds).tolist()
    rollouts = [
        lattice.roll_out(
            np.concatenate([rng.random(size) for rng, size in zip(rngs, sizes)])
        )
        for _ in range(samples)
    ]
    samples_by_text = [
        _AStarSearch(lattice, text, rng).top(rollouts) for text, rng in enumerate(rngs)
    ]

    counts = np.array([len(text_samples) for text_samples in samples_by_text])
    paths, log_probs, log_inclusions = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    n_pieces = np.array([len(path) for path in paths])
    ids = to_list_array(lattice.piece.take(np.concatenate(paths)), n_pieces)
    rows = batch.take(get_segment_ids(counts))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "sample": concat_ranges(0, counts).astype(np.int32),
            "ids": ids,
            "n_pieces": n_pieces,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(pieces.decode(ids), rows["text"].cast(pa.binary())),
        }
    )


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 2,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each row's full text, or all of them if fewer exist.

    The output columns are ``doc_id``, ``sample`` (zero-based draw order), ``ids``, ``n_pieces``, ``log_prob``,
    ``log_inclusion`` and ``round_trip`` (whether the ids decode to the original text). A segmentation's probability
    is proportional to the product of its pieces' probabilities to the power of ``sharpness``. Weighting the samples by
    ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations. Logarithms are natural.

    The model's text normalisation is not applied. A null or empty text has one empty segmentation.
    Sampling depends only on ``seed``, ``doc_id`` and the text, so results are deterministic across task retries,
    repartitioning and duplicate rows. Rows with a null id use the same random stream.
    """
    pieces = broadcast_model(docs, Pieces.load(model_path))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield _sample_batch(batch, pieces.value, samples, sharpness)

    seeded = select_texts(docs).select(
        "doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("seed")
    )
    return seeded.mapInArrow(sample_partition, _SCHEMA)


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes become the Unicode replacement character.
    """
    pieces = Pieces.load(model_path)

    @F.arrow_udf("binary")
    def decode_ids(column: pa.Array) -> pa.Array:
        return pc.if_else(column.is_valid(), pieces.decode(column), None)

    return F.make_valid_utf8(decode_ids(ids).cast("string"))
