"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (remaining capacity) of open sequences, by
descending size. In a sweep over that order, each gap is pushed onto a stack and each piece pops the top entry,
which is the smallest free gap that fits it. Pieces competing for a gap take the next ones in rank order. The stack
height is a prefix sum, so each row can compute its own level and the sweep reduces to a small window per level.
Gaps are then reduced by the sizes of their assigned pieces before the next superstep.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
)
from tripmetrics.llm.encoding import map_encoded
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

# Row kinds, numbered in sweep order for rows of equal size.
_GAP, _WAITING, _PLACED = 0, 1, 2


def split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full. Every row is encoded,
    including duplicates and rows with a null id.
    """

    def split_batch(
        doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        terminated_ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype(
            "<u4", copy=False
        )
        n_pieces = counts // capacity + 1
        doc_idx = get_segment_ids(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        stop = (counts % capacity + 1)[doc_idx] + piece_idx * capacity
        length = np.minimum(stop, capacity)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
        }
        return pa.record_batch(
            columns | {"length": length, "ids": to_binary_array(terminated_ids, length)}
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_encoded(docs, tokenizer_path, split_batch, schema)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, replacing existing columns of those names.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. Raises ``ValueError`` if a
    ``length`` is null or outside 1 to ``capacity``. Ties are broken by row hash, so the result is independent of
    partitioning. All columns are shuffled in every superstep, so drop large ones first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    state = pieces.select(
        F.lit(_WAITING).alias("kind"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("size"),
        F.lit(None).cast("bigint").alias("sequence_id"),
        F.lit(None).cast("bigint").alias("offset"),
        F.struct("*").alias("piece"),
    )
    # Materialize first because range partitioning reads its input twice.
    state = materialize(state)
    placed_dfs, n_sequences = [], 0
    while True:
        ranked = _range_sort(state)
        placed_dfs.append(ranked.filter(F.col("kind") == _PLACED))
        active = ranked.filter(F.col("kind") != _PLACED)
        # Safe to collect: rows are sorted, so there are at most (partition count + 2 * capacity) runs.
        runs = active.groupBy("size", "kind", "range").agg(
            F.count("*").alias("count"), F.min("rank").alias("first")
        )
        runs = [run.asDict() for run in runs.collect()]
        if not all(0 < run["size"] <= capacity for run in runs):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        piece_counts = _count_by_size(runs, _WAITING, capacity)
        gap_counts = _count_by_size(runs, _GAP, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.union, placed_dfs).select(
                "piece.*", "sequence_id", "offset"
            )

        gap_counts[capacity] = n_new = _estimate_min_new_sequences(
            piece_counts, gap_counts
        )
        new_run = {"size": capacity, "kind": _GAP, "range": -1}
        new_gaps = pieces.sparkSession.range(
            n_sequences, n_sequences + n_new
        ).selectExpr("id AS sequence_id", "id AS rank")
        new_gaps = new_gaps.withColumns(
            {name: F.lit(value) for name, value in new_run.items()}
        )
        runs.append(new_run | {"count": n_new, "first": n_sequences})
        n_sequences += n_new

        heights = pieces.sparkSession.createDataFrame(
            _compute_stack_heights(
                runs, _compute_slots_per_gap(piece_counts, gap_counts)
            )
        )
        events = active.unionByName(new_gaps, allowMissingColumns=True).join(
            F.broadcast(heights), list(new_run)
        )
        unused_gaps = events.filter("places = 0").select(state.columns)
        state = _update_gaps(_sweep(events.filter("places > 0")), capacity).unionByName(
            unused_gaps
        )


def _range_sort(df: DataFrame) -> DataFrame:
    """Sort rows into sweep order, adding the partition id ``range`` and a ``rank`` that is consecutive within it."""
    sort_keys = [F.col("size").desc(), "kind", "sequence_id", "tie"]
    # Using the input partition id as the last key spreads even identical rows across partitions.
    keyed = df.withColumns(
        {"tie": F.xxhash64("piece"), "range": F.spark_partition_id()}
    )
    sorted_df = (
        keyed.repartitionByRange(*sort_keys, "range")
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    return materialize(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )


def _count_by_size(runs: list[dict], kind: int, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for run in runs:
        counts[run["size"]] += run["count"] * (run["kind"] == kind)
    return counts


def _estimate_min_new_sequences(
    piece_counts: np.ndarray, gap_counts: np.ndarray
) -> int:
    """Return a lower bound on the new sequences needed for the larger pending pieces, by total size and by count.

    Pieces of up to half the largest size are ignored for now, as they may still fit alongside the larger ones.
    """
    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    cum_excess = np.cumsum(
        ((piece_counts - gap_counts) * np.arange(capacity + 1))[::-1]
    )[::-1]
    cum_pieces = np.cumsum(piece_counts[::-1])[::-1]
    cum_gaps = np.cumsum(gap_counts[::-1])[::-1]
    lower_bound = 0
    for size in sizes[2 * sizes > sizes[-1]]:
        n_unassigned = cum_pieces[size] - cum_gaps[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-cum_excess[size] // capacity),
            -(-n_unassigned // (capacity // size)),
        )
    return int(lower_bound)


def _compute_slots_per_gap(
    piece_counts: np.ndarray, gap_counts: np.ndarray
) -> np.ndarray:
    """Return the slot count for each gap size: the pieces guaranteed to fit, capped by those still unassigned.

    With one slot per gap, a corpus of tiny documents would need one superstep for every piece in a sequence.
    """
    slots = np.zeros_like(gap_counts)
    n_unassigned = max_piece_size = 0
    for size in np.flatnonzero(piece_counts + gap_counts):
        n_unassigned += piece_counts[size]
        max_piece_size = size if piece_counts[size] else max_piece_size
        if gap_counts[size] and n_unassigned:
            slots[size] = min(
                size // max_piece_size, -(-n_unassigned // gap_counts[size])
            )
            n_unassigned = max(0, n_unassigned - slots[size] * gap_counts[size])
    return slots


def _compute_stack_heights(runs: list[dict], slots_per_gap: np.ndarray) -> pa.Table:
    """Annotate each run with ``places`` (slots pushed or popped per row) and its starting stack ``height``."""
    height, annotated_runs = 0, []
    for run in sorted(runs, key=lambda run: (-run["size"], run["kind"], run["range"])):
        slots = int(slots_per_gap[run["size"]]) if run["kind"] == _GAP else 1
        annotated_runs.append(run | {"places": slots, "height": height})
        height += run["count"] * (slots if run["kind"] == _GAP else -1)
    return pa.Table.from_pylist(annotated_runs)


def _sweep(events: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` of the gap most recently pushed at its stack level, if any."""
    is_gap = F.col("kind") == _GAP
    prior_slots = (F.col("rank") - F.col("first")) * F.col("places")
    level = F.when(is_gap, F.col("height") + prior_slots + F.col("place")).otherwise(
        F.col("height") - prior_slots
    )
    slots = events.withColumn(
        "place", F.explode(F.sequence(F.lit(1), "places"))
    ).withColumn("level", level)
    # Pushes and pops alternate within a level, with at most one of each per size.
    matched_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy(F.col("size").desc(), "kind")
    )
    return slots.withColumn(
        "sequence_id", F.coalesce("sequence_id", matched_id)
    ).filter("place = 1")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces in rank order and shrink each gap to its remaining capacity."""
    is_gap = F.col("kind") == _GAP
    has_sequence = F.col("sequence_id").isNotNull()
    # Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", -1 - F.col("rank"))
    ).orderBy("kind", "rank")
    free_space = F.sum(F.when(is_gap, F.col("size")).otherwise(-F.col("size")))
    free_before = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    free_remaining = free_space.over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched.select(
        F.when(~is_gap & has_sequence, _PLACED).otherwise(F.col("kind")).alias("kind"),
        F.when(is_gap, free_remaining).otherwise(F.col("size")).alias("size"),
        "sequence_id",
        (capacity - free_before).alias("offset"),
        "piece",
    ).filter("size > 0")


def build_packed_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of their pieces.

    Packing only needs the lengths, so the token ids are checkpointed and joined back at the end.
    """
    pieces = split_documents(docs, tokenizer_path, capacity, end_id)
    pieces = materialize(pieces.withColumn("digest", F.unhex(F.sha2("ids", 256))))
    placements = pack_best_fit(pieces.select("doc_id", "length", "digest"), capacity)
    packed_pieces = lookup_join(
        placements, pieces.select("digest", "ids").distinct(), ["digest"]
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .withColumns(
            {
                "ids": ids,
                "doc_ids": F.col("parts.doc_id"),
                "lengths": F.col("parts.length"),
            }
        )
        .drop("parts")
    )
