"""SentencePiece vocabulary and a segmentation lattice for sampling tokenizations of a batch of texts."""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tripmetrics.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary,
    interleave,
    lengths_to_offsets,
    concat_ranges,
)

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary, indexed by piece id and by a byte-level trie.

    Trie edge ``i`` has the key ``256 * node + byte`` and leads to node ``i + 1``. ``piece_at[i]`` is the id of the
    piece ending at that node, or -1 if there is none. ``joins`` flags the byte pairs that are adjacent in any piece.
    """

    spellings: pa.BinaryArray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    trie: pd.Index
    piece_at: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "Pieces":
        """Load a SentencePiece model. Byte fallback is required so that any text can be encoded."""
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it could not decode what it encodes"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]

        piece_bytes = [b""] * len(model)
        edges = {}
        terminal_edges = []
        joins = np.zeros((256, 256), bool)
        for piece_id in normal_ids:
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
            node = 0
            for byte in piece_bytes[piece_id]:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_edges.append(node - 1)
            for pair in itertools.pairwise(piece_bytes[piece_id]):
                joins[pair] = True
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_at = np.full(len(edges), -1, np.int32)
        piece_at[terminal_edges] = normal_ids

        scores = np.array(model.get_score(normal_ids))
        if (scores == scores.round()).all():
            # BPE scores are only ranks, so approximate the piece probabilities with Zipf's law.
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        log_probs = np.full(len(model), scores.min())
        log_probs[normal_ids] = scores
        prefix = b" " * model.normalize("a").startswith(_SPACE_MARK)
        trie = pd.Index(np.array(list(edges), np.int32))
        return cls(
            pa.array(piece_bytes, pa.binary()),
            log_probs,
            byte_ids,
            prefix,
            trie,
            piece_at,
            joins.ravel(),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, skipping null, control and unknown ids."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
            ),
            flat_ids,
            None,
        )
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(self.spellings.take(valid_ids).fill_null(b""), counts), b""
        )
        return pc.replace_substring_regex(
            decoded, b"^" + self.prefix, b"", max_replacements=1
        )


class SegmentationLattice:
    """A lattice of all segmentations of a batch of texts, with exact transition probabilities.

    Texts are split into chunks between bytes that no piece spans, since every segmentation has a boundary there.
    Each chunk has one node per byte, and identical chunks share nodes. The outgoing edges of node ``n`` range from
    ``first_edge[n]`` to ``first_edge[n + 1]`` (exclusive). Each edge has a ``piece``, its ``length``, a ``target``
    node (-1 at the end of the chunk) and a transition ``log_prob``. Transitions include the weight of all
    continuations, so their product along a path is the probability of that path.
    """

    def __init__(self, pieces: Pieces, texts: pa.Array, inverse_temperature: float):
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""),
            texts,
            pc.binary_join_element_wise(pieces.prefix, texts, b""),
        )
        data, lengths = from_binary(prefixed)
        self.text_bounds = lengths_to_offsets(lengths)
        is_chunk_start = np.ones(len(data), bool)
        is_chunk_start[1:] = ~pieces.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_chunk_start[self.text_bounds[:-1][lengths > 0]] = True
        self.chunk_starts = np.flatnonzero(is_chunk_start).astype(np.int32)
        chunks = to_binary_array(
            data, np.diff(self.chunk_starts, append=len(data))
        ).dictionary_encode()

        data, lengths = from_binary(chunks.dictionary)
        remaining_bytes = np.repeat(lengths, lengths) - 1 - concat_ranges(0, lengths)
        # Nodes are numbered by distance from the end of the chunk, so edges always point to lower node ids.
        node_ids, layer_offsets = interleave(lengths, remaining_bytes)
        self.chunk_nodes = node_ids[lengths_to_offsets(lengths)[:-1]][
            chunks.indices.to_numpy()
        ]
        self._connect(pieces, data, remaining_bytes == 0, node_ids.astype(np.int32))
        self._weigh(inverse_temperature * pieces.log_probs, layer_offsets)

    def _connect(
        self,
        pieces: Pieces,
        data: np.ndarray,
        is_chunk_end: np.ndarray,
        node_ids: np.ndarray,
    ) -> None:
        """Build edges by walking the trie from all positions at once, using byte fallback where no piece matches."""
        next_node = np.where(is_chunk_end, -1, np.roll(node_ids, -1))
        degree = np.zeros(len(data), np.int32)
        matches = []
        pos = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        while len(pos):
            edge = pieces.trie.get_indexer(256 * state + data[pos])
            pos = pos[edge >= 0]
            edge = edge[edge >= 0].astype(np.int32)
            piece = pieces.piece_at[edge]
            end_pos = pos[piece >= 0]
            piece = piece[piece >= 0]
            source = node_ids[end_pos - len(matches)]
            degree[source] += 1
            matches.append((len(matches) + 1, source, piece, next_node[end_pos]))
            active = ~is_chunk_end[pos]
            pos, state = pos[active] + 1, edge[active] + 1
        unmatched = np.flatnonzero(degree[node_ids] == 0)
        matches.append(
            (
                1,
                node_ids[unmatched],
                pieces.byte_ids[data[unmatched]],
                next_node[unmatched],
            )
        )

        self.first_edge = lengths_to_offsets(np.maximum(degree, 1)).astype(np.int32)
        self.piece, self.length, self.target = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        next_slot = self.first_edge.copy()
        # Store the longest piece first, since it is sampled most often.
        for length, source, piece, target in reversed(matches):
            edge = next_slot[source]
            (
                self.piece[edge],
                self.length[edge],
                self.target[edge],
                next_slot[source],
            ) = (piece, length, target, edge + 1)

    def _weigh(self, log_weights: np.ndarray, layer_offsets: list[int]) -> None:
        """Run the backward pass: sum the path weights from each node and normalize its outgoing edges."""
        log_beta = np.zeros(len(self.first_edge))
        self.log_prob = log_weights[self.piece]
        for first, stop in itertools.pairwise(layer_offsets):
            bounds = self.first_edge[first : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            starts = bounds[:-1] - bounds[0]
            degree = np.diff(bounds)
            scores = self.log_prob[edges] + log_beta[self.target[edges]]
            max_score = np.maximum.reduceat(scores, starts)
            scores -= np.repeat(max_score, degree)
            log_norm = np.log(np.add.reduceat(np.exp(scores), starts))
            # Keep log_prob strictly negative at nodes with multiple edges, even if the alternatives round to zero.
            log_norm = np.maximum(log_norm, (degree > 1) * np.finfo(float).tiny)
            self.log_prob[edges], log_beta[first:stop] = (
                scores - np.repeat(log_norm, degree),
                max_score + log_norm,
            )

    def roll_out(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path per text from one uniform draw per byte. Return the edge chosen at each byte, or -1."""
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        pos, node = self.chunk_starts, self.chunk_nodes
        while len(pos):
            edge = self.first_edge[node]
            residual = uniforms[pos] - np.exp(self.log_prob[edge])
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                pending = pending[
                    edge[pending] + 1 < self.first_edge[node[pending] + 1]
                ]
                edge[pending] += 1
                residual[pending] -= np.exp(self.log_prob[edge[pending]])
                pending = pending[residual[pending] >= 0]
            sampled_edges[pos], node = edge, self.target[edge]
            active = np.flatnonzero(node >= 0)
            pos = pos[active] + self.length[edge[active]]
            node = node[active]
        return sampled_edges
