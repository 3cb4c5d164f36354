"""Brute-force, single-machine reference implementations of the operators."""

import itertools
from collections import Counter, defaultdict
from functools import cache

from tokenizers import Tokenizer

from tests.llm.corpora import split_words
from tripmetrics.llm.encoding import get_tokenizer_path
from tripmetrics.llm.queries import TOKENIZER


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text: str | None, name: str = TOKENIZER) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def remove_repeated_windows(rows: list[dict], width: int = 20) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a previously seen window of ``width`` words."""
    seen_windows, words_by_doc = set(), {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        words, removed_indices = split_words(row["text"]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen_windows:
                removed_indices.update(range(start, start + width))
            seen_windows.add(window)
        words_by_doc[row["doc_id"]] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return words_by_doc


def find_near_duplicates(rows: list[dict], threshold: float = 0.8) -> list[tuple]:
    """Compare all pairs that share a shingle and return (doc id, cluster id, link count, cluster size, keep flag)."""
    shingles_by_doc = {}
    docs_by_shingle = defaultdict(list)
    for row in rows:
        words = split_words(row["text"])
        shingles_by_doc[row["doc_id"]] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
        for shingle in shingles_by_doc[row["doc_id"]]:
            docs_by_shingle[shingle].append(row["doc_id"])
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles_by_doc}, Counter()
    for left_id, right_id in {
        pair
        for ids in docs_by_shingle.values()
        for pair in itertools.combinations(ids, 2)
    }:
        overlap = len(shingles_by_doc[left_id] & shingles_by_doc[right_id])
        if (
            overlap
            / (len(shingles_by_doc[left_id]) + len(shingles_by_doc[right_id]) - overlap)
            >= threshold
        ):
            link_counts.update([left_id, right_id])
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (doc_id, min(ids), link_counts[doc_id], len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    gap_counts = Counter()
    for length in sorted(lengths, reverse=True):
        gap = next(
            (gap for gap in range(length, capacity) if gap_counts[gap]), capacity
        )
        gap_counts[gap] -= 1
        gap_counts[gap - length] += 1
    return -gap_counts[capacity]
