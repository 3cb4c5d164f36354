"""Tests that packing preserves all tokens, respects capacity and is about as efficient as sequential best-fit."""

import itertools
import random
import zlib

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.brute_force import best_fit_decreasing, encode_text
from tests.llm.corpora import make_invalid_key_rows, make_documents, create_test_df
from tripmetrics.llm import packing, queries
from tripmetrics.llm.encoding import get_tokenizer_path
from tripmetrics.llm.packing import (
    pack_best_fit,
    split_documents,
    build_packed_sequences,
)


def split_into_pieces(text: str | None, capacity: int) -> list[tuple[int, bytes]]:
    """Return the start offset and serialized token ids of each piece."""
    token_ids = np.array([*encode_text(text), 2], "<u4")
    bounds = [0, *reversed(range(len(token_ids), 0, -capacity))]
    return [
        (start, token_ids[start:stop].tobytes())
        for start, stop in itertools.pairwise(bounds)
    ]


def assert_tightly_packed(placements: list, capacity: int) -> None:
    sequence_lengths = {}
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    assert (
        len(sequence_lengths)
        <= 1.005 * best_fit_decreasing([row.length for row in placements], capacity) + 1
    )


def test_job_packs_all_document_pieces(spark, any_corpus):
    expected = [
        (
            row["doc_id"],
            piece_index,
            start,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        for row in read_dataset(any_corpus, "documents")
        for piece_index, (start, token_bytes) in enumerate(
            split_into_pieces(row["text"], 1024)
        )
    ]
    result_df = queries.best_fit_packing(spark, any_corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    placements = result_df.collect()
    assert_same_rows([row[:5] for row in placements], expected)
    assert_tightly_packed(placements, 1024)


def test_splits_document_only_when_length_with_end_token_exceeds_capacity(spark):
    docs = create_test_df(spark, make_documents([" a" * count for count in (3, 4, 7)]))
    pieces_df = split_documents(docs, get_tokenizer_path(queries.TOKENIZER), 4, 2).drop(
        "ids"
    )
    assert sorted(pieces_df.collect()) == [
        (0, 0, 0, 4),
        (1, 0, 0, 1),
        (1, 1, 1, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 4),
    ]


def test_uses_smallest_fitting_gap_and_prioritizes_larger_pieces(spark):
    placements = pack_best_fit(
        spark.createDataFrame([(n,) for n in (60, 70, 80, 28, 25, 19)], "length int"),
        100,
    ).collect()
    sequences = [
        [row.length for row in placements if row.sequence_id == sequence_id]
        for sequence_id in range(3)
    ]
    assert sorted(map(sorted, sequences)) == [[19, 80], [25, 60], [28, 70]]


def test_packing_small_pieces_takes_few_supersteps_and_is_partition_independent(
    spark, monkeypatch, many_tasks
):
    rng = random.Random(0)
    sweep_calls = []
    original_sweep = packing._sweep
    monkeypatch.setattr(
        packing,
        "_sweep",
        lambda events: sweep_calls.append(events) or original_sweep(events),
    )
    rows = [(piece_id, rng.choice([1, 1, 2, 5, 7, 150])) for piece_id in range(3000)]
    pieces_df = spark.createDataFrame(rows, "id int, length int")
    first_result, second_result = (
        sorted(pack_best_fit(pieces_df.repartition(n_partitions), 256).collect())
        for n_partitions in (2, 5)
    )
    assert (
        first_result == second_result
        and [row[:2] for row in first_result] == rows
        and len(sweep_calls) <= 2 * 6
    )
    assert_tightly_packed(first_result, 256)


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(spark.createDataFrame([(length,)], "length int"), 10)


def test_sequences_unpack_to_original_pieces_with_invalid_ids(spark):
    rows, actual = make_invalid_key_rows(), []
    for sequence in build_packed_sequences(
        create_test_df(spark, rows), get_tokenizer_path(queries.TOKENIZER), 64, 2
    ).collect():
        bounds = [0, *itertools.accumulate(4 * length for length in sequence.lengths)]
        assert bounds[-1] == len(sequence.ids) <= 4 * 64
        actual += zip(
            sequence.doc_ids,
            [
                bytes(sequence.ids[start:stop])
                for start, stop in itertools.pairwise(bounds)
            ],
        )
    assert_same_rows(
        actual,
        [
            (row["doc_id"], token_bytes)
            for row in rows
            for _, token_bytes in split_into_pieces(row["text"], 64)
        ],
    )
