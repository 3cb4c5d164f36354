"""Test substring deduplication against a brute-force reference for every window partitioning strategy."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.brute_force import remove_repeated_windows
from tests.llm.corpora import (
    assert_matches_reference_sql,
    make_invalid_key_rows,
    make_documents,
    create_test_df,
    generate_text,
    split_words,
)
from tripmetrics.llm import queries, substring_dedup
from tripmetrics.llm.substring_dedup import remove_repeated_spans, find_repeated_spans


def assert_spans_are_exact(
    spark, rows: list[dict], width: int, bucket_bytes: int
) -> None:
    spans = sorted(
        find_repeated_spans(create_test_df(spark, rows), width, bucket_bytes).collect(),
        reverse=True,
    )
    remaining_words = {row["doc_id"]: split_words(row["text"]) for row in rows}
    for span in spans:
        del remaining_words[span.doc_id][span.start : span.stop]
    assert remaining_words == remove_repeated_windows(rows, width)
    assert all(
        next_span.doc_id != span.doc_id or span.stop < next_span.start
        for next_span, span in zip(spans, spans[1:])
    )


def test_job_matches_brute_force_and_reference_sql(spark, any_corpus):
    rows = read_dataset(any_corpus, "documents")
    word_counts = {row["doc_id"]: len(split_words(row["text"])) for row in rows}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words in remove_repeated_windows(rows).items()
    ]
    result_df = queries.substring_dedup(spark, any_corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(result_df.collect(), expected)
    assert_matches_reference_sql(result_df, "substring_dedup", any_corpus)


def test_detects_duplicates_in_original_text_and_preserves_line_breaks(
    spark, no_broadcasts
):
    texts = ["a b c", "x\n\na b\tc d\ny", "c d y z", "k k k k k", "  a b  ", None]
    result_df = (
        remove_repeated_spans(create_test_df(spark, make_documents(texts)), width=3)
        .orderBy("doc_id")
        .select("text", "n_removed")
    )
    assert result_df.collect() == [
        ("a b c", 0),
        ("x\n\nd\ny", 3),
        ("z", 3),
        ("k ", 4),
        ("  a b  ", 0),
        (None, 0),
    ]


@pytest.mark.parametrize("width", [1, 7])
def test_spans_are_exact_when_small_vocabulary_causes_hot_minimisers(spark, width):
    rng = random.Random(width)
    rows = make_documents(
        [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    )
    assert_spans_are_exact(spark, rng.sample(rows, len(rows)), width, bucket_bytes=500)


def test_oversized_bucket_is_repartitioned(spark, monkeypatch):
    materialized_dfs = []
    partitioner_cls = substring_dedup._WindowPartitioner
    monkeypatch.setattr(
        substring_dedup,
        "_plan_routing",
        lambda *_: partitioner_cls(20, 3, [], buckets=1),
    )
    original_materialize = substring_dedup.materialize
    monkeypatch.setattr(
        substring_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    rows = make_documents(
        [
            f"{generate_text(seed, 15)} {generate_text(seed % 7, 30)} {generate_text(-seed, 15)}"
            for seed in range(100, 160)
        ]
    )
    assert_spans_are_exact(spark, rows[::-1], 20, bucket_bytes=2000)
    assert len(materialized_dfs) > 1


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    original_window_hashes = substring_dedup.window_hashes
    monkeypatch.setattr(
        substring_dedup,
        "window_hashes",
        lambda words, width: original_window_hashes(words, width) % 2,
    )
    segments = pa.record_batch(
        {
            "doc_id": [2, 1],
            "text_hash": [0, 0],
            "start": [0, 0],
            "text": ["a b c d", "c d a"],
        }
    )
    first_occurrences, duplicates = substring_dedup._Windows(segments, 2).judge()
    assert (first_occurrences.tolist(), duplicates.tolist()) == ([0, 1, 3, 4], [2])


def test_null_ids_sort_last_and_identical_rows_do_not_deduplicate_each_other(spark):
    rows = make_invalid_key_rows()
    docs_df = create_test_df(spark, make_invalid_key_rows())
    deduplicated_df = remove_repeated_spans(docs_df)
    assert sorted(deduplicated_df.columns) == sorted(docs_df.columns)
    removal_flags = [True, False, False, False, False, False, True, False]
    expected = [
        (row["doc_id"], "" if is_removed else row["text"], 50 * is_removed, "extra")
        for row, is_removed in zip(rows, removal_flags)
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_removed", "start").collect(),
        expected,
    )
