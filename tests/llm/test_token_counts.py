"""Test token IDs against the reference tokenizer and histogram statistics against per-document counts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.brute_force import encode_text
from tests.llm.corpora import (
    make_invalid_key_rows,
    create_test_df,
    make_edge_case_texts,
    generate_text,
)
from tripmetrics.llm import encoding
from tripmetrics.llm.encoding import Encoder, get_tokenizer_path
from tripmetrics.llm.queries import TOKENIZER, token_histogram
from tripmetrics.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    count_document_tokens,
    compute_truncation_totals,
)

# Synthetic fragments that exercise boundary cases in the tokenizer's split pattern.
FRAGMENTS = [
    *"aZ1.' \n\té×\xa0\x85\u2003\u0301漢😀<\x1c",
    "'s",
    "'re",
    "  ",
    "\n\n",
    "the",
    "<|endoftext|>",
]


def load_encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return load_encoder(TOKENIZER)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, texts):
    assert encode(encoder, texts) == [encode_text(text) for text in texts]


def test_other_tokenizer_types_encode_unsplit_text():
    texts = [text or "" for text in make_edge_case_texts()]
    assert encode(load_encoder("word_bpe_49k.json"), texts) == [
        encode_text(text, "word_bpe_49k.json") for text in texts
    ]


def test_cache_eviction_bounds_memory_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
    small_cache_encoder = load_encoder(TOKENIZER)
    for text in (generate_text(seed, 100) for seed in range(20)):
        assert encode(small_cache_encoder, [text]) == [encode_text(text)]
    assert small_cache_encoder.known.nbytes < 4000


def test_histogram_reports_truncation_statistics_for_each_length(spark, any_corpus):
    lengths = np.array(
        [len(encode_text(row["text"])) for row in read_dataset(any_corpus, "documents")]
    )
    expected = [
        (
            limit,
            int(sum(lengths == limit)),
            int(sum(lengths > limit)),
            int(lengths.clip(max=limit).sum()),
        )
        + (float(np.mean(lengths <= limit)), len(lengths), int(lengths.sum()))
        for limit in set(lengths.tolist())
    ]
    assert_same_rows(token_histogram(spark, any_corpus).collect(), expected)


@pytest.mark.parametrize("rows", [make_invalid_key_rows(), []])
def test_histogram_supports_arbitrary_limits_and_quantiles(spark, rows):
    lengths = sorted(len(encode_text(row["text"])) for row in rows)
    histogram_df = compute_length_histogram(
        create_test_df(spark, rows), get_tokenizer_path(TOKENIZER)
    )
    limits = [0, 1, 150, *lengths[-4:], 10**10]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert compute_truncation_totals(histogram_df, limits).collect() == expected
    quantiles = [
        row.length
        for row in compute_length_quantiles(histogram_df, [0, 0.25, 0.26, 1]).collect()
    ]
    assert quantiles == (
        [lengths[index] for index in (0, 1, 2, 7)] if rows else [None] * 4
    )


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_document_tokens(docs_df, get_tokenizer_path(TOKENIZER)).collect() == [
        (1, len(encode_text("a\ufffdb")))
    ]
