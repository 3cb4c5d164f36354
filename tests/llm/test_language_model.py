"""Tests that the HMM recursions match a sum over all state paths and the scores match direct token counts."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.corpora import (
    make_invalid_key_rows,
    make_documents,
    create_test_df,
    lower_ascii,
    generate_text,
    split_words,
)
from tripmetrics.llm import queries
from tripmetrics.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel
from tripmetrics.llm.language_model import END_TOKEN, fit_language_model


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END_TOKEN]


def make_bilingual_corpus(seeds: range) -> list[dict]:
    return make_documents(
        [
            generate_text(
                seed, 80, ["ka", "lo", "mi"] if seed % 2 else ["zu", "ré", "t"]
            )
            for seed in seeds
        ]
    )


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0]]
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        transition_probs = model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        weights = (
            model.initial[paths[:, 0]]
            * transition_probs
            * model.emissions[symbols, paths].prod(axis=1)
        )
        log_likelihoods.append(math.log10(weights.sum()))
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(
                counts,
                ([0, *(1 + path[:-1]), *(4 + np.array(symbols))], [*path, *path]),
                weight,
            )
    encoded_sequences = pa.array(
        [np.array(symbols, SYMBOL_TYPE).tobytes() for symbols in sequences]
    )
    assert model.log10_likelihoods(encoded_sequences) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert model.expected_counts(encoded_sequences) == pytest.approx(counts, rel=1e-5)


def test_job_matches_reference_counts_and_unigram_scores(spark, any_corpus):
    rows = read_dataset(any_corpus, "documents")
    is_held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0 for row in rows
    }
    counts = Counter(
        token
        for row in rows
        if not is_held_out[row["doc_id"]]
        for token in tokenize(row["text"])
    )
    total, expected = counts.total(), []
    for row in rows:
        token_freqs = [counts[token] for token in tokenize(row["text"])]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        expected.append(
            (
                row["doc_id"],
                is_held_out[row["doc_id"]],
                len(token_freqs),
                sum(map(bool, token_freqs)),
                total,
                base_score,
            )
        )
    actual = queries.lm_scoring(spark, any_corpus).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_scores_match_forward_algorithm_and_states_separate_languages(
    spark, no_broadcasts
):
    train_rows = make_bilingual_corpus(range(200))
    test_rows = make_bilingual_corpus(range(200, 220))
    model = fit_language_model(
        create_test_df(spark, train_rows), states=3, own_symbols=30, common_tokens=100
    )
    counts = Counter(token for row in train_rows for token in tokenize(row["text"]))

    def compute_emission_probs(tokens: list[str]) -> np.ndarray:
        _, symbols = model.common.value.find(pa.array(tokens))
        token_given_symbol_probs = (
            np.array([counts[token] + 0.1 for token in tokens])
            / model.symbol_weights[symbols]
        )
        return model.chain.emissions[symbols] * token_given_symbol_probs[:, None]

    def compute_log10_probability(text: str | None) -> float:
        first_emission, *remaining_emissions = compute_emission_probs(tokenize(text))
        forward_probs = model.chain.initial * first_emission
        for emission in remaining_emissions:
            forward_probs = forward_probs @ model.chain.transitions * emission
        return math.log10(forward_probs.sum())

    oov_probs = 0.1 / model.symbol_weights[30:] @ model.chain.emissions[30:]
    assert compute_emission_probs(list(counts)).sum(
        axis=0
    ) + oov_probs == pytest.approx([1] * 3)

    invalid_key_rows = [
        row | {"text": row["text"] and row["text"][:90]}
        for row in make_invalid_key_rows()
    ]
    scored_rows = model.score(
        create_test_df(spark, test_rows + invalid_key_rows)
    ).collect()
    expected = [
        (row["doc_id"], compute_log10_probability(row["text"]))
        for row in test_rows + invalid_key_rows
    ]
    assert_same_rows([(row.doc_id, row.score) for row in scored_rows], expected)
    # Identifying the language doubles each word's probability relative to the unigram baseline.
    gains = [
        (row.score - row.base_score) / row.n_tokens
        for row in scored_rows
        if row.n_tokens == 81
    ]
    assert len(gains) == 20 and min(gains) > 0.7 * math.log10(2)
