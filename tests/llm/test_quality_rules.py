"""Test text statistics against a Python reference and robust MCD estimates against known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, get_physical_plan, read_dataset
from tests.llm.corpora import (
    make_invalid_key_rows,
    make_documents,
    create_test_df,
    generate_text,
    split_words,
)
from tripmetrics.llm import mcd, quality_rules, queries
from tripmetrics.llm.quality_rules import evaluate_quality, compute_text_statistics
from tripmetrics.session import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def append_symbols(text: str) -> str:
    return " ".join(f"{word}###" for word in split_words(text))


def test_job_matches_reference_counts_and_quality_labels(spark, any_corpus):
    expected = []
    for row in read_dataset(any_corpus, "documents"):
        n_words, *_, n_repeat_words = counts = compute_expected_counts(row["text"])
        expected.append(
            (
                row["doc_id"],
                *counts,
                n_words < 10 or 100 * n_repeat_words > 20 * n_words,
            )
        )
    actual = queries.quality_rules(spark, any_corpus).collect()
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept is False if row.base_failed else row.kept is not None for row in actual
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_dataset(any_corpus, "labels")
    }
    labelled_rows = [
        row
        for row in actual
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.98 * len(
        labelled_rows
    )


def test_overlapping_repeats_count_each_word_once(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(30)))
        for _ in range(300)
    ]
    actual = (
        compute_text_statistics(create_test_df(spark, make_documents(texts)))
        .orderBy("doc_id")
        .select(COUNT_COLUMNS)
        .collect()
    )
    assert actual == [compute_expected_counts(text) for text in texts]


def test_chi_square_quantiles_match_reference_values():
    quantiles = [mcd.chi_square_quantile(0.975, dof) for dof in (1, 2, 5)]
    assert quantiles == pytest.approx([5.024, 7.378, 12.833], 1e-4)


def test_mcd_recovers_group_distributions_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    clean = rng.multivariate_normal([1, -1], covariance, 4000)
    # These outliers are within range on each dimension and only violate the correlation structure.
    contaminated = np.vstack([clean[:3200], rng.normal([4, -3], 0.3, (800, 2))])
    groups = {"clean": clean, "spoiled": contaminated, "lone": clean[:1]}
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    estimates_df = mcd.estimate(
        materialize(spark.createDataFrame(rows, "group string, point array<double>")),
        [0.01, 0.01],
    )
    actual = {
        row.group: (row.center, np.linalg.inv(np.reshape(row.precision, (2, 2))), row)
        for row in estimates_df.collect()
    }
    for name, tolerance in [("clean", 0.1), ("spoiled", 0.6)]:
        center, estimated_cov, row = actual[name]
        assert center == pytest.approx(
            [1, -1], abs=0.1
        ) and estimated_cov == pytest.approx(covariance, rel=tolerance)
        assert row.log_det == pytest.approx(np.log(np.linalg.det(estimated_cov)))
    assert actual["lone"][0] == pytest.approx(clean[0])


def test_evaluates_quality_per_source_without_python_udfs(spark, monkeypatch):
    plans = []
    for module in (mcd, quality_rules):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(get_physical_plan(df)) or materialize(df),
        )
    plain_texts = [generate_text(seed, 60 + seed) for seed in range(60)]
    markup_texts = [append_symbols(text) for text in plain_texts]
    rows = [
        *make_documents([markup_texts[0], *plain_texts * 4]),
        *make_documents([plain_texts[0], *markup_texts], 1000, source="markup"),
        *make_documents([markup_texts[0], plain_texts[0]], 2000, source=None),
    ]
    actual = evaluate_quality(
        create_test_df(spark, rows + make_invalid_key_rows())
    ).collect()
    assert sorted(
        row.doc_id for row in actual if not row.kept and not row.base_failed
    ) == [0, 1000, 2000]
    assert len(actual) == len(rows + make_invalid_key_rows())
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
