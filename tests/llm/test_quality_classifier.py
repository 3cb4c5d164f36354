"""Test the CRF against brute-force enumeration and the quality classifier on held-out documents."""

import itertools
import zlib

import numpy as np
import pytest

from tests.helpers import read_dataset, get_shared_data_dir
from tests.llm.corpora import (
    make_invalid_key_rows,
    make_documents,
    create_test_df,
    generate_text,
    split_words,
    write_tables,
)
from tripmetrics.llm import queries
from tripmetrics.llm.crf import LineChains, fit_crf
from tripmetrics.llm.quality_classifier import drop_low_quality, fit_quality_model


def make_junk_text(text: str) -> str:
    """Create synthetic low-quality text by uppercasing each word and appending exclamation marks."""
    return "\n".join(
        " ".join(f"{word.upper()}!!" for word in split_words(line))
        for line in text.split("\n")
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            generate_text(seed, 150)
            if seed % 3
            else make_junk_text(generate_text(seed, 150))
        )
        for seed in range(90)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id % 3 > 0)} for doc_id in range(90)
    ]
    labels += [
        {"doc_id": 0, "quality": 1},
        {"doc_id": None, "quality": 1},
        {"doc_id": 1, "quality": None},
    ]
    return create_test_df(spark, make_documents(texts) * 2), create_test_df(
        spark, labels, "labels"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


@pytest.mark.parametrize("bonus", [-1.5, 2.0])
def test_forward_backward_matches_brute_force(bonus):
    lengths = np.array([3, 1, 6, 2, 6])
    emission_scores = np.random.default_rng(0).normal(0, 2, lengths.sum())
    marginals = []
    expected_agreements = 0
    log_partition = 0
    for chain in np.split(emission_scores, lengths.cumsum()[:-1]):
        label_sequences = np.array(list(itertools.product([0, 1], repeat=len(chain))))
        agreements = (np.diff(label_sequences) == 0).sum(axis=1)
        weights = np.exp(label_sequences @ chain + bonus * agreements)
        marginals += list(weights @ label_sequences / weights.sum())
        expected_agreements = expected_agreements + weights @ agreements / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    actual_marginals, *actual_totals = LineChains(lengths).forward_backward(
        emission_scores, bonus
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_totals == pytest.approx([expected_agreements, log_partition])


def test_crf_learns_label_from_previous_line():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (40, 10))
    labels = np.hstack([np.zeros((40, 1)), signs[:, :-1]]).ravel()
    features = signs.reshape(-1, 1)
    chains = LineChains(np.full(40, 10))
    marginals = fit_crf(features, chains, labels, penalty=1.0).marginals(
        features, chains
    )
    assert marginals[labels > 0].min() > 0.9 and marginals[labels < 0].max() < 0.1


def test_job_scores_every_document(spark, any_corpus):
    doc_ids = [row["doc_id"] for row in read_dataset(any_corpus, "documents")]
    actual = sorted(queries.quality_classifier(spark, any_corpus).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(doc_ids)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_shared_data_dir("sf0.01")
    results_by_id = {
        row.doc_id: row for row in queries.quality_classifier(spark, data_dir).collect()
    }
    labels = read_dataset(data_dir, "labels")
    held_out = [row for row in labels if results_by_id[row["doc_id"]].held_out]
    for quality in (0, 1):
        predicted = [
            results_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predicted.count(quality) > 0.9 * len(predicted)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    rows = [
        row | {"lang": None, "source": None}
        for row in read_dataset(data_dir, "documents")
    ]
    rerun_rows = queries.quality_classifier(
        spark, write_tables(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert [row.score for row in rerun_rows] == pytest.approx(
        [results_by_id[row.doc_id].score for row in rerun_rows]
    )


def test_labels_each_line_and_weights_score_by_line_length(spark, model):
    first_line, second_line = (
        generate_text(seed, 60).replace("\n", " ") + "." for seed in (100, 101)
    )
    lines = [
        first_line,
        make_junk_text(second_line),
        make_junk_text(first_line),
        second_line,
        generate_text(102, 40).replace("\n", " ") + ".",
    ]
    docs_df = create_test_df(spark, make_documents(["\n".join(lines)]))
    labelled_lines = model.label_lines(docs_df).orderBy("line").collect()
    assert [(row.text, row.is_good) for row in labelled_lines] == list(
        zip(lines, [True, False, False, True, True])
    )
    expected_score = np.average(
        [row.p_good for row in labelled_lines],
        weights=[len(line) + 1 for line in lines],
    )
    assert docs_df.select(model.score()).first()[0] == pytest.approx(expected_score)


def test_training_sample_is_bounded_and_deduplicated(examples, model):
    assert model.n_examples == 90
    assert fit_quality_model(*examples, max_examples=10).n_examples == 10
    assert fit_quality_model(*examples, max_lines=10).n_examples < 10


def test_oversized_documents_do_not_displace_other_training_examples(spark, examples):
    docs_df, labels_df = examples
    oversized_docs = make_documents([f"giant {i}\n" * 5000 for i in range(10)], 100)
    extra_labels_df = create_test_df(
        spark,
        [{"doc_id": row["doc_id"], "quality": 0} for row in oversized_docs],
        "labels",
    )
    model = fit_quality_model(
        docs_df.union(create_test_df(spark, oversized_docs)),
        labels_df.union(extra_labels_df),
        max_lines=2000,
    )
    assert model.n_examples == 91


def test_filter_preserves_high_quality_rows_with_invalid_ids(spark, model):
    rows = [row for row in make_invalid_key_rows() if row["text"]]
    docs_df = create_test_df(
        spark, rows + make_documents([make_junk_text(generate_text(7, 80))])
    )
    assert (
        drop_low_quality(docs_df, model).collect()
        == create_test_df(spark, rows).collect()
    )


def test_untrained_model_keeps_all_rows(spark):
    docs_df = create_test_df(spark, make_invalid_key_rows())
    untrained_model = fit_quality_model(docs_df, create_test_df(spark, [], "labels"))
    assert docs_df.select(untrained_model.score()).distinct().collect() == [(0.5,)]
    assert drop_low_quality(docs_df, untrained_model).count() == len(
        make_invalid_key_rows()
    )
