"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.corpora import make_invalid_key_rows, make_documents, create_test_df
from tripmetrics.llm import queries
from tripmetrics.llm.encoding import get_tokenizer_path
from tripmetrics.llm.lattice import Pieces
from tripmetrics.llm.segmentations import decode, sample_segmentations


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path(queries.PIECE_MODEL)


def enumerate_segmentations(
    model_path: str, text: str, sharpness: float
) -> dict[tuple, float]:
    """Return the probability of each segmentation of ``text``. Every character must be in the vocabulary."""
    model = SentencePieceProcessor(model_file=model_path)
    log_probs = Pieces.load(model_path).log_probs

    def segment_suffix(suffix: str) -> list[tuple]:
        prefixes = [
            (model.piece_to_id(suffix[:length]), length)
            for length in range(1, len(suffix) + 1)
        ]
        known_prefixes = [
            (piece_id, length)
            for piece_id, length in prefixes
            if not model.is_unknown(piece_id)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, length in known_prefixes
                for tail in segment_suffix(suffix[length:])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(sharpness * log_probs[list(ids)].sum())
        for ids in segment_suffix(model.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_job_returns_distinct_samples_that_round_trip(spark, any_corpus, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    samples_by_doc = defaultdict(list)
    for row in queries.sampled_segmentations(spark, any_corpus).toArrow().to_pylist():
        samples_by_doc[row["doc_id"]].append(row)
        assert row["round_trip"] and row["log_prob"] <= 0 and row["log_inclusion"] <= 0
    for row in read_dataset(any_corpus, "documents"):
        text, doc_samples = row["text"] or "", samples_by_doc.pop(row["doc_id"])
        assert [sample["sample"] for sample in doc_samples] == ([0, 1] if text else [0])
        assert len({tuple(sample["ids"]) for sample in doc_samples}) == len(doc_samples)
        assert all(model.decode(sample["ids"]) == text for sample in doc_samples)
    assert not samples_by_doc


@pytest.mark.parametrize("sharpness", [0.2, 5.0])
def test_large_sample_returns_all_segmentations_with_probabilities(
    spark, model_path, sharpness
):
    expected = enumerate_segmentations(model_path, "then at", sharpness)
    actual = sample_segmentations(
        create_test_df(spark, make_documents(["then at"])), model_path, 100, sharpness
    ).collect()
    assert 20 < len(expected) == len(actual) and {
        row.log_inclusion for row in actual
    } == {0}
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_samples_without_replacement_and_inclusion_weights_correct_bias(
    spark, model_path
):
    n_draws = 6000
    probs = enumerate_segmentations(model_path, "the in", 0.15)
    samples = sample_segmentations(
        create_test_df(spark, make_documents(["the in"] * n_draws)), model_path, 3, 0.15
    ).collect()
    second_draw_probs = {
        ids: sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        for ids, prob in probs.items()
    }
    for sample_index, expected in enumerate([probs, second_draw_probs]):
        counts = Counter(
            tuple(row.ids) for row in samples if row.sample == sample_index
        )
        chi_square = sum(
            (counts[ids] - n_draws * prob) ** 2 / (n_draws * prob)
            for ids, prob in expected.items()
        )
        assert chi_square < 2 * len(expected)
    estimate = (
        sum(
            math.exp(row.log_prob - row.log_inclusion) * row.n_pieces for row in samples
        )
        / n_draws
    )
    assert estimate == pytest.approx(
        sum(prob * len(ids) for ids, prob in probs.items()), rel=0.03
    )


def test_samples_depend_only_on_row_and_seed(spark, model_path):
    docs_df = create_test_df(spark, make_invalid_key_rows())
    baseline = sample_segmentations(docs_df, model_path).collect()
    assert_same_rows(
        sample_segmentations(
            create_test_df(spark, make_invalid_key_rows()[::-1]).coalesce(1), model_path
        ).collect(),
        baseline,
    )
    assert (
        len(baseline) == 14
        and len({(row.doc_id, tuple(row.ids)) for row in baseline}) == 12
    )
    assert [
        row.ids for row in sample_segmentations(docs_df, model_path, seed=1).collect()
    ] != [row.ids for row in baseline]


def test_decode_handles_valid_and_invalid_sentencepiece_ids(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    text = "  Two\tlines,\n𝔬dd é "
    # The last two lists are intentionally corrupted.
    id_lists = [
        model.encode(text, add_bos=True, add_eos=True),
        [],
        None,
        [-1, None, 0, 99_999],
        [model["<0xFF>"]],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [row[0] for row in ids_df.select(decode("ids", model_path)).collect()] == [
        text,
        "",
        None,
        "",
        "\ufffd",
    ]
