"""Tests that each pipeline stage removes only the injected data it targets."""

import pytest

import corpus_pipeline
from tests.helpers import read_dataset, get_shared_data_dir
from tests.llm.brute_force import remove_repeated_windows, encode_text
from tests.llm.corpora import (
    SCHEMAS,
    make_invalid_key_rows,
    make_documents,
    replace_random_words,
    create_test_df,
    make_edge_case_texts,
    generate_text,
    split_words,
    write_tables,
)


def test_drops_injected_documents_at_expected_stage_and_packs_the_rest(
    spark, tmp_path, out
):
    shared_dir = get_shared_data_dir("sf0.001")
    first_id = 1000
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    passage = generate_text(3, 60)
    # Inject synthetic low-quality text, exact duplicates, near-duplicates and a shared passage.
    low_quality_text = " ".join(
        f"{word}###" for word in split_words(generate_text(4, 200))
    )
    injected_texts = [
        low_quality_text,
        text_a,
        text_a.capitalize(),
        text_b,
        replace_random_words(text_b, 5, 2),
    ]
    injected_texts += [f"{generate_text(seed, 100)}\n{passage}" for seed in (6, 7)]
    rows = read_dataset(shared_dir, "documents") + make_documents(
        injected_texts, first_id
    )
    data_dir = write_tables(
        tmp_path / "data", documents=rows, labels=read_dataset(shared_dir, "labels")
    )
    pieces = corpus_pipeline.run(spark, data_dir, out).collect()

    *filtered_dfs, deduped_df = (
        spark.read.parquet(f"{out}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    )
    expected_dtypes = create_test_df(spark, []).select(*SCHEMAS["documents"]).dtypes
    assert all(
        stage_df.dtypes == expected_dtypes for stage_df in [*filtered_dfs, deduped_df]
    )
    remaining_indices = [
        sorted(
            row.doc_id - first_id
            for row in stage_df.collect()
            if row.doc_id >= first_id
        )
        for stage_df in filtered_dfs
    ]
    assert remaining_indices == [[1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6], [2, 3, 5, 6]]

    texts = {
        row.doc_id: row.text
        for row in deduped_df.filter("n_chars = length(text)").collect()
    }
    expected = remove_repeated_windows(
        [row.asDict() for row in filtered_dfs[-1].collect()]
    )
    assert {doc_id: split_words(text) for doc_id, text in texts.items()} == {
        doc_id: words for doc_id, words in expected.items() if words
    }
    assert (texts[first_id + 5], texts[first_id + 6]) == (
        injected_texts[5],
        f"{generate_text(7, 100)}\n",
    )
    assert {piece.doc_id for piece in pieces} == texts.keys()
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_text(text)) + 1 for text in texts.values()
    )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality_classifier", 12),
        ("exact_dedup", 6),
        ("jaccard_join", 5),
        ("substring_dedup", 10),
    ],
)
def test_stage_handles_invalid_ids_blank_texts_and_conflicting_columns(
    spark, empty_corpus, name, rows_left
):
    docs = create_test_df(
        spark, make_invalid_key_rows() + make_documents(make_edge_case_texts()[:4], 100)
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, empty_corpus)
    assert result_df.dtypes == docs.dtypes
    assert (
        result_df.select("n_removed", "kept", "row").collect()
        == [("extra",) * 3] * rows_left
    )
