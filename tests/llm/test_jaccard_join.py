"""Tests that the Jaccard join matches a brute-force comparison and the LSH forest meets its target recall."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_dataset
from tests.llm.brute_force import find_near_duplicates
from tests.llm.corpora import (
    make_invalid_key_rows,
    make_documents,
    replace_random_words,
    create_test_df,
    generate_text,
    split_words,
)
from tripmetrics.llm import jaccard_join, queries
from tripmetrics.llm.jaccard_join import drop_near_duplicates, find_similarity_clusters
from tripmetrics.llm.lsh_forest import LSHForest


def make_numbered_words(prefix: object, count: int) -> str:
    return " ".join(f"{prefix}-{index}" for index in range(count))


def make_near_duplicate_corpus() -> list[dict]:
    """Build a large, loose cluster with exact duplicates, a chain with dissimilar ends, and near-threshold pairs."""
    base_text = generate_text(1, 120)
    chain_words = split_words(generate_text(2, 400))
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(70)
    ] + [base_text] * 40
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        make_numbered_words(prefix, count)
        for prefix, count in [("at", 104), ("at", 84), ("off", 104), ("off", 83)]
    ]
    return make_documents(texts[::-1])


def test_job_matches_brute_force(spark, any_corpus):
    expected = find_near_duplicates(read_dataset(any_corpus, "documents"))
    assert_same_rows(queries.jaccard_join(spark, any_corpus).collect(), expected)


def test_counts_each_link_once_across_tiles(spark, no_broadcasts):
    rows = make_near_duplicate_corpus()
    actual = (
        find_similarity_clusters(create_test_df(spark, rows), block_texts=8)
        .drop("text_hash")
        .collect()
    )
    assert_same_rows(actual, find_near_duplicates(rows))
    assert [row.n_links for row in sorted(actual)[:4]] == [0, 0, 1, 1]


def test_keeps_smallest_id_per_cluster_across_tiles(spark):
    rows = make_near_duplicate_corpus()
    actual = (
        drop_near_duplicates(create_test_df(spark, rows), block_texts=8)
        .select("doc_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        (doc_id,) for doc_id, *_, is_kept in find_near_duplicates(rows) if is_kept
    )


def test_prunes_candidates_sharing_only_a_passage_without_losing_links(
    spark, monkeypatch
):
    compared_ids = set()
    original_compare = jaccard_join._compare

    def compare_spy(docs, visits, forest):
        compared_ids.update(row.doc_id for row in visits.select("doc_id").collect())
        return original_compare(docs, visits, forest)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    # Against the passage alone, a text with 20 extra words just meets the similarity threshold; with 21 it does not.
    passage = make_numbered_words("shared", 84)
    texts = [
        f"{passage} {make_numbered_words(index, 20 if index < 3 else 21)}"
        for index in range(200)
    ]
    rows = make_documents([*texts, passage, f"{texts[50]} more"])
    actual = (
        find_similarity_clusters(create_test_df(spark, rows), block_texts=8)
        .drop("text_hash")
        .collect()
    )
    assert_same_rows(actual, find_near_duplicates(rows))
    assert {row.doc_id for row in actual if row.n_links} == {0, 1, 2, 50, 200, 201}
    assert len(compared_ids) < len(rows) / 4


@pytest.mark.parametrize("recall, depth", [(0.9, 7), (0.9995, 5)])
def test_prefix_depth_meets_target_recall_at_threshold(spark, recall, depth):
    forest, n_pairs = LSHForest(recall=recall), 1000
    rows = make_documents(
        [
            make_numbered_words(pair, count)
            for pair in range(n_pairs)
            for count in (20, 24)
        ]
    )
    signatures_df = forest.sign(
        create_test_df(spark, rows).select(F.col("doc_id").alias("text_id"), "text")
    )
    assert forest.prefix_depth(signatures_df) == depth
    candidate_pairs_df = (
        forest.shared_nodes(signatures_df)
        .groupBy("node", F.expr("text_id div 2 AS pair"))
        .count()
        .filter("count = 2")
    )
    assert candidate_pairs_df.select("pair").distinct().count() >= recall * n_pairs


def test_prefix_depth_decreases_when_probes_are_missed(spark):
    signatures_df = spark.range(1000).selectExpr("if(id < 10, 3, 7) AS probe_depth")
    assert LSHForest().prefix_depth(signatures_df) == 3


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2)


def test_keeps_one_row_per_cluster_with_invalid_ids_and_conflicting_columns(spark):
    rows = make_invalid_key_rows()
    docs = create_test_df(spark, make_invalid_key_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (rows[index]["text"], rows[index]["doc_id"], "extra") for index in (1, 3, 5, 7)
    ]
    assert sorted(deduped_df.select("text", "doc_id", "kept").collect()) == sorted(
        expected
    )
