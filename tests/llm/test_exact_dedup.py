"""Tests for exact deduplication: parity with the reference SQL, hash collisions and data skew."""

from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    assert_matches_reference_sql,
    make_invalid_key_rows,
    make_documents,
    create_test_df,
    make_edge_case_texts,
)
from tripmetrics.llm import exact_dedup, queries
from tripmetrics.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups


def collect_dedup_results(docs, **options) -> list[tuple]:
    return sorted(
        (tuple(row)[:4] for row in find_duplicate_groups(docs, **options).collect()),
        key=str,
    )


def test_job_matches_reference_sql(spark, any_corpus):
    assert_matches_reference_sql(
        queries.exact_dedup(spark, any_corpus), "exact_dedup", any_corpus
    )


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    docs = create_test_df(
        spark, make_documents(["Café A", "café a", "CAFÉ A", None, "", "café a "])
    )
    expected = [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert collect_dedup_results(docs) == expected


def test_hash_collisions_do_not_merge_distinct_texts(spark, no_broadcasts):
    docs = create_test_df(spark, make_documents(make_edge_case_texts()))
    assert collect_dedup_results(
        docs, salts=3, digest=lambda content: (F.length(content) % 2).cast("string")
    ) == collect_dedup_results(docs)


def test_handles_skewed_text_distribution(spark, no_broadcasts, many_tasks):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    group_stats_df = (
        find_duplicate_groups(docs, salts=4)
        .groupBy("group_size")
        .agg(F.count_if("kept"), F.max("keep_id"))
    )
    assert sorted(group_stats_df.collect()) == [(1, 2000, 2999), (1000, 1, 2997)]


def test_keeps_one_row_per_text_with_invalid_ids_and_conflicting_columns(spark):
    rows = make_invalid_key_rows()
    docs = create_test_df(spark, make_invalid_key_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (rows[index]["text"], rows[index]["doc_id"], "extra") for index in (1, 3, 6, 7)
    ]
    assert sorted(deduped_df.select("text", "doc_id", "kept").collect()) == sorted(
        expected
    )


def test_plan_uses_partial_aggregation_without_python_udfs(
    spark, odd_corpus, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "materialize", lambda df: df)
    plan = get_physical_plan(queries.exact_dedup(spark, odd_corpus))
    assert "partial_max" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "SortAggregate")
    )
