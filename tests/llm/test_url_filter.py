"""Test URL rules against reference SQL and brute-force matching. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import assert_matches_reference_sql, create_test_df
from tripmetrics.llm import queries
from tripmetrics.llm.url_filter import RuleTrie, classify_urls

RULE_SCHEMA = "host string, path string, verdict string"


def test_job_matches_reference_sql(spark, any_corpus):
    assert_matches_reference_sql(
        queries.url_filter(spark, any_corpus), "url_filter", any_corpus
    )


def test_trie_lookup_matches_brute_force():
    rng = random.Random(0)

    def make_random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    rules = [
        (
            make_random_string("ab.", 3),
            make_random_string("xy/", 4),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    trie = RuleTrie(rules)
    for host, path in (
        (make_random_string("ab.", 5), make_random_string("xy/", 6))
        for _ in range(3000)
    ):
        matching_rules = [
            (len(rule_host), len(rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        assert trie.longest_match(host, path) == max(matching_rules, default=None)


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 2500])
def test_rule_precedence_is_independent_of_trie_sharding(spark, max_trie_bytes):
    rules = [
        ("test", "/a/very/long/path", "allow"),
        ("Spam.test", None, "block"),
        ("spam.test", "/fine", "allow"),
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
        (None, "/", "allow"),
    ]
    expected = {
        "http://www.spam.test/a/very/long/path": ("spam.test", "block"),
        "http://spam.test/finery": ("spam.test/fine", "allow"),
        "http://nospam.test/a/very/long/path/": ("test/a/very/long/path", "allow"),
        "http://tie.test/": ("tie.test/", "block"),
        "http://other.test/": (None, "block"),
        None: (None, "block"),
    }
    pages_df = create_test_df(spark, [{"url": url} for url in expected] * 2, "pages")
    actual = classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), "block", max_trie_bytes
    ).collect()
    assert len(actual) == 12 and {row.best for row in actual} == {"extra"}
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected


def test_empty_rules_use_default_and_unknown_verdict_raises(spark):
    pages_df = create_test_df(spark, [{"url": "http://a.test/"}], "pages")
    assert (
        classify_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA)).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            pages_df, spark.createDataFrame([("test", "/", "deny")], RULE_SCHEMA)
        )
