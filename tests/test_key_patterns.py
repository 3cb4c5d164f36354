"""Test key pattern matching against a brute-force reference implementation."""

import random

from pyspark.sql import functions as F

from tripmetrics.functions.globs import glob_to_regex
from tripmetrics.operators.key_patterns import join_matching_namespaces, key_namespace

GLOB_CASES = [
    ("d*", "d\nx", True),
    ("?", "😀", True),
    ("d.", "dx", False),
    ("D", "d", False),
    ("[a-c]", "b", True),
    ("[c-a]", "b", True),
    ("[^a-c]", "b", False),
    ("[!a]", "!", True),
    ("[a-]", "-", True),
    (r"[\]]", "]", True),
    (r"[a\-c]", "b", False),
    ("[a&&b]", "&", True),
    ("[ab", "[ab", True),
    ("[]", "x", False),
    (r"\*", "*", True),
    (r"\*", "x", False),
    ("a", "a\n", False),
    ("*a" * 30 + "b", "a" * 200, False),
]


def matches_glob(pattern: str, key: str) -> bool:
    """Match a key against a glob by backtracking. Character classes support literal members only."""
    if not pattern:
        return not key
    if pattern[0] == "*":
        return any(
            matches_glob(pattern[1:], key[offset:]) for offset in range(len(key) + 1)
        )
    if not key:
        return False
    if pattern[0] == "[":
        char_class, _, rest = pattern[1:].partition("]")
        return (key[0] in char_class) != char_class.startswith("^") and matches_glob(
            rest, key[1:]
        )
    if pattern[0] == "\\":
        return pattern[1] == key[0] and matches_glob(pattern[2:], key[1:])
    return pattern[0] in ("?", key[0]) and matches_glob(pattern[1:], key[1:])


def test_glob_to_regex_supports_glob_syntax(spark):
    cases_df = spark.createDataFrame(
        GLOB_CASES, "pattern string, key string, expected boolean"
    )
    assert (
        cases_df.filter(
            F.regexp_like("key", glob_to_regex(F.col("pattern"))) != F.col("expected")
        ).collect()
        == []
    )


def test_namespace_join_matches_brute_force_results(spark):
    rng = random.Random(2)
    tokens = ["a", "b", "ab", ":", "*", "?", "[a:]", "[^a]", r"\*", r"\a"]
    entities = {
        "".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(200)
    } | {"a\\"}
    keys = {"".join(rng.choices("aab::*", k=rng.randint(0, 7))) for _ in range(300)}

    keys_df = spark.createDataFrame(
        [(key,) for key in keys], "cache_key string"
    ).select("cache_key", key_namespace())
    entities_df = spark.createDataFrame(
        [(entity,) for entity in entities], "entity string"
    )
    result_df = join_matching_namespaces(
        entities_df, keys_df.select("namespace").distinct()
    ).join(keys_df, "namespace")

    expected = [
        (entity, key)
        for entity in entities
        for key in keys
        if matches_glob(f"{entity}:*", key)
    ]
    assert sorted(
        map(tuple, result_df.select("entity", "cache_key").collect())
    ) == sorted(expected)
