"""Match key-listing patterns (``<entity>:*``) against cache keys without a cross join.

A match depends only on the key's *namespace*, its prefix up to the last colon. Nearly all keys share
four namespaces, so patterns are matched against namespaces and the keys are then added with an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.globs import glob_to_regex, extract_literal_prefix
from tripmetrics.operators.lookup import lookup_join

# Prefix lengths for blocking. A pattern is only tested against namespaces that share its literal prefix,
# truncated to the longest of these lengths that fits. The regex then checks the full namespace.
_BLOCK_LENGTHS = (0, 1, 2, 4, 8, 12, 16, 24, 32)


def key_namespace() -> Column:
    """Extract ``cache_key`` up to and including its last colon, or an empty string if it has none."""
    return F.regexp_extract("cache_key", r"(?s)\A.*:", 0).alias("namespace")


def listing_pattern(entity: Column) -> Column:
    """Build the glob pattern that lists an entity's keys. ``entity`` may itself contain wildcards."""
    return F.concat(entity, F.lit(":*"))


def join_matching_namespaces(entities: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Join each row of ``entities`` to the ``namespaces`` that match the listing pattern of its ``entity``."""
    lengths = F.lit(list(_BLOCK_LENGTHS))
    pattern = listing_pattern(F.col("entity"))
    prefix = extract_literal_prefix(pattern)
    patterns = entities.select(
        "*",
        glob_to_regex(pattern).alias("regex"),
        F.left(
            prefix, F.array_max(F.filter(lengths, lambda n: n <= F.length(prefix)))
        ).alias("block"),
    )
    blocking_keys = F.array_distinct(
        F.transform(lengths, lambda n: F.left("namespace", n))
    )
    # The empty blocking key is hot: every namespace has it, so that patterns with a leading wildcard can match.
    candidates = lookup_join(
        namespaces.withColumn("block", F.explode(blocking_keys)),
        patterns,
        ["block"],
        "inner",
    )
    return candidates.filter(F.regexp_like("namespace", "regex")).select(
        *entities.columns, *namespaces.columns
    )
