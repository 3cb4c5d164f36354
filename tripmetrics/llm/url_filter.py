"""URL allowlist and blocklist matching using a broadcast trie of reversed host labels and path segments.

Each URL traverses the trie once, so lookup cost depends on the URL's length rather than the number of rules.
"""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.corpus import broadcast_model, lower_ascii
from tripmetrics.session import materialize

VERDICTS = ("allow", "block")

# A matching rule as (host length, path length, verdict, rule). The greater tuple takes precedence.
RuleMatch = tuple[int, int, str, str]
_MATCH_SCHEMA = "host_length bigint, path_length bigint, verdict string, rule string"
_MATCH_TYPE = pa.struct(
    {
        "host_length": "int64",
        "path_length": "int64",
        "verdict": "string",
        "rule": "string",
    }
)

# Approximate memory overhead per trie node (one host label or path segment), excluding its text.
_NODE_BYTES = 200


class RuleTrie:
    """Trie of rules keyed by reversed host labels, then by complete path segments.

    A rule's path may end partway through a segment. That remainder is stored at the last node, indexed by length.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.children: dict[tuple[int, str], int] = {}
        self.endings: dict[int, dict[int, dict[str, RuleMatch]]] = {}
        for host, path, verdict in rules:
            *segments, remainder = path.split("/")
            node = 0
            # Host labels cannot contain a slash, so a trailing slash distinguishes path edges from host edges.
            for edge in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = self.children.setdefault((node, edge), len(self.children) + 1)
            remainders = self.endings.setdefault(node, {}).setdefault(
                len(remainder), {}
            )
            match = (len(host), len(path), verdict, host + path)
            remainders[remainder] = max(match, remainders.get(remainder, match))

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        matches, node, segments = [], 0, path.split("/")
        for label in reversed(host.split(".")):
            if (node := self.children.get((node, label))) is None:
                break
            matches += self._path_matches(node, segments)
        return max(matches, default=None)

    def _path_matches(self, node: int, segments: list[str]) -> Iterable[RuleMatch]:
        for segment in segments:
            for length, remainders in self.endings.get(node, {}).items():
                if segment[:length] in remainders:
                    yield remainders[segment[:length]]
            if (node := self.children.get((node, f"{segment}/"))) is None:
                return


def _find_longest_match(rules: DataFrame) -> Column:
    trie = broadcast_model(rules, RuleTrie(rules.collect()))

    @F.arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            _MATCH_TYPE,
        )

    return longest_match("host", "path")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``, replacing columns of those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. A null path matches every path, and a null host matches nothing. Precedence is by
    longest host, then longest path, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    Rule sets larger than ``max_trie_bytes`` are hash-partitioned into several tries, applied in one pass each.
    """
    normalised = [
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ]
    rules = rules.filter("host IS NOT NULL").select(normalised).distinct()
    rule_text = F.concat("host", "path")
    rule_bytes = 2 * F.octet_length(rule_text) + _NODE_BYTES * (
        F.regexp_count(rule_text, F.lit("[./]")) + 3
    )
    is_valid = F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))
    total_bytes, n_invalid = rules.agg(F.sum(rule_bytes), F.count_if(~is_valid)).first()
    if n_invalid or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    n_shards = max(1, math.ceil((total_bytes or 0) / max_trie_bytes))

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    classified = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("best"),
    )
    for shard in range(n_shards):
        # Checkpoint between passes so a task never holds more than one trie.
        classified = materialize(classified) if shard else classified
        match = _find_longest_match(
            rules.filter(F.pmod(F.xxhash64("host", "path"), F.lit(n_shards)) == shard)
        )
        classified = classified.withColumn("best", F.greatest("best", match))
    verdict = F.coalesce("best.verdict", F.lit(default))
    return classified.select(
        "page.*", "host", "path", "best.rule", verdict.alias("verdict")
    )
