"""Quality rules without labels, in built-in functions only.

Two fixed rules reject what is too short or too repetitive. The rest is held against the documents of its own
language and source: a robust estimate of their statistics says what is usual there, and what lies far from it goes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm import mcd
from tripmetrics.llm.corpus import WHITESPACE, let, select_texts, words
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# The statistics, transformed to be roughly normal, each with a spread so small that it is no sign of anything.
# Most documents have no symbol or repeat at all, so without that floor a single one would make an outlier.
FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


def _count_repeated_words(text_words: Column) -> Column:
    """How many words lie in windows that occur more than once. Sorting keeps this cheap for long texts."""

    def covered(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                F.get(ordered, at - 1)["words"], F.get(ordered, at + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("words"), at.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)

    firsts = F.sequence(F.lit(1), F.size(text_words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        firsts,
        lambda first: F.concat_ws(" ", F.slice(text_words, first, REPEAT_WINDOW)),
    )
    return F.when(F.size(text_words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and these counts for every row, all 0 for a null or empty text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines``, the lines with a word;
    ``n_dup_lines``, those of them that equal an earlier one; and ``n_repeat_words``, the words in any five-word
    window that the text holds twice or more.
    """
    text = F.col("text")

    def of_words(text_words: Column) -> Column:
        return F.struct(
            F.size(text_words).alias("n_words"),
            F.length(F.concat_ws("", text_words)).alias("word_chars"),
            _count_repeated_words(text_words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        n_dup_lines = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(
            F.size(lines).alias("n_lines"), n_dup_lines.alias("n_dup_lines")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    counted = select_texts(
        docs, F.col("lang").cast("string"), F.col("source").cast("string")
    ).select(
        "doc_id",
        "lang",
        "source",
        let(words(text), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counted = counted.select(
        "doc_id", "lang", "source", "words.*", "lines.*", "n_symbols"
    )
    return counted.withColumns(
        {name: F.col(name).cast("bigint") for name in counted.columns[3:]}
    )


def _peer_groups() -> Column:
    """The groups that a document belongs to: its language and source, its language, and the corpus."""
    anything = F.lit(None).cast("string")
    scopes = [
        (F.col("lang"), F.col("source")),
        (F.col("lang"), anything),
        (anything, anything),
    ]
    groups = [
        F.struct(
            F.lit(width).alias("width"), lang.alias("lang"), source.alias("source")
        )
        for width, (lang, source) in enumerate(scopes)
    ]
    return F.explode(F.array(*groups)).alias("group")


def _estimate_by_origin(points: DataFrame, min_peers: int, support: float) -> DataFrame:
    """For each ``origin``, the estimate of its narrowest peer group that is large enough."""
    origins = materialize(
        points.groupBy("origin", "lang", "source")
        .count()
        .select("origin", "count", _peer_groups())
    )
    sizes = origins.groupBy("group").agg(F.sum("count").alias("peers"))
    usable = lookup_join(origins, materialize(sizes), ["group"]).filter(
        f"peers >= {min_peers} OR group.width = 2"
    )
    chosen = materialize(usable.groupBy("origin").agg(F.min("group").alias("group")))
    members = lookup_join(
        points.select("point", _peer_groups()),
        chosen.select("group").distinct(),
        ["group"],
        "inner",
    )
    estimates = mcd.estimate(materialize(members), list(FEATURES.values()), support)
    return materialize(
        lookup_join(chosen, materialize(estimates), ["group"]).select(
            "origin", "center", "precision"
        )
    )


def evaluate_quality(
    docs: DataFrame,
    coverage: float = 0.9999,
    support: float = 0.75,
    min_peers: int = 50,
) -> DataFrame:
    """Every row's ``text_statistics``, with ``base_failed``, its Mahalanobis ``distance`` and whether it is ``kept``.

    A text fails the base rules with fewer than ten words or over a fifth of them in repeats. It then has no
    distance and no part in the estimates. Any other is kept within the distance that holds ``coverage`` of a normal
    distribution. The estimate rests on the closest ``support`` share of the documents with the same language and
    source, where null is a value like any other. If those are fewer than ``min_peers``, the language stands in, and
    then the corpus. Repeated rows each count and get the same verdict.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    statistics = materialize(compute_text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    passed = ~F.col("base_failed")
    point = F.when(passed, F.array(*map(F.expr, FEATURES)))
    points = statistics.withColumns(
        {"origin": F.struct("lang", "source"), "point": point}
    )

    estimates = _estimate_by_origin(points.filter(passed), min_peers, support)
    squared = F.when(passed, mcd.squared_mahalanobis_distance(len(FEATURES)))
    kept = passed & (squared <= mcd.chi_square_quantile(coverage, len(FEATURES)))
    judged = lookup_join(points, estimates, ["origin"])
    return judged.select(
        *statistics.columns, F.sqrt(squared).alias("distance"), kept.alias("kept")
    )
