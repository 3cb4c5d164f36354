"""Check that running aggregates and row numbers match window function semantics on skewed input."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tripmetrics.operators.running import (
    with_global_row_number,
    running,
    weighted_percentile,
)


@pytest.fixture
def rows(spark, many_tasks):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(40)}"]),
            position,
            rng.choice([None, -3, 1, 8]),
        )
        for position in rng.sample(range(4000), 4000)
    ]
    return spark.createDataFrame(data, "key string, place int, value bigint")


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(rows, keys):
    rows = rows.withColumns(
        {"low": F.col("place") * F.col("value"), "high": F.col("place") % 997}
    )
    running_window = Window.partitionBy(keys).orderBy(F.desc("place"))
    expected_df = rows.select(
        "*",
        F.sum("value").over(running_window),
        F.min("low").over(running_window),
        F.max("high").over(running_window),
        F.sum("value").over(Window.partitionBy(keys)),
    )
    actual_df = running(
        rows, keys, [F.desc("place")], sums=["value"], minima=["low"], maxima=["high"]
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_skewed_key_is_distributed_across_partitions(rows):
    assert (
        get_max_partition_fraction(running(rows, ["key"], ["place"], sums=["value"]))
        < 0.2
    )


def test_duplicates_get_consecutive_row_numbers_without_skew(rows):
    actual_df = with_global_row_number(
        rows.select("key"), [F.asc_nulls_last("key")], "position"
    )
    keys = sorted(
        (row.key for row in rows.collect()), key=lambda key: (key is None, key)
    )
    assert sorted(map(tuple, actual_df.collect())) == list(enumerate(keys, 1))
    assert get_max_partition_fraction(actual_df) < 0.25


def test_computes_exact_medians_from_histogram(rows):
    histogram_df = running(
        rows.groupBy("key", "place").count(), ["key"], ["place"], sums=["count"]
    )
    median_exprs = [
        weighted_percentile("place", "count", 0.5, use_upper)
        for use_upper in (False, True)
    ]
    positions_by_key = dict(rows.groupBy("key").agg(F.collect_list("place")).collect())
    for key, low, high in histogram_df.groupBy("key").agg(*median_exprs).collect():
        assert (low, high) == (
            statistics.median_low(positions_by_key[key]),
            statistics.median_high(positions_by_key[key]),
        )
