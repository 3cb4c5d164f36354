"""Test that lookup joins match plain joins, broadcast based on measured size, and salt hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tripmetrics.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_join


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one join key and another third have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, "7").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(0, 9000, numPartitions=32).select(join_key.alias("key"))


@pytest.fixture
def side(spark):
    return spark.range(5000).select(
        F.col("id").cast("string").alias("key"), F.col("id").alias("value")
    )


@pytest.fixture
def low_limit(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_broadcasts_lookup_table_only_within_size_limit(rows, side, low_limit):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(rows, side.filter("value < 10"), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(rows, side, ["key"]))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(rows, side, how, low_limit):
    assert_same_rows(
        lookup_join(rows, side, ["key"], how).collect(),
        rows.join(side, "key", how).collect(),
    )


def test_hot_keys_are_split_across_partitions(rows, side, low_limit, many_tasks):
    joined_df = lookup_join(rows, side, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined_df.groupBy("task", "key", "value").count().agg(F.max("count")).first()[0]
        <= 1000
    )
