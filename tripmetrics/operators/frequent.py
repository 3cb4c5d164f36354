"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches are merged in this many tasks first, so that no task receives one from every input split.
_MERGE_TASKS = 64


def find_frequent_values(
    df: DataFrame, columns: dict[str, Column], min_share: float, error: float
) -> DataFrame:
    """Return ``name``, ``value``, ``estimate`` and ``share`` for values with an estimated share of at least ``min_share``.

    ``columns`` must be non-null and of the same type. Estimates are off by at most ``error`` times the row count:
    half from the sketch, and half from values that fall outside a merge task's top-k list.
    """
    top_k = math.ceil(2 / error)
    top_k_structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.call_function(
                "approx_top_k", column, F.lit(top_k), F.lit(4 * top_k)
            ).alias("top"),
        )
        for name, column in columns.items()
    ]
    per_task = (
        df.withColumn("_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("_task")
        .agg(F.count("*").alias("rows"), F.array(*top_k_structs).alias("tops"))
    )
    return (
        per_task.agg(
            F.sum("rows").alias("rows"), F.flatten(F.collect_list("tops")).alias("tops")
        )
        .select("rows", F.inline("tops"))
        .select("rows", "name", F.inline("top").alias("value", "count"))
        .groupBy("rows", "name", "value")
        .agg(F.sum("count").alias("estimate"))
        .select(
            "name",
            "value",
            "estimate",
            (F.col("estimate") / F.col("rows")).alias("share"),
        )
        .filter(F.col("share") >= min_share)
    )
