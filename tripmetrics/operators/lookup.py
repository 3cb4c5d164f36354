"""Lookup joins that handle large lookup tables and skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripmetrics.operators.frequent import find_frequent_values

# Session config key and default for the maximum size of a broadcast table, in bytes.
BROADCAST_LIMIT_SETTING = "spark.tripmetrics.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# A key is hot if it has at least this share of the rows, and enough rows to be worth salting.
HOT_KEY_MIN_SHARE = 0.002
HOT_MIN_ROWS = 1000
# Salt buckets are hashed to tasks, so they must be small to balance the load.
_SALT_BUCKETS_PER_TASK = 16


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate an upper bound on a value's in-memory size in bytes."""
    base_bytes = F.lit(16).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                base_bytes,
                lambda total, item: total + _estimate_bytes(item, kind.elementType),
            ),
            base_bytes,
        )
    return (
        F.coalesce(F.octet_length(value) + base_bytes, base_bytes)
        if isinstance(kind, StringType | BinaryType)
        else base_bytes
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated in-memory size of ``df`` is within the broadcast limit.

    File sizes would underestimate it because of Parquet compression.
    """
    conf = df.sparkSession.conf
    limit = int(conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    if limit <= 0 or conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(32),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def find_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, float]:
    """Map the hash of each hot key, including null, to its share of the rows. Returns at most 1,000 entries."""
    frequent_keys = find_frequent_values(
        df, {"key": F.xxhash64(*keys)}, HOT_KEY_MIN_SHARE, HOT_KEY_MIN_SHARE / 2
    )
    return {
        row.value: row.share
        for row in frequent_keys.filter(F.col("estimate") >= HOT_MIN_ROWS).collect()
    }


def _deterministic_salt(df: DataFrame, keys: list[str]) -> Column:
    """Build a salt that varies within a key but, unlike a random salt, is stable across task retries.

    It hashes the first non-key bigint or string column (usually an id), plus the input partition id to spread duplicates.
    """
    candidate_cols = [
        f"`{name}`"
        for name, kind in df.dtypes
        if name not in keys and kind in ("bigint", "string")
    ]
    return F.hash(*candidate_cols[:1], F.spark_partition_id())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys: dict[int, float],
    how: str,
) -> DataFrame:
    """Run a left or inner shuffle join, salting each hot key of ``df`` into buckets well below a task's load.

    Only the lookup rows for hot keys are replicated.
    """
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_by_key = F.expr(
        f"map({', '.join(f'{key}L, {math.ceil(share * total_buckets)}' for key, share in hot_keys.items())})"
    )
    key_hash = F.xxhash64(*keys)
    num_buckets = F.when(key_hash.isin(*hot_keys), buckets_by_key[key_hash]).otherwise(
        1
    )
    df = df.withColumn("_salt", F.pmod(_deterministic_salt(df, keys), num_buckets))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df``, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df.hint("merge"), keys, find_hot_keys(df, keys), how)
