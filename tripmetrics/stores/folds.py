"""Common strategies for merging batches into a table. Each takes the key columns and returns a ``MergeFunction``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import sum_columns
from tripmetrics.sources.tables import MergeFunction


def upsert_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function that keeps the latest row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.desc_nulls_last("change"))
        )
        return df.withColumn("change", row_number).filter("change = 1").drop("change")

    return merge


def sum_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function that sums the value columns for each key."""
    return lambda df: df.groupBy(*key_cols).agg(
        *sum_columns(*df.drop(*key_cols, "change").columns)
    )


def merge_sketches_by_key(*key_cols: str) -> MergeFunction:
    """Return a merge function that sums ``message_count``, unions HLL sketches and re-estimates ``active_ids``."""

    def merge(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*key_cols).agg(
            *sum_columns("message_count"), F.hll_union_agg("sketch").alias("sketch")
        )
        return merged_df.withColumn("active_ids", F.hll_sketch_estimate("sketch"))

    return merge
