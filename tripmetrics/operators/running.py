"""Row numbers, running aggregates and exact quantiles for groups of any size.

A window function sends a whole group to one task. To avoid that skew, rows are range-partitioned into
roughly equal sizes regardless of their keys. Each partition is scanned independently and then combined with
the aggregates of the preceding partitions, which requires at most two summary rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.session import materialize

SortOrder = Sequence[Column | str]


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order``, using the input partition id as a tiebreaker to spread equal rows."""
    partitioned = rows.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    return partitioned.drop("_source")


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Sort ``rows`` across partitions and add a 1-based row number as ``output_col``."""
    sorted_rows = _range_partition(rows, order).sortWithinPartitions(*order)
    # Range bounds are sampled, so materialize to keep them stable before counting.
    partitioned = materialize(
        sorted_rows.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last_serial")
    partition_offsets = partition_sizes.select("_range", offset.alias("_offset"))
    return (
        partitioned.join(F.broadcast(partition_offsets), "_range")
        .select((F.col("_offset") + F.col("_serial")).alias(output_col), "*")
        .drop("_range", "_offset", "_serial")
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` for each named column: its cumulative aggregate per key, including the current row.

    Each column in ``sums`` also gets ``overall_<name>``, its total for the key. Nulls are ignored,
    and ties in ``order`` are broken arbitrarily.
    """
    aggregations = (
        [(name, F.sum, _null_safe_add) for name in sums]
        + [(name, F.min, F.least) for name in minima]
        + [(name, F.max, F.greatest) for name in maxima]
    )
    # Range bounds are sampled, so materialize to keep them stable before aggregating.
    partitioned = materialize(
        _range_partition(rows, [*keys, *order]).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *keys).alias("_part")

    all_ranges = Window.partitionBy(*keys)
    preceding_ranges = all_ranges.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last keys can span partitions, which bounds the size of the broadcast below.
    boundary_aggregates = (
        partitioned.groupBy("_range", *keys)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn, _ in aggregations])
        .select(
            join_key,
            F.count("*").over(all_ranges).alias("_ranges"),
            *[
                agg_fn(name).over(preceding_ranges).alias(f"_earlier_{name}")
                for name, agg_fn, _ in aggregations
            ],
            *[F.sum(name).over(all_ranges).alias(f"_overall_{name}") for name in sums],
        )
        .filter("_ranges > 1")
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partition by id, since hash partitioning could send several ranges of one hot key to the same task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local_aggregates = partitioned.repartitionById(num_partitions, "_range").select(
        "*",
        *[
            agg_fn(name).over(cumulative_window).alias(f"_so_far_{name}")
            for name, agg_fn, _ in aggregations
        ],
        *[F.sum(name).over(unbounded_window).alias(f"_whole_{name}") for name in sums],
    )
    running_cols = [
        combine_fn(F.col(f"_earlier_{name}"), F.col(f"_so_far_{name}")).alias(
            f"running_{name}"
        )
        for name, _, combine_fn in aggregations
    ]
    overall_cols = [
        F.coalesce(f"_overall_{name}", f"_whole_{name}").alias(f"overall_{name}")
        for name in sums
    ]
    return (
        local_aggregates.select("*", join_key)
        .join(F.broadcast(boundary_aggregates), "_part", "left")
        .select(*rows.columns, *running_cols, *overall_cols)
    )


def weighted_percentile(
    value_col: str, weight_col: str, quantile: float, exclusive: bool = False
) -> Column:
    """Build an aggregate that returns the value at 1-based ascending rank ``ceil(quantile * n)``.

    With ``exclusive``, it uses the first rank strictly greater than ``quantile * n``. The input must be a
    histogram processed by ``running``, ordered by ``value_col`` and summing ``weight_col``.
    """
    cumulative_weight = F.col(f"running_{weight_col}")
    threshold = F.col(f"overall_{weight_col}") * quantile
    return F.min(
        F.when(
            (
                cumulative_weight > threshold
                if exclusive
                else cumulative_weight >= threshold
            ),
            F.col(value_col),
        )
    )
