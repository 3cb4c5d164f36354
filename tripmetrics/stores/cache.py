"""Key-value cache of running metrics. Every write resets the entry's 24-hour TTL.

Expired entries are evicted, and the next message for the same key starts a new *generation*.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import cache_key, split_cache_key
from tripmetrics.functions.metrics import (
    METRICS,
    sum_columns,
    derive_total_duration,
    is_finite,
    merge_metrics,
    or_zero,
)
from tripmetrics.functions.payloads import parse_fields
from tripmetrics.functions.times import at, interval, order_key, period_start
from tripmetrics.operators.messages import RESULT_FIELDS, is_accepted, metrics_payload
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Location
from tripmetrics.sources.tables import WriteId, Table

TIME_TO_LIVE = timedelta(hours=24)

# Default as-of time of the ``cache_entries`` and ``stored_totals`` snapshots.
SNAPSHOT_TIME = datetime(2025, 3, 31)

_COLUMNS = datasets.SCHEMAS["cache_entries"]


def decode_entries(entries: DataFrame) -> DataFrame:
    """Parse each cache entry's metrics and ``start_time`` text into columns, with null for unparseable values."""
    fields = [f"fields.{name}" for name in RESULT_FIELDS]
    return parse_fields(entries, RESULT_FIELDS).select(*entries.columns, *fields)


def _filter_cacheable_results(results: DataFrame) -> DataFrame:
    return results.filter(is_accepted() & F.col("complete")).select("*", cache_key())


def _write_order_columns(sort_key: Column) -> dict[str, Column]:
    """Build the ordering columns that ``_merged_average`` needs, for a single write at ``sort_key``."""
    has_trips = F.col("trip_count") != 0
    has_finite_avg = is_finite("avg_duration")
    return {
        "total_duration": F.when(has_trips, derive_total_duration()).otherwise(0.0),
        "first_with_trips": F.when(has_trips, sort_key),
        "first_empty": F.when(~has_trips & has_finite_avg, sort_key),
        "first_spoiler": F.when(~has_trips & ~has_finite_avg, sort_key),
        "last_spoiler": F.when(~has_trips & ~has_finite_avg, sort_key),
    }


def _merge_writes() -> list[Column]:
    min_aggs = [
        F.min(name).alias(name)
        for name in ("first_with_trips", "first_empty", "first_spoiler")
    ]
    return [
        *sum_columns("message_count"),
        *merge_metrics(),
        *min_aggs,
        F.max("last_spoiler").alias("last_spoiler"),
    ]


def _merged_average() -> Column:
    """Return the average that merging the writes sequentially would produce.

    The ``*_spoiler`` columns track zero-trip writes with a non-finite average, which propagate NaN even at weight 0.
    However, a merge totalling zero trips resets the average to 0, so two leading zero-trip writes do not affect it.
    """
    is_sole_leading_write = F.expr(
        "first_spoiler = last_spoiler AND coalesce(first_empty > first_with_trips, true)"
    )
    propagates_nan = F.isnotnull("first_with_trips") & (
        F.expr("last_spoiler > first_with_trips") | is_sole_leading_write
    )
    return F.when(propagates_nan, math.nan).otherwise(or_zero("avg_duration"))


def aggregate_daily_writes(results: DataFrame) -> DataFrame:
    """Aggregate the decoded, cacheable window results by key and 24-hour tumbling window.

    A key cannot expire between two writes in the same window, so this preserves expiry semantics
    while reducing even a hot key to one row per day.
    """
    return (
        _filter_cacheable_results(results)
        .withColumns(
            _write_order_columns(order_key("arrived_at", "message_id"))
            | {"message_count": F.lit(1)}
        )
        .groupBy("cache_key", period_start("arrived_at", TIME_TO_LIVE).alias("period"))
        .agg(
            F.min("arrived_at").alias("first_write"),
            (F.max("arrived_at") + interval(TIME_TO_LIVE)).alias("expires_at"),
            F.when(F.count("*") == 1, F.min("message_id")).alias("message_id"),
            *_merge_writes(),
        )
        .drop("period")
    )


def _with_start_time(daily_writes: DataFrame, results: DataFrame) -> DataFrame:
    """Join the start time onto single-message aggregates. Aggregating that string column would force a full sort."""
    start_times = _filter_cacheable_results(results).selectExpr(
        "cache_key", "arrived_at AS first_write", "message_id", "start_text"
    )
    joined_df = start_times.join(
        daily_writes.hint("shuffle_hash"),
        ["cache_key", "first_write", "message_id"],
        "right",
    )
    return joined_df.drop("message_id").withColumnRenamed("start_text", "start_time")


def with_generation(daily_writes: DataFrame) -> DataFrame:
    """Number each key's generations from 1. A row with a null ``first_write`` is the existing cache entry."""
    key_window = Window.partitionBy("cache_key").orderBy(
        F.asc_nulls_first("first_write")
    )
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Use a running max, since the time range of late-arriving writes can fall within another row's range.
    renewed_until = F.max(F.when(F.isnotnull("first_write"), F.col("expires_at"))).over(
        preceding_rows
    )
    is_unexpired = F.coalesce(
        renewed_until, F.lag("expires_at").over(key_window)
    ) > F.col("first_write")
    return daily_writes.withColumn(
        "generation", F.count_if(~is_unexpired.eqNullSafe(True)).over(key_window)
    )


def fold_writes(rows: DataFrame) -> DataFrame:
    """Merge the union of existing entries and ``aggregate_daily_writes`` output, and return the unexpired entries.

    Rows with a null key carry the cache's current time in ``now``.
    """
    now = rows.filter("now IS NOT NULL").agg(F.max("now")).scalar()
    is_stored = F.isnotnull("payload")
    stored_metrics = {
        name: F.coalesce(name, f"fields.{name}", F.lit(0)) for name in METRICS
    }
    first_write_cols = _write_order_columns(F.expr(f"-{10**37}BD")) | {
        "message_count": F.lit(1)
    }
    writes = (
        parse_fields(rows.filter("now IS NULL"), RESULT_FIELDS)
        .withColumns(stored_metrics)
        .withColumns(
            {
                name: F.when(is_stored, value).otherwise(F.col(name))
                for name, value in first_write_cols.items()
            }
        )
    )
    # An entry written once keeps its message's payload. A merged entry has no single start time and omits it.
    payload = F.when(F.col("message_count") > 1, metrics_payload()).otherwise(
        F.coalesce("payload", metrics_payload("start_time"))
    )
    # The latest write sets the expiry: it overrides an initial entry's, and a late-arriving write cannot shorten it.
    renewed_until = F.when(F.col("renewed"), F.col("expires_at"))
    return (
        with_generation(writes)
        .withColumn(
            "last_generation", F.max("generation").over(Window.partitionBy("cache_key"))
        )
        .filter("generation = last_generation")
        .groupBy("cache_key")
        .agg(
            *_merge_writes(),
            *[F.max(name).alias(name) for name in ("start_time", "payload", "renewed")],
            F.coalesce(F.max(renewed_until), F.max("expires_at")).alias("expires_at"),
        )
        .filter(F.col("expires_at") > now)
        .select("*", *split_cache_key())
        .withColumn("avg_duration", _merged_average())
        .select("cache_key", payload.alias("payload"), "expires_at", "renewed")
    )


class MetricCache:
    """The ``cache`` table in a folder, with columns ``cache_key``, JSON ``payload`` and ``expires_at``.

    ``initial_entries`` seeds the cache if it doesn't exist yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_entries: DataFrame | None = None
    ):
        initial = None if initial_entries is None else initial_entries.select(*_COLUMNS)
        self.table = Table(Location(spark, folder) / "cache", fold_writes, initial)

    def create_if_missing(self) -> "MetricCache":
        self.table.create_if_missing(datasets.to_ddl(_COLUMNS))
        return self

    def read(self) -> DataFrame:
        return self.table.read().select(*_COLUMNS)

    def add(self, results: DataFrame, now: datetime, write_id: WriteId) -> None:
        """Append decoded window results without reading the cache. Entries expired as of ``now`` are evicted."""
        writes = _with_start_time(aggregate_daily_writes(results), results)
        writes = writes.withColumns(
            {"payload": F.lit(None).cast("string"), "renewed": F.lit(True)}
        )
        now_df = results.sparkSession.range(0, 1, 1, 1).select(at(now).alias("now"))
        self.table.add(writes.unionByName(now_df, allowMissingColumns=True), write_id)


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sink's cache table from a folder, falling back to the ``cache_entries`` snapshot."""
    cache = MetricCache(spark, folder)
    return (
        cache.read()
        if cache.table.exists()
        else datasets.read(spark, folder, "cache_entries")
    )
