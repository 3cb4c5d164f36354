"""Sink jobs that merge the aggregated topics into the lifetime tables and the cache."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, cache_key
from tripmetrics.functions.metrics import METRICS, or_zero
from tripmetrics.operators.messages import (
    select_dead_letters,
    decode_aggregated,
    is_accepted,
    clear_accepted_payloads,
)
from tripmetrics.session import run_concurrently
from tripmetrics.sources import datasets
from tripmetrics.sources.tables import WriteId
from tripmetrics.stores.cache import MetricCache, decode_entries
from tripmetrics.stores.lifetime import LifetimeTables
from tripmetrics.stores.mirrors import NO_MIRRORS, MirrorTargets
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)


def start_sink(
    job: StreamJob,
    cache: MetricCache,
    tables: LifetimeTables | None,
    mirrors: MirrorTargets,
) -> AbstractContextManager[Feed]:
    """Return a context manager that streams the aggregated log into the cache and, if given, the lifetime tables.

    Each batch is summed per key and added to the stores without reading them. Each table records its last committed
    batch, so a batch replayed after a crash is written only to the tables that missed it.
    """
    results_df = decode_aggregated(job.messages_to_order("aggregated"))
    if tables is None:
        results_df = results_df.withColumn(
            "reason", F.coalesce("reason", F.when(~F.col("complete"), "incomplete"))
        )
    feed = Feed(job, clear_accepted_payloads(results_df), "arrived_at")

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        writes = [
            lambda: cache.add(batch_df, feed.fed_until(), write_id),
            lambda: job.quarantine(select_dead_letters(batch_df), write_id),
        ]
        if tables is not None:
            writes.append(lambda: tables.add(batch_df.filter(is_accepted()), write_id))
        run_concurrently(job.spark, *writes)
        mirrors.update(cache, tables, write_id)

    return feed.read_by(feed.rows, write_batch)


def _open_cache(job: StreamJob) -> MetricCache:
    return MetricCache(
        job.spark,
        job.output.path,
        datasets.read_if_present(job.spark, job.data_dir, "cache_entries"),
    )


def metrics_sink_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    mirrors: MirrorTargets = NO_MIRRORS,
) -> DataFrame:
    """Merge window results into both stores, and return each entity's lifetime and cached totals.

    New stores are seeded from ``stored_totals`` and ``cache_entries``, if those datasets exist.
    """
    job = StreamJob(spark, "sink", data_dir, output_dir, settings)
    cache = _open_cache(job)
    tables = LifetimeTables(
        spark,
        job.output.path,
        datasets.read_if_present(spark, data_dir, "stored_totals"),
    )
    with start_sink(job, cache, tables, mirrors) as sink:
        job.repeat(sink.advance)

    def alias_totals(prefix: str) -> list:
        return [
            F.col("trip_count").alias(f"{prefix}_trips"),
            F.col("total_revenue").alias(f"{prefix}_revenue"),
        ]

    zero_filled_cols = {name: or_zero(name) for name in METRICS}
    stored_df = (
        tables.create_if_missing()
        .read()
        .withColumns(zero_filled_cols)
        .select(*ENTITY_KEY, cache_key(), *alias_totals("stored"))
    )
    cached_df = decode_entries(cache.create_if_missing().read()).withColumns(
        zero_filled_cols
    )
    cached_df = cached_df.select("cache_key", *alias_totals("cached"), "expires_at")
    return stored_df.join(cached_df, "cache_key", "left").drop("cache_key")


def latest_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    mirrors: MirrorTargets = NO_MIRRORS,
) -> DataFrame:
    """Update only the cache of running metrics, and return its unexpired entries."""
    job = StreamJob(spark, "cache_sink", data_dir, output_dir, settings)
    cache = _open_cache(job)
    with start_sink(job, cache, tables=None, mirrors=mirrors) as sink:
        job.repeat(sink.advance)
    entries_df = decode_entries(cache.create_if_missing().read())
    return entries_df.select(
        "cache_key", *[or_zero(name) for name in METRICS], "start_time", "expires_at"
    )
