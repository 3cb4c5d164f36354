"""Serve the lookup service's two request types, individually or for a whole request log.

A *lookup* requests one entity's metrics. A *listing* has no id and requests the cache keys that
match ``<entity>:*``. An entry is live until its ``expires_at`` (exclusive).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, ENTITY_TYPES, cache_key
from tripmetrics.functions.metrics import METRICS, sum_columns, or_zero
from tripmetrics.functions.times import HOUR, at, period_start, utc_now
from tripmetrics.operators.key_patterns import (
    listing_pattern,
    join_matching_namespaces,
    key_namespace,
)
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.operators.messages import decode_aggregated, is_accepted
from tripmetrics.operators.running import running
from tripmetrics.session import materialize
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import open_log
from tripmetrics.stores.cache import SNAPSHOT_TIME, decode_entries, read_cache
from tripmetrics.stores.lifetime import read_lifetime_totals

FOUND, NOT_FOUND = 200, 404


def _read_requests(spark: SparkSession, data_dir: str, listings: bool) -> DataFrame:
    is_listing = F.col("entity_id").isNull()
    return datasets.read(spark, data_dir, "api_requests").filter(
        is_listing if listings else ~is_listing
    )


def resolve_lookups(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``cache_key``, ``status``, the metrics and ``start_time`` to lookup requests."""
    is_live = F.col("expires_at") > F.col("requested_at")
    responses = lookup_join(
        requests.select("*", cache_key("entity")),
        entries.select("cache_key", "payload", "expires_at"),
        ["cache_key"],
    ).withColumns(
        {
            "status": F.when(is_live, FOUND).otherwise(NOT_FOUND),
            "payload": F.when(is_live, F.col("payload")),
        }
    )
    return decode_entries(responses).select(
        *requests.columns, "cache_key", "status", *METRICS, "start_time"
    )


def list_unexpired_keys(
    entities: DataFrame, entries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every live ``cache_key`` matching each distinct ``entity``, with that entity's ``key_count``."""
    keys = entries.filter(F.col("expires_at") > at(as_of)).select(
        "cache_key", key_namespace()
    )
    matches = materialize(
        join_matching_namespaces(
            entities.select("entity").distinct(), keys.groupBy("namespace").count()
        )
    )
    key_counts = matches.groupBy("entity").agg(F.sum("count").alias("key_count"))
    matches_with_counts = lookup_join(matches.drop("count"), key_counts, ["entity"])
    return lookup_join(keys, matches_with_counts, ["namespace"], "inner").select(
        "entity", "cache_key", "key_count"
    )


def lookup_metric(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    entity_id: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Look up one entity's cached metrics at ``as_of`` (default: now)."""
    request = spark.range(1).select(
        F.lit(entity).alias("entity"),
        F.lit(entity_id).alias("entity_id"),
        at(as_of or utc_now()).alias("requested_at"),
    )
    entry = read_cache(spark, data_dir).filter(
        F.col("cache_key") == f"{entity}:{entity_id}"
    )
    return resolve_lookups(request, entry).drop(*request.columns)


def list_keys(
    spark: SparkSession, data_dir: str, entity: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the live keys and key count for one listing at ``as_of`` (default: now)."""
    request = spark.range(1).select(F.lit(entity).alias("entity"))
    return list_unexpired_keys(request, read_cache(spark, data_dir), as_of or utc_now())


def serve_metric_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every logged lookup from the cache: 200 with the metrics, or 404 if missing or expired."""
    responses = resolve_lookups(
        _read_requests(spark, data_dir, listings=False), read_cache(spark, data_dir)
    )
    return responses.select("request_id", "cache_key", "status", *METRICS, "start_time")


def list_live_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all live cache keys for each entity or wildcard in the logged listing requests."""
    return list_unexpired_keys(
        _read_requests(spark, data_dir, listings=True),
        read_cache(spark, data_dir),
        as_of,
    )


def serve_key_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and range of keys that were live at request time for every logged listing.

    Avoids joining requests to individual keys: with expiries and requests in descending time order, the keys live
    at a request are those that precede it. For each pattern-namespace match, only the smaller side is replicated:
    the pattern's request times to the namespace's timeline, or the namespace's keys to the pattern's timeline.
    """
    requests = _read_requests(spark, data_dir, listings=True).withColumnRenamed(
        "requested_at", "time"
    )
    request_times = materialize(requests.select("entity", "time").distinct())
    key = F.col("cache_key")
    keys = read_cache(spark, data_dir).select(
        key_namespace(),
        F.col("expires_at").alias("time"),
        F.lit(1).alias("keys"),
        key.alias("first"),
        key.alias("last"),
    )
    patterns = materialize(
        request_times.groupBy("entity").agg(F.count("*").alias("n_times"))
    )
    namespaces = keys.groupBy("namespace").agg(F.count("*").alias("n_keys"))
    matches = materialize(join_matching_namespaces(patterns, namespaces))
    should_replicate_times = F.col("n_times") <= F.col("n_keys")

    def replicate(df: DataFrame, join_key: str, condition: Column) -> DataFrame:
        return lookup_join(
            df,
            matches.filter(condition).select("entity", "namespace"),
            [join_key],
            "inner",
        )

    def build_timelines(
        partition_col: str, base_events: DataFrame, replicated_events: DataFrame
    ) -> DataFrame:
        combined = base_events.unionByName(replicated_events, allowMissingColumns=True)
        return combined.withColumn(
            "timeline", F.concat(F.lit(f"{partition_col}:"), partition_col)
        )

    events = build_timelines(
        "namespace", keys, replicate(request_times, "entity", should_replicate_times)
    ).unionByName(
        build_timelines(
            "entity",
            request_times,
            replicate(keys, "namespace", ~should_replicate_times),
        )
    )
    latest_first = [F.desc("time"), F.asc_nulls_first("keys")]
    key_stats = (
        running(
            events,
            ["timeline"],
            latest_first,
            sums=["keys"],
            minima=["first"],
            maxima=["last"],
        )
        .filter(F.col("keys").isNull())
        .groupBy("entity", "time")
        .agg(
            F.sum(or_zero("running_keys")).alias("key_count"),
            F.min("running_first").alias("first_key"),
            F.max("running_last").alias("last_key"),
        )
    )
    pattern = listing_pattern(F.col("entity")).alias("pattern")
    responses = lookup_join(requests, materialize(key_stats), ["entity", "time"])
    return responses.select("request_id", pattern, "key_count", "first_key", "last_key")


def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistent tables' lifetime totals as of each logged lookup's request time.

    Initial totals, updates and requests are unioned into one timeline per entity, and each request takes the
    running sums at its position.
    """
    total_cols = ["trip_count", "total_revenue"]
    initial = datasets.read(spark, data_dir, "stored_totals").select(
        *ENTITY_KEY, *[or_zero(name) for name in total_cols]
    )
    updates = (
        decode_aggregated(open_log(spark, data_dir, "aggregated").read())
        .filter(is_accepted())
        .groupBy(*ENTITY_KEY, F.col("arrived_at").alias("time"))
        .agg(*sum_columns(*total_cols), F.max("arrived_at").alias("update"))
    )
    requests = _read_requests(spark, data_dir, listings=False).select(
        F.col("entity").alias("entity_type"),
        "entity_id",
        F.col("requested_at").alias("time"),
        "request_id",
    )
    timeline = updates.unionByName(initial, allowMissingColumns=True).unionByName(
        requests, allowMissingColumns=True
    )
    is_request = F.col("request_id").isNotNull()
    return (
        running(
            timeline,
            ENTITY_KEY,
            [F.asc_nulls_first("time"), is_request],
            sums=total_cols,
            maxima=["update"],
        )
        .filter(is_request)
        .select(
            "request_id",
            F.col("running_trip_count").isNotNull().alias("found"),
            *[F.col(f"running_{name}").alias(name) for name in total_cols],
            F.col("running_update").alias("last_update"),
        )
    )


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cache hits, and cache misses by cause, per hour and entity type.

    A longer TTL would recover ``expired_count``, and falling back to the lifetime tables would recover
    ``stored_only_count``. Unrecognised entity types are grouped as ``other``.
    """
    stored_keys = (
        read_lifetime_totals(spark, data_dir)
        .select(cache_key(), F.lit(True).alias("is_stored"))
        .distinct()
    )
    known_keys = (
        read_cache(spark, data_dir)
        .select("cache_key", "expires_at")
        .join(stored_keys, "cache_key", "full")
    )
    requests = _read_requests(spark, data_dir, listings=False).select(
        "entity", "requested_at", cache_key("entity")
    )
    entity_type = F.when(
        F.col("entity").isin(*ENTITY_TYPES), F.col("entity")
    ).otherwise("other")
    is_live = F.col("expires_at") > F.col("requested_at")
    is_stored = F.col("is_stored").isNotNull()
    return (
        lookup_join(requests, materialize(known_keys), ["cache_key"])
        .groupBy(
            period_start("requested_at", HOUR).alias("hour_start"),
            entity_type.alias("entity_type"),
        )
        .agg(
            F.count("*").alias("lookup_count"),
            F.count_if(is_live).alias("served_count"),
            F.count_if(~is_live).alias("expired_count"),
            F.count_if(is_live.isNull() & is_stored).alias("stored_only_count"),
            F.count_if(is_live.isNull() & ~is_stored).alias("unknown_count"),
        )
    )
