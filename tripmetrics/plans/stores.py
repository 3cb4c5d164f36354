"""Export, reconcile and inspect the lifetime tables and the cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, ENTITY_TYPES, ID_FIELDS, split_cache_key
from tripmetrics.functions.metrics import METRICS, sum_columns, is_finite, or_zero
from tripmetrics.functions.names import folder_name
from tripmetrics.functions.times import at, utc_now
from tripmetrics.operators.messages import decode_aggregated
from tripmetrics.sources.datasets import get_time_bounds
from tripmetrics.sources.logs import open_log
from tripmetrics.sources.tables import save
from tripmetrics.stores.cache import (
    SNAPSHOT_TIME,
    TIME_TO_LIVE,
    MetricCache,
    aggregate_daily_writes,
    decode_entries,
    read_cache,
    with_generation,
)
from tripmetrics.stores.lifetime import read_lifetime_totals
from tripmetrics.stores.mirrors import (
    NO_MIRRORS,
    MirrorTargets,
    upsert_to_postgres,
    write_to_redis,
)


def _read_cached_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_cache(spark, data_dir).filter(F.col("cache_key").contains(":"))
    return decode_entries(entries).select("*", *split_cache_key())


def export_store_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Export both stores as JSON Lines, partitioned by store and entity type, and read the export back.

    Each record stores its id in its entity type's id field, and cache records include their key. Entities of
    unknown types use explicit ``entity_type`` and ``entity_id`` fields instead.
    """
    persistent = read_lifetime_totals(spark, data_dir).select(
        F.lit("persistent").alias("store"), *ENTITY_KEY, *METRICS
    )
    cached = (
        _read_cached_entities(spark, data_dir)
        .filter(F.col("expires_at") > at(as_of))
        .select(F.lit("latest").alias("store"), *ENTITY_KEY, *METRICS, "cache_key")
    )
    entity_type = F.col("entity_type")
    is_known_type = entity_type.isin(*ENTITY_TYPES)
    # The JSON writer omits null fields, so each record keeps only the id columns that apply to it.
    records = persistent.unionByName(cached, allowMissingColumns=True).select(
        "store",
        folder_name(entity_type).alias("entities"),
        "cache_key",
        *[
            F.when(entity_type == name, F.col("entity_id")).alias(id_field)
            for name, id_field in ID_FIELDS.items()
        ],
        *[F.when(~is_known_type, F.col(name)).alias(name) for name in ENTITY_KEY],
        *METRICS,
    )
    return save(
        records,
        output_dir,
        "snapshots",
        partition_by=("store", "entities"),
        file_format="json",
    ).select(
        "store",
        F.coalesce("entity_type", "entities").alias("entity_type"),
        F.coalesce(*ID_FIELDS.values(), "entity_id").alias("entity_id"),
        *METRICS,
    )


def fill_store_copies(
    spark: SparkSession, data_dir: str, mirrors: MirrorTargets = NO_MIRRORS
) -> DataFrame:
    """Fully sync the Redis and PostgreSQL mirrors, e.g. after a backfill, and return entity counts per type."""
    if mirrors == NO_MIRRORS:
        raise ValueError("name a Redis server or a PostgreSQL database to fill")
    totals = read_lifetime_totals(spark, data_dir)
    if mirrors.redis_url:
        write_to_redis(read_cache(spark, data_dir), mirrors.redis_url)
    if mirrors.postgres_url:
        for entity_type, id_field in ID_FIELDS.items():
            type_totals = totals.filter(
                F.col("entity_type") == entity_type
            ).withColumnRenamed("entity_id", id_field)
            upsert_to_postgres(type_totals, entity_type, mirrors.postgres_url)
    return totals.groupBy("entity_type").count()


def _get_cache_as_of_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the current time for a sink-maintained cache, or the last write time for a snapshot."""
    if MetricCache(spark, data_dir).table.exists():
        return utc_now()
    expiry_bounds = get_time_bounds(read_cache(spark, data_dir), "expires_at")
    return expiry_bounds[1] - TIME_TO_LIVE if expiry_bounds else utc_now()


def store_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check that both stores are fully readable, and count their entries and trips per entity type.

    Expiry is evaluated at ``as_of``, which defaults to now or, for a snapshot, to its last write. A live entry counts
    towards ``spoiled_entries`` if a metric is null, NaN or infinite, though entries without trips may have a null
    average. Cache keys without a colon are malformed and are counted under a null entity type.
    """
    persistent = read_lifetime_totals(spark, data_dir).withColumns(
        {"store": F.lit("persistent"), "alive": F.lit(True)}
    )
    cached = decode_entries(read_cache(spark, data_dir)).select("*", *split_cache_key())
    cached = cached.withColumns(
        {
            "store": F.lit("latest"),
            "entity_type": F.when(F.isnotnull("entity_id"), F.col("entity_type")),
            "alive": F.col("expires_at")
            > at(as_of or _get_cache_as_of_time(spark, data_dir)),
        }
    )
    is_live = F.col("alive")
    metric_exprs = [
        "trip_count",
        "coalesce(avg_duration, if(trip_count = 0, 0, NULL))",
        "total_distance",
        "total_revenue",
    ]
    has_valid_metrics = F.least(
        *[is_finite(expr).eqNullSafe(True) for expr in metric_exprs]
    )
    return (
        persistent.unionByName(cached, allowMissingColumns=True)
        .groupBy("store", "entity_type")
        .agg(
            F.count_if(is_live).alias("live_entries"),
            F.count_if(~is_live).alias("expired_entries"),
            F.count_if(is_live & ~has_valid_metrics).alias("spoiled_entries"),
            F.count_if(F.isnull("entity_id")).alias("malformed_keys"),
            F.sum(F.when(is_live, or_zero("trip_count")).otherwise(0)).alias(
                "trip_count"
            ),
        )
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's trip count across the two stores to find writes that reached only one.

    Expiry can leave the cache behind the tables, but never ahead of them.
    """
    stored = read_lifetime_totals(spark, data_dir).select(
        *ENTITY_KEY, or_zero("trip_count").alias("stored_trips")
    )
    cached = _read_cached_entities(spark, data_dir).select(
        *ENTITY_KEY, or_zero("trip_count").alias("cached_trips")
    )
    status = (
        F.when(F.col("stored_trips").isNull(), "cache_only")
        .when(F.col("cached_trips").isNull(), "store_only")
        .when(F.col("cached_trips") > F.col("stored_trips"), "cache_ahead")
        .otherwise("consistent")
    )
    return stored.join(cached, ENTITY_KEY, "full").withColumn("status", status)


def expiry_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cache key's generations (first write to expiry) under the sliding TTL, with their final totals."""
    daily_writes = aggregate_daily_writes(
        decode_aggregated(open_log(spark, data_dir, "aggregated").read())
    )
    return (
        with_generation(daily_writes)
        .groupBy("cache_key", "generation")
        .agg(
            F.min("first_write").alias("first_write"),
            F.max("expires_at").alias("expires_at"),
            *sum_columns("message_count", "trip_count", "total_revenue"),
        )
    )
