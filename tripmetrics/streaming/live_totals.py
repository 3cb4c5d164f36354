"""Tables that are updated as messages arrive, without waiting for a window to close.

Per-window and hourly tables are updated incrementally with each batch's aggregates. They need no streaming state,
which avoids state growth and means that a message is counted however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, fill_missing_id, get_topics
from tripmetrics.functions.metrics import (
    MEASURES,
    sum_columns,
    build_hll_sketch,
    metric_columns,
    sum_trips,
)
from tripmetrics.functions.payloads import INTEGER
from tripmetrics.functions.times import HOUR, WINDOW, at, floor_time, period_start
from tripmetrics.operators.messages import (
    decode_enriched,
    decode_entity,
    decode_raw,
    is_accepted,
)
from tripmetrics.session import persisted
from tripmetrics.sources.datasets import to_ddl, get_time_bounds
from tripmetrics.sources.tables import WriteId
from tripmetrics.streaming.enrich import DriverSnapshot
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)

LEADERBOARD_SIZE = 5


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain live lifetime metrics for every entity directly from the enriched topics."""
    job = StreamJob(spark, "running_totals", data_dir, output_dir, settings)
    totals = (
        decode_enriched(job.messages("enriched", get_topics("enriched")))
        .filter(is_accepted())
        .groupBy("entity_type", fill_missing_id("entity_id"))
        .agg(*sum_trips(), F.max("arrived_at").alias("last_update"))
        .select(*ENTITY_KEY, *metric_columns(), "last_update")
    )
    table = job.table("live_totals")
    job.run(totals, table.add, mode="update")
    return table.create_if_missing(totals.schema).read()


def stream_quality_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Count the raw stream's rejected messages, NaN measures, invalid times and unlisted drivers per five minutes."""
    job = StreamJob(spark, "quality_counters", data_dir, output_dir, settings)
    drivers = DriverSnapshot(job)
    table = job.table("quality_counters")
    conditions = {
        "message_count": F.lit(True),
        "rejected_count": ~is_accepted(),
        "nan_count": is_accepted() & F.isnan(F.greatest(*MEASURES)),
        "bad_time_count": is_accepted() & F.isnull("start_time"),
        "unlisted_count": is_accepted() & F.isnull("driver_listed"),
    }

    def update_counters(batch: DataFrame, write_id: WriteId) -> None:
        with drivers.joined_to(decode_raw(batch).drop("payload")) as messages:
            by_window = messages.groupBy(
                period_start("arrived_at", WINDOW).alias("window_start")
            )
            table.add(
                by_window.agg(
                    *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
                ),
                write_id,
            )

    job.run(job.messages("raw"), update_counters)
    return table.create_if_missing(
        to_ddl({"window_start": "timestamp_ntz"} | dict.fromkeys(conditions, "bigint"))
    ).read()


def stream_approx_active_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Estimate the distinct id count per entity type and hour, storing each as an HLL sketch of at most 8 KB."""
    job = StreamJob(spark, "active_entities", data_dir, output_dir, settings)
    messages = decode_entity(
        job.messages("enriched", get_topics("enriched")), "enriched"
    )
    messages = messages.select(*ENTITY_KEY, "arrived_at").dropna()
    table = job.table("active_entities")

    def build_hourly_sketches(batch: DataFrame) -> DataFrame:
        by_hour = batch.groupBy(
            "entity_type", period_start("arrived_at", HOUR).alias("hour_start")
        )
        return by_hour.agg(
            F.count("*").alias("message_count"),
            build_hll_sketch("entity_id").alias("sketch"),
        )

    job.run(
        messages,
        lambda batch, write_id: table.add(build_hourly_sketches(batch), write_id),
    )
    return (
        table.create_if_missing(table.fold(build_hourly_sketches(messages)).schema)
        .read()
        .drop("sketch")
    )


def stream_region_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain a live leaderboard of the top five regions by trip count for each hour.

    Each batch increments the hourly counts per region, and the affected hours are then re-ranked.
    """
    job = StreamJob(spark, "region_leaderboard", data_dir, output_dir, settings)
    messages = job.messages("aggregated", get_topics("aggregated", ("h3",)))
    hour_start = floor_time(F.col("arrived_at"), HOUR).alias("hour_start")
    results = (
        decode_entity(messages, "aggregated", {"trip_count": INTEGER})
        .select(hour_start, F.col("entity_id").alias("h3_region"), "fields.trip_count")
        .filter("h3_region IS NOT NULL AND trip_count >= 0")
    )
    hourly_counts = job.table("region_hours")
    leaderboard = job.table("region_leaderboard")
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("trip_count"), "h3_region")
    )

    def update_leaderboard(batch: DataFrame, write_id: WriteId) -> None:
        with persisted(
            batch.groupBy("hour_start", "h3_region").agg(*sum_columns("trip_count"))
        ) as increments:
            if not (hour_bounds := get_time_bounds(increments, "hour_start")):
                return
            hourly_counts.add(increments, write_id)
        affected_hours = hourly_counts.read().filter(
            F.col("hour_start").between(*map(at, hour_bounds))
        )
        ranked = affected_hours.select(
            "hour_start", rank.alias("place"), "h3_region", "trip_count"
        )
        leaderboard.add(ranked.filter(F.col("place") <= LEADERBOARD_SIZE), write_id)

    job.run(results, update_leaderboard)
    return leaderboard.create_if_missing(
        "hour_start timestamp_ntz, place int, h3_region string, trip_count bigint"
    ).read()
