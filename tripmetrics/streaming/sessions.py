"""Streaming sessionization of driver activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import get_topics
from tripmetrics.functions.times import (
    format_duration,
    from_event_time,
    interval,
    with_watermark,
)
from tripmetrics.operators.messages import decode_entity
from tripmetrics.sources.logs import MESSAGE_COLUMNS
from tripmetrics.streaming.feed import Feed, get_watermark_delay, append_closed_windows
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)

SESSION_GAP = timedelta(minutes=30)


def _select_session_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("entity_id").alias("driver_id"),
        from_event_time(F.col("session_window.start")).alias("session_start"),
        (from_event_time(F.col("session_window.end")) - interval(SESSION_GAP)).alias(
            "last_seen"
        ),
        F.col("count").alias("message_count"),
    )


def stream_driver_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Sessionize each driver's messages with a 30-minute inactivity gap, and flag the sessions still open.

    Closed sessions are appended to a table and evicted from the state store. Open sessions remain in state
    across restarts and are read from there for the result. A message that is late by at least the watermark delay
    (ten minutes, or ``max_disorder``) could change a closed session, so it is quarantined.
    """
    job = StreamJob(spark, "driver_sessions", data_dir, output_dir, settings)
    messages_df = decode_entity(
        job.messages_to_order("enriched", get_topics("enriched", ("driver",))),
        "enriched",
    )
    feed = Feed(
        job,
        messages_df.select(*MESSAGE_COLUMNS, "entity_id").dropna(subset="entity_id"),
        "arrived_at",
    )
    arrived_at = F.col("arrived_at")
    watermark_delay = get_watermark_delay(settings)

    def sessionize(on_time_df: DataFrame) -> DataFrame:
        session = F.session_window("event_time", format_duration(SESSION_GAP))
        return _select_session_columns(
            with_watermark(on_time_df, arrived_at, watermark_delay)
            .groupBy("entity_id", session)
            .count()
        )

    sessions_df = append_closed_windows(
        feed,
        arrived_at + interval(watermark_delay) <= F.col("fed_before"),
        sessionize,
        "driver_sessions",
    )
    if (state_df := job.saved_state()) is not None:
        sessions_df = sessions_df.unionByName(
            _select_session_columns(state_df.select("value.*"))
        )
    last_arrival = sessions_df.agg(F.max("last_seen")).scalar()
    return sessions_df.withColumn(
        "still_open", F.col("last_seen") >= last_arrival - interval(SESSION_GAP)
    )
