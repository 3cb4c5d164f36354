"""Processing-time window aggregation.

Each message gets the timestamp of the micro-batch that reads it. Spark's rate source adds a heartbeat with the same
timestamp, which advances the watermark while the input is idle.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmetrics.entities import get_topics
from tripmetrics.functions.times import WINDOW, as_utc, period_end
from tripmetrics.operators.messages import decode_enriched
from tripmetrics.streaming.runner import (
    IMMEDIATE_TRIGGER,
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
    stopping,
)
from tripmetrics.streaming.windows import (
    make_publisher,
    read_windows,
    aggregate_to_messages,
)

# Default window length for runs that stop at the end of the input, which must wait for the last window to close.
SHORT_WINDOW = timedelta(seconds=2)


def _has_caught_up(query: StreamingQuery, window_length: timedelta) -> bool:
    """Return whether the input is exhausted, its last window has ended, and a subsequent batch has emitted it."""
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    batch_times = [
        datetime.fromisoformat(batch.timestamp).replace(tzinfo=None)
        for batch in batches
    ]
    # A batch is idle if only the heartbeat (the second source) advanced its offset.
    offsets_advanced = [
        [source.startOffset != source.endOffset for source in batch.sources]
        for batch in batches
    ]
    idle_times = [
        time
        for time, advanced in zip(batch_times[:-1], offsets_advanced)
        if advanced == [False, True]
    ]
    return bool(idle_times) and idle_times[-1] >= period_end(
        idle_times[0], window_length
    )


def clock_fired_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    window_length: timedelta | None = None,
) -> DataFrame:
    """Aggregate all four topics into processing-time windows, ignoring the messages' own arrival times.

    A window is published only after it ends, even if no further messages arrive. ``window_length`` defaults to five
    minutes with ``settings.follow``. Otherwise it defaults to two seconds, because the job waits for its last window
    to close before stopping.
    """
    job = StreamJob(spark, "clock_windows", data_dir, output_dir, settings)
    length = window_length or (WINDOW if settings.follow else SHORT_WINDOW)
    messages = job.input_log("enriched").stream(
        get_topics("enriched"), settings.batch_limit
    )
    heartbeat = (
        spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select("value")
    )
    trips = decode_enriched(messages).unionByName(heartbeat, allowMissingColumns=True)
    timestamped_trips = trips.withColumn("arrived_at", as_utc(F.current_timestamp()))
    results = aggregate_to_messages(
        timestamped_trips, F.col("arrived_at"), length, disorder=timedelta()
    )
    with stopping(
        job.start(
            results,
            make_publisher(job),
            pace=None if settings.follow else IMMEDIATE_TRIGGER,
        )
    ) as query:
        while not query.awaitTermination(0.2) and (
            settings.follow or not _has_caught_up(query, length)
        ):
            continue
    return read_windows(job.output_log("aggregated"))
