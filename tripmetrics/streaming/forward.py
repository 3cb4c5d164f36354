"""Forward logs to another directory or to Kafka, in time order and in whole five-minute chunks.

Chunks are aligned to a log's first arrival time, just as replay chunks are aligned to the first trip.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.times import EPOCH, MICROSECOND, WINDOW, at, epoch_micros
from tripmetrics.session import run_concurrently, resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import (
    LOG_NAMES,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    open_log,
)
from tripmetrics.sources.tables import WriteId, append, read_appended
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)


def _open_chunked_feed(job: StreamJob, layer: str) -> Feed:
    """Open a file-based log as a feed partitioned on chunk boundaries.

    The first run that finds messages persists the chunk origin, and later runs reuse it.
    """
    if job.settings.stretch % WINDOW or job.settings.stretch < WINDOW:
        raise ValueError(
            "a batch must be a whole number of five-minute chunks, at least one"
        )
    source_log = open_log(job.spark, job.data_dir, layer)
    origin_file = job.progress / "first_arrival"
    if not origin_file.exists() and (
        bounds := datasets.get_time_bounds(source_log.read(), "arrived_at")
    ):
        with job.progress.staged(origin_file.name) as staged_file:
            staged_file.write_text(bounds[0].isoformat())
    origin = (
        datetime.fromisoformat(origin_file.read_text())
        if origin_file.exists()
        else EPOCH
    )
    return Feed(job, source_log.stream(), "arrived_at", origin)


def _copy_in_order(job: StreamJob, layer: str) -> None:
    feed = _open_chunked_feed(job, layer)
    target_dir = job.output_log(layer).folder
    elapsed = epoch_micros(F.col("arrived_at")) - epoch_micros(at(feed.origin))
    chunk_length = F.lit(WINDOW // MICROSECOND)
    chunk_id = F.call_function(
        "div", elapsed - F.pmod(elapsed, chunk_length), chunk_length
    ).alias("chunk_id")

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        append(
            batch.withColumn("batch_no", F.lit(write_id.number).cast("bigint")),
            target_dir,
            write_id,
        )

    feed.run(feed.rows.select(*MESSAGE_COLUMNS, chunk_id), write_batch)


def time_ordered_log_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str | None = None,
    chunks_per_batch: int = 288,
) -> DataFrame:
    """Stream one layer's log, or all three, in time order and return the delivered messages.

    Each batch holds at most ``chunks_per_batch`` whole chunks and is written with its batch number to a log of the
    same name in the output directory. Any streaming job can read that log in place of the original.
    """
    if layer not in (None, *LOG_NAMES):
        raise ValueError(f"the layer must be one of {', '.join(LOG_NAMES)}")
    if output_dir == data_dir:
        raise ValueError(
            "the feed would be written into the log that it reads; choose another output folder"
        )
    layers, output_dir = [layer] if layer else list(LOG_NAMES), resolve_output_dir(
        spark, output_dir
    )
    settings = StreamSettings(batch_limit=1, stretch=chunks_per_batch * WINDOW)
    jobs = {
        name: StreamJob(spark, f"{name}_feed", data_dir, output_dir, settings)
        for name in layers
    }
    run_concurrently(
        spark, *[partial(_copy_in_order, job, name) for name, job in jobs.items()]
    )

    schema = f"{MESSAGE_SCHEMA}, chunk_id bigint, batch_no bigint"
    layer_outputs = [
        read_appended(job.output_log(name).folder, schema).select(
            F.lit(name).alias("layer"), "*"
        )
        for name, job in jobs.items()
    ]
    return reduce(DataFrame.unionByName, layer_outputs)


def forward_trips_to_kafka(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Forward published trip messages to Kafka, oldest first, and return the message count per topic.

    Chunks within a time partition are sent in parallel, so a longer ``settings.stretch`` trades ordering for throughput.
    """
    if not settings.brokers:
        raise ValueError("name the Kafka brokers to send the messages to")
    job = StreamJob(
        spark,
        "kafka_forwarding",
        data_dir,
        output_dir,
        replace(settings, batch_limit=1),
    )
    feed = _open_chunked_feed(job, "raw")
    feed.run(feed.rows.select(MESSAGE_COLUMNS), job.output_log("raw").publish)
    return open_log(spark, data_dir, "raw").read().groupBy("topic").count()
