"""Replay the trip file: publish it as messages, report on its chunks, or sort it by start time.

A replay is split into five-minute chunks aligned to the earliest start time, not to clock boundaries. Chunks must
start before the latest start time, so if that time falls exactly on a chunk boundary, its trips are excluded.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import RAW_TOPIC
from tripmetrics.functions.metrics import or_zero
from tripmetrics.functions.payloads import to_json_object
from tripmetrics.functions.times import (
    EPOCH,
    MICROSECOND,
    WINDOW,
    as_utc,
    at,
    interval,
    iso_text,
    order_key,
    extract_tie_breaker,
    count_whole_intervals,
)
from tripmetrics.operators.running import with_global_row_number
from tripmetrics.session import resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import open_log
from tripmetrics.sources.tables import WriteId, save

log = logging.getLogger(__name__)

# Number of consecutive chunks published per step, equal to one day.
CHUNKS_PER_STEP = 288


def _get_chunk_range(trips: DataFrame) -> tuple[datetime, int]:
    """Return the start time of the first chunk and the number of chunks."""
    first, last = datasets.get_time_bounds(trips) or (EPOCH, EPOCH)
    return first, (last - first + WINDOW - MICROSECOND) // WINDOW


def _chunk_index(time: str, first: datetime) -> Column:
    return count_whole_intervals(at(first), F.col(time), WINDOW)


def _chunk_start(first: datetime) -> Column:
    return at(first) + interval(WINDOW) * F.col("chunk_id")


def _assign_chunks(trips: DataFrame, first: datetime, chunk_count: int) -> DataFrame:
    trips_in_range = trips.filter(
        F.col("start_time") < at(first) + interval(WINDOW) * chunk_count
    )
    return trips_in_range.withColumn("_chunk", _chunk_index("start_time", first))


def trip_payload(trips: DataFrame) -> Column:
    """Serialize all columns of a trip to a JSON object, with timestamps as ISO 8601 strings."""
    encoders = {
        "timestamp_ntz": iso_text,
        "timestamp": lambda timestamp: iso_text(as_utc(timestamp)),
    }
    columns = [(F.col(f"`{name}`"), name, dtype) for name, dtype in trips.dtypes]
    fields = [
        encoders[dtype](column).alias(name) if dtype in encoders else column
        for column, name, dtype in columns
    ]
    return to_json_object(
        fields,
        floats=[name for name, dtype in trips.dtypes if dtype in ("float", "double")],
    )


def _to_messages(chunked_trips: DataFrame, writer_id: str) -> DataFrame:
    """Convert chunked trips to messages, each tagged with the ``step`` that publishes its chunk."""
    # Offset message ids by a hash of the writer id, so multiple loads can be published to the same log.
    id_offset = F.pmod(F.xxhash64(F.lit(writer_id)), F.lit(2**62))
    return chunked_trips.select(
        (id_offset + F.monotonically_increasing_id()).alias("message_id"),
        F.lit(RAW_TOPIC).alias("topic"),
        F.col("start_time").alias("arrived_at"),
        trip_payload(chunked_trips.drop("_chunk")).alias("payload"),
        F.expr(f"_chunk div {CHUNKS_PER_STEP} AS step"),
    )


def publish_trip_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Publish the trip file to the raw log as JSON messages, then read them back and return them.

    Each day of complete chunks is written to one numbered directory, oldest first. A chunk may span files, but
    ``time_ordered_log_feed`` delivers it to a stream reader as a unit. Arrival time is set to the trip's start time,
    so streaming jobs window historical data by event time. Each load is published only once, and is identified by
    ``load_id`` if given, otherwise by its files and their contents.
    """
    trips = datasets.read(spark, data_dir, "trips")
    first, chunk_count = _get_chunk_range(trips)
    last_write_id = WriteId(
        f"replay-{datasets.resolve_load_id(trips, load_id)}",
        max(chunk_count - 1, 0) // CHUNKS_PER_STEP,
    )

    raw_log = open_log(spark, resolve_output_dir(spark, output_dir), "raw")
    if raw_log.has(last_write_id):
        log.warning("sent nothing: %s has this load already", raw_log.folder.path)
    else:
        raw_log.publish_in_order(
            _to_messages(
                _assign_chunks(trips, first, chunk_count), last_write_id.writer
            ),
            last_write_id,
        )
        published_count = raw_log.published_by(last_write_id.writer).count()
        log.info(
            "sent %d messages in %d chunks to %s",
            published_count,
            chunk_count,
            raw_log.folder.path,
        )

    payload_schema = datasets.to_ddl(
        datasets.SCHEMAS["trips"] | {"start_time": "string", "end_time": "string"}
    )
    return (
        raw_log.published_by(last_write_id.writer)
        .withColumn("chunk_id", _chunk_index("arrived_at", first))
        .select(
            "chunk_id",
            _chunk_start(first).alias("chunk_start"),
            F.from_json("payload", payload_schema).alias("trip"),
        )
        .select("chunk_id", "chunk_start", "trip.*")
    )


def replay_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first trip of each replay chunk, including empty chunks."""
    trips = datasets.read(spark, data_dir, "trips")
    first, chunk_count = _get_chunk_range(trips)
    chunk_stats = (
        _assign_chunks(trips, first, chunk_count)
        .groupBy(F.col("_chunk").alias("chunk_id"))
        .agg(
            F.count("*").alias("row_count"),
            extract_tie_breaker(F.min(order_key("start_time", "trip_id"))).alias(
                "first_trip_id"
            ),
            F.min("start_time").alias("first_start_time"),
        )
    )
    return (
        spark.range(chunk_count)
        .toDF("chunk_id")
        .join(chunk_stats, "chunk_id", "left")
        .select(
            "chunk_id",
            _chunk_start(first).alias("chunk_start"),
            (_chunk_start(first) + interval(WINDOW)).alias("chunk_end"),
            or_zero("row_count"),
            "first_trip_id",
            "first_start_time",
        )
    )


def trips_in_time_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trips in start-time order, numbered from 1, so that a replay can begin at any position."""
    trips = datasets.read(spark, data_dir, "trips")
    ordered = with_global_row_number(
        trips, [F.asc_nulls_last("start_time"), "trip_id"], "position"
    )
    return save(ordered, output_dir, "ordered_trips").select(
        "position", "trip_id", "start_time"
    )
