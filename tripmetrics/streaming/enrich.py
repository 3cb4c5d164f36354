"""The enrichment job: validate raw trip messages, add the vehicle type and fan each out to four topics."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import RAW_TOPIC, get_topics
from tripmetrics.functions.metrics import MEASURES
from tripmetrics.operators.enrichment import trip_entities, get_current_vehicle_types
from tripmetrics.operators.lookup import fits_broadcast, lookup_join
from tripmetrics.operators.messages import (
    decode_raw,
    decode_trusted,
    is_accepted,
    shared_trip_payload,
    with_id_field,
)
from tripmetrics.session import persisted
from tripmetrics.sources import datasets
from tripmetrics.sources.tables import WriteId, save
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    BatchHandler,
    StreamJob,
    StreamSettings,
)


class DriverSnapshot:
    """A snapshot of the driver file's vehicle types, taken so that the file can be replaced while the job runs."""

    def __init__(self, job: StreamJob):
        self.file = datasets.locate(job.spark, job.data_dir, "drivers")
        self.file_state = self.file.state()
        vehicle_types = get_current_vehicle_types(
            datasets.read(job.spark, job.data_dir, "drivers")
        )
        self.types = save(vehicle_types, job.progress.path, "vehicle_types")

    def is_outdated(self) -> bool:
        return self.file.exists() and self.file.state() != self.file_state

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.types)

    @contextmanager
    def joined_to(self, trips: DataFrame) -> Iterator[DataFrame]:
        """Yield a batch of trips left-joined with ``vehicle_type``, which is null for unlisted drivers."""
        if self._is_small:
            yield trips.join(F.broadcast(self.types), "driver_id", "left")
            return
        # A batch references few drivers, so filter the large lookup table first to avoid shuffling it for every batch.
        with persisted(trips):
            batch_drivers = lookup_join(
                self.types, trips.select("driver_id").distinct(), ["driver_id"], "inner"
            )
            with persisted(batch_drivers):
                yield lookup_join(trips, batch_drivers, ["driver_id"])


def decode_for_splitting(messages: DataFrame) -> DataFrame:
    """Decode raw messages, replacing each accepted payload with the part shared by its four output messages."""
    return decode_raw(messages).withColumn(
        "payload",
        F.when(is_accepted(), shared_trip_payload()).otherwise(F.col("payload")),
    )


def split_by_entity(trips: DataFrame) -> DataFrame:
    """Return four ``enriched.*`` messages per accepted trip and one dead letter per rejected message."""
    return trips.select(
        "*", F.inline_outer(F.when(is_accepted(), trip_entities()))
    ).select(
        "message_id",
        F.coalesce(
            F.concat(F.lit("enriched."), "entity_type"), F.lit(f"rejected.{RAW_TOPIC}")
        ).alias("topic"),
        "arrived_at",
        F.coalesce(with_id_field(F.col("payload")), "payload").alias("payload"),
        "reason",
    )


def make_enrichment_handler(
    job: StreamJob, refresh_drivers: bool = False
) -> BatchHandler:
    """Return a batch handler that enriches raw messages and publishes them to the job's enriched log."""
    drivers, enriched_log = DriverSnapshot(job), job.output_log("enriched")

    def enrich_and_publish(batch: DataFrame, write_id: WriteId) -> None:
        nonlocal drivers
        if refresh_drivers and drivers.is_outdated():
            drivers = DriverSnapshot(job)
        with drivers.joined_to(decode_for_splitting(batch)) as trips:
            enriched_log.publish(split_by_entity(trips), write_id)

    return enrich_and_publish


def read_enriched(job: StreamJob) -> DataFrame:
    """Read and decode the enriched messages that a job has published."""
    published = job.output_log("enriched").read(get_topics("enriched"))
    return decode_trusted(
        published,
        "enriched",
        {"start_time": "string"} | dict.fromkeys(MEASURES, "double"),
    )


def enrich_and_split_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Publish every raw trip on the four enriched topics, or with a reason on ``rejected.trips_stream``.

    The driver file is taken once, at the start.
    """
    job = StreamJob(spark, "enrichment", data_dir, output_dir, settings)
    job.run(job.messages("raw"), make_enrichment_handler(job))
    return read_enriched(job)


def stream_driver_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Enrich the raw stream, reloading a changed driver file before the next batch without a restart.

    This job shares its checkpoint with ``enrich_and_split_job``, so either can resume where the other stopped.
    """
    job = StreamJob(spark, "enrichment", data_dir, output_dir, settings)
    job.run(job.messages("raw"), make_enrichment_handler(job, refresh_drivers=True))
    return read_enriched(job)
