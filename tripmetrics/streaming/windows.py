"""Streaming jobs that aggregate enriched topics into five-minute metrics per entity and publish them.

Windows use message arrival time, not trip start time. Messages are processed in arrival order, so a window is
published once and evicted from state as soon as a later message is seen. The last window stays open across
restarts. It is published when the input is declared complete or, in follow mode, based on wall-clock time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import (
    ENTITY_KEY,
    ENTITY_TYPES,
    ID_FIELDS,
    fill_missing_id,
    get_topics,
)
from tripmetrics.functions.metrics import (
    FLOAT_METRICS,
    MEASURES,
    METRICS,
    ADDITIVE_METRICS,
    derive_total_duration,
    merge_metrics,
    sum_trips,
)
from tripmetrics.functions.times import (
    EPOCH,
    MICROSECOND,
    WINDOW,
    at,
    event_window,
    floor_time,
    interval,
    period_end,
    to_event_time,
    utc_now,
    with_watermark,
)
from tripmetrics.operators.messages import (
    aggregated_payload,
    select_dead_letters,
    decode_enriched,
    decode_trusted,
    is_accepted,
    clear_accepted_payloads,
)
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import MESSAGE_COLUMNS, MessageLog
from tripmetrics.sources.tables import WriteId
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    BatchHandler,
    StreamJob,
    StreamSettings,
)

log = logging.getLogger(__name__)

# How long a job in follow mode waits for in-flight messages before closing their window.
GRACE = timedelta(seconds=20)

_WINDOW_KEY = [*ENTITY_KEY, "window_start", "window_end"]
_RESULT_COLUMNS = [*_WINDOW_KEY, *METRICS, "start_time"]


def _finalize_windows(sums: DataFrame, length: timedelta) -> DataFrame:
    window_end = F.col("window_start") + interval(length)
    return sums.withColumns(
        {
            "window_end": window_end,
            "avg_duration": F.try_divide("total_duration", "trip_count"),
        }
    )


def _trip_window_key(length: timedelta) -> list[Column]:
    entity_type = F.when(is_accepted(), F.col("entity_type")).alias("entity_type")
    entity_id = F.when(is_accepted(), fill_missing_id("entity_id")).alias("entity_id")
    return [
        floor_time(F.col("arrived_at"), length).alias("window_start"),
        entity_type,
        entity_id,
    ]


def _window_aggregates() -> list[Column]:
    return [*sum_trips(), F.min("start_time").alias("start_time")]


def _result_message_columns() -> dict[str, Column]:
    return {
        "message_id": F.xxhash64("window", "window_start", *ENTITY_KEY),
        "topic": F.concat(F.lit("aggregated."), "entity_type"),
        "arrived_at": F.col("window_end"),
        "payload": aggregated_payload(),
    }


def aggregate_to_messages(
    trips: DataFrame, event_time: Column, length: timedelta, disorder: timedelta
) -> DataFrame:
    """Aggregate a stream of decoded enriched messages into ``aggregated.*`` messages and dead letters.

    Trips are grouped by arrival window, and each aggregate is emitted once the watermark passes the window containing
    ``event_time``. Rejected messages are forwarded immediately. Like rows without an entity, they advance the
    watermark but do not contribute to any entity's metrics.
    """
    grouped = with_watermark(trips, event_time, disorder).groupBy(
        event_window(length), *_trip_window_key(length)
    )
    results_df = (
        _finalize_windows(grouped.agg(*_window_aggregates()), length)
        .withColumns(_result_message_columns())
        .select(MESSAGE_COLUMNS)
    )
    rejected_df = select_dead_letters(trips).withColumn(
        "topic", F.concat(F.lit("rejected."), "topic")
    )
    return results_df.unionByName(rejected_df, allowMissingColumns=True)


def make_publisher(job: StreamJob) -> BatchHandler:
    """Return a batch handler that publishes ``aggregate_to_messages`` output to the job's aggregated log."""
    output_log = job.output_log("aggregated")

    def publish(batch_df: DataFrame, write_id: WriteId) -> None:
        # Filter per batch: on the stream, predicate pushdown would drop these rows before they advance the watermark.
        output_log.publish(batch_df.filter(F.col("topic").isNotNull()), write_id)

    return publish


def _make_aggregating_publisher(job: StreamJob, length: timedelta) -> BatchHandler:
    """Like ``make_publisher``, for batches that mix finalized ``message`` rows with trips from complete windows.

    Evaluating a batch twice would update the state twice, so finalized messages pass through the aggregation as
    separate groups.
    """
    publish = make_publisher(job)
    is_aggregate = F.isnull("message")
    agg_exprs = _window_aggregates()
    window = F.struct(
        *[to_event_time(F.col(bound)) for bound in ("window_start", "window_end")]
    ).alias("window")
    copy_index = F.explode(
        F.sequence(F.lit(1), F.when(is_aggregate, 1).otherwise(F.col("trip_count")))
    )
    message_cols = {
        name: F.when(is_aggregate, expr).otherwise(F.col("message")[name])
        for name, expr in _result_message_columns().items()
    }

    def aggregate_and_publish(batch_df: DataFrame, write_id: WriteId) -> None:
        aggregated_df = _finalize_windows(
            batch_df.groupBy("window_start", *ENTITY_KEY, "message").agg(*agg_exprs),
            length,
        )
        publish(
            aggregated_df.select("*", window, copy_index)
            .withColumns(message_cols)
            .select(*MESSAGE_COLUMNS, "message.reason"),
            write_id,
        )

    return aggregate_and_publish


def _read_published_results(
    message_log: MessageLog, entity_types: tuple[str, ...]
) -> DataFrame:
    field_types = {
        **dict.fromkeys(["window_start", "window_end"], "timestamp_ntz"),
        "trip_count": "bigint",
        **dict.fromkeys(FLOAT_METRICS, "double"),
        "start_time": "timestamp_ntz",
    }
    return decode_trusted(
        message_log.read(get_topics("aggregated", entity_types)),
        "aggregated",
        field_types,
    ).drop("message_id")


def _merge_window_results(results_df: DataFrame) -> DataFrame:
    grouped = results_df.select("*", derive_total_duration()).groupBy(_WINDOW_KEY)
    return grouped.agg(
        *merge_metrics(), F.min("start_time").alias("start_time")
    ).select(_RESULT_COLUMNS)


def read_windows(
    message_log: MessageLog, entity_types: tuple[str, ...] = ENTITY_TYPES
) -> DataFrame:
    """Read published results from a log, merging late results into one row per entity and window."""
    return _merge_window_results(_read_published_results(message_log, entity_types))


class WindowStage:
    """Aggregates a job's enriched log into its aggregated log.

    A late message for an already published window produces an additional result for that window, emitted when the
    next window closes. The stores merge it like any other result.
    """

    def __init__(
        self,
        job: StreamJob,
        entity_types: tuple[str, ...] = ENTITY_TYPES,
        length: timedelta = WINDOW,
        origin: datetime = EPOCH,
    ):
        self.job = job
        self.entity_types = entity_types
        self.length = length
        self.disorder = job.settings.max_disorder or timedelta()
        trips_df = decode_enriched(
            job.messages_to_order("enriched", get_topics("enriched", entity_types))
        )
        # Only dead letters need their message ID and topic downstream.
        trips_df = trips_df.withColumns(
            {
                name: F.when(~is_accepted(), F.col(name))
                for name in ("message_id", "topic")
            }
        )
        self.feed = Feed(
            job,
            clear_accepted_payloads(trips_df).drop("start_text"),
            "arrived_at",
            origin,
        )

    @contextmanager
    def started(self, for_backlog: bool = False) -> Iterator["WindowStage"]:
        """Run the stage's query for the duration of the context.

        When processing a backlog, nearly all windows open and close within one batch. With ``for_backlog`` these are
        aggregated and published directly from the batch, avoiding a round trip through the state store.
        """
        event_time = F.greatest(
            "arrived_at", F.col("fed_before") - interval(self.disorder)
        )
        if for_backlog:
            trips_df = self.feed.rows_in_windows(self.length, self.disorder)
            in_complete_window = is_accepted() & F.col("is_whole")
            messages_df = aggregate_to_messages(
                trips_df.filter(~in_complete_window),
                event_time,
                self.length,
                self.disorder,
            )
            complete_window_trips_df = trips_df.filter(in_complete_window).select(
                *_trip_window_key(self.length), *MEASURES, "start_time"
            )
            stream_df = messages_df.select(F.struct("*").alias("message")).unionByName(
                complete_window_trips_df, allowMissingColumns=True
            )
            publish = _make_aggregating_publisher(self.job, self.length)
        else:
            stream_df = aggregate_to_messages(
                self.feed.rows, event_time, self.length, self.disorder
            )
            publish = make_publisher(self.job)
        with self.feed.read_by(stream_df, publish):
            yield self

    def take_in(self) -> None:
        """Ingest new input, then append a marker if end of input or wall-clock time closes more windows."""
        complete_until = utc_now() - GRACE
        self.feed.take_in()
        if (
            not (self.job.is_last_run or self.job.settings.follow)
            or (latest_time := self.feed.latest()) is None
        ):
            return
        if self.job.is_last_run:
            self.feed.mark(period_end(latest_time, self.length) + self.disorder)
        elif complete_until - self.disorder >= period_end(
            latest_time - self.disorder, self.length
        ):
            self.feed.mark(complete_until)

    def advance(self) -> bool:
        """Process new input and return whether the stage is still running."""
        self.take_in()
        return self.feed.deliver()

    def windows(self) -> DataFrame:
        """Return all published windows, plus those still open in the state store."""
        results_df = _read_published_results(
            self.job.output_log("aggregated"), self.entity_types
        )
        if (state_df := self.job.saved_state()) is not None:
            totals_df = state_df.select("key.*", "value.*").toDF(
                "window", "window_start", *ENTITY_KEY, *ADDITIVE_METRICS, "start_time"
            )
            open_windows_df = _finalize_windows(
                totals_df.filter("entity_type IS NOT NULL"), self.length
            ).select(_RESULT_COLUMNS)
            results_df = results_df.unionByName(open_windows_df)
        return _merge_window_results(results_df)


def _window_job(
    entity_type: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: StreamSettings,
) -> DataFrame:
    job = StreamJob(spark, f"{entity_type}_windows", data_dir, output_dir, settings)
    with WindowStage(job, (entity_type,)).started() as stage:
        job.repeat(stage.advance)
    results_df = (
        read_windows(job.output_log("aggregated"), (entity_type,))
        if job.is_last_run
        else stage.windows()
    )
    return results_df.drop("entity_type").withColumnRenamed(
        "entity_id", ID_FIELDS[entity_type]
    )


def driver_window_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Publish five-minute metrics per driver on ``aggregated.driver``."""
    return _window_job("driver", spark, data_dir, output_dir, settings)


def passenger_window_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Publish five-minute metrics per passenger on ``aggregated.passenger``."""
    return _window_job("passenger", spark, data_dir, output_dir, settings)


def vehicle_type_window_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Publish five-minute metrics per vehicle type on ``aggregated.vehicle_type``."""
    return _window_job("vehicle_type", spark, data_dir, output_dir, settings)


def region_window_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Publish five-minute metrics per start region on ``aggregated.h3``."""
    return _window_job("h3", spark, data_dir, output_dir, settings)


def window_jobs_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime | None = None,
) -> DataFrame:
    """Exercise checkpoint recovery by aggregating all four topics in one stream that is restarted mid-window.

    The full log is available from the start. The first run stops after reading up to ``stop_at`` (by default the
    last arrival in the first half of the time range), leaving that window open and all later files unread. The second
    run resumes from the checkpoint. Their combined output matches that of an uninterrupted run.
    """
    job = StreamJob(
        spark, "windows", data_dir, output_dir, StreamSettings(input_complete=True)
    )
    if stop_at is None:
        messages_df = job.input_log("enriched").read(get_topics("enriched"))
        arrived_at = F.col("arrived_at")
        min_time, max_time = datasets.get_time_bounds(messages_df, "arrived_at") or (
            EPOCH,
            EPOCH,
        )
        stop_at = (
            messages_df.filter(arrived_at <= at(min_time + (max_time - min_time) / 2))
            .agg(F.max(arrived_at))
            .first()[0]
            or EPOCH
        )

    resume_at = stop_at + MICROSECOND
    with WindowStage(job, origin=resume_at).started() as first_run:
        first_run.feed.take_in()
        for batch in first_run.feed.batches(None, before=resume_at):
            log.info("read up to %s", batch.latest)
    log.info("stopped with %d messages unread", first_run.feed.waiting().count())
    with WindowStage(job, origin=resume_at).started() as second_run:
        second_run.advance()
    return read_windows(job.output_log("aggregated")).select(
        *ENTITY_KEY, "window_start", *METRICS
    )
