"""Streaming jobs that window trips by event time (trip start) rather than message arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import fill_missing_id, start_region
from tripmetrics.functions.metrics import (
    sum_finite_revenue,
    metered,
    metric_columns,
    sum_trips,
    trip_count,
)
from tripmetrics.functions.times import (
    WINDOW,
    format_duration,
    event_window,
    floor_time,
    interval,
    period_start,
    window_bound,
    with_watermark,
)
from tripmetrics.operators.messages import select_dead_letters, decode_raw, is_accepted
from tripmetrics.session import run_concurrently, persisted
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import MESSAGE_COLUMNS
from tripmetrics.sources.tables import WriteId, append
from tripmetrics.streaming.enrich import DriverSnapshot
from tripmetrics.streaming.feed import Feed, get_watermark_delay, append_closed_windows
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)

DEMAND_WINDOW = timedelta(minutes=15)


def _stream_trips_with_start_time(
    job: StreamJob, files_per_batch: int | None = None
) -> DataFrame:
    trips_df = datasets.stream(job.spark, job.data_dir, "trips", files_per_batch)
    return trips_df.filter(F.col("start_time").isNotNull())


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Compute five-minute metrics per vehicle type, appending each window once and then evicting it from state.

    Trips are processed in start-time order. A window closes once a trip is seen that starts at least the watermark
    delay (ten minutes, or ``max_disorder``) after its end. Late trips for a closed window are quarantined.
    """
    job = StreamJob(spark, "closed_windows", data_dir, output_dir, settings)
    trips_df = _stream_trips_with_start_time(job)
    trips_df = trips_df.select(
        [name for name in trips_df.columns if name in datasets.SCHEMAS["trips"]]
    )
    feed = Feed(job, trips_df, "start_time", prepare=DriverSnapshot(job).joined_to)
    start_time = F.col("start_time")
    watermark_delay = get_watermark_delay(settings)

    def aggregate_windows(on_time_df: DataFrame) -> DataFrame:
        return (
            with_watermark(on_time_df, start_time, watermark_delay)
            .groupBy(fill_missing_id("vehicle_type"), event_window(WINDOW))
            .agg(*sum_trips())
            .select(
                "vehicle_type",
                window_bound("start"),
                window_bound("end"),
                *metric_columns(),
            )
        )

    is_late = floor_time(start_time, WINDOW) + interval(
        WINDOW + watermark_delay
    ) <= F.col("fed_before")
    return append_closed_windows(feed, is_late, aggregate_windows, "closed_windows")


def stream_sliding_region_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Compute demand per region in 15-minute windows sliding every 5 minutes. Late trips always update them."""
    job = StreamJob(spark, "region_demand", data_dir, output_dir, settings)
    trips_df = _stream_trips_with_start_time(job, settings.batch_limit).select(
        "start_location_id", "start_time", "price"
    )
    table = job.table("region_demand")

    def aggregate_demand(batch_df: DataFrame) -> DataFrame:
        window = F.window(
            "start_time", format_duration(DEMAND_WINDOW), format_duration(WINDOW)
        )
        bounds = [
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        totals_df = batch_df.groupBy(start_region(), window).agg(
            trip_count(), sum_finite_revenue()
        )
        return totals_df.select("h3_region", *bounds, "trip_count", "total_revenue")

    job.run(
        trips_df,
        lambda batch_df, write_id: table.add(aggregate_demand(batch_df), write_id),
    )
    return table.create_if_missing(aggregate_demand(trips_df).schema).read()


def stream_late_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    late_after: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Window raw messages per region by trip start, counting late messages separately and storing them in full.

    Lateness is a message's arrival time minus its trip start time, so it doesn't depend on how the input is batched.
    """
    job = StreamJob(spark, "late_split", data_dir, output_dir, settings)
    is_late = F.col("late")
    messages_df = (
        decode_raw(job.messages("raw"))
        .withColumns(
            {
                "reason": F.coalesce(
                    "reason", F.when(F.col("start_time").isNull(), "bad_start_time")
                ),
                "late": F.col("arrived_at") - F.col("start_time")
                > interval(late_after),
            }
        )
        .withColumn("payload", F.when(is_late | ~is_accepted(), F.col("payload")))
        .select(
            *MESSAGE_COLUMNS, "reason", "late", start_region(), "start_time", "price"
        )
    )
    table = job.table("region_windows")

    def route_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        accepted_df = batch_df.filter(is_accepted())
        increments_df = accepted_df.groupBy(
            "h3_region", period_start("start_time", WINDOW).alias("window_start")
        ).agg(
            F.count_if(~is_late).alias("trip_count"),
            F.sum(F.when(~is_late, metered("price")).otherwise(0.0)).alias(
                "total_revenue"
            ),
            F.count_if(is_late).alias("late_count"),
            F.sum(F.when(is_late, metered("price")).otherwise(0.0)).alias(
                "late_revenue"
            ),
        )
        with persisted(batch_df):
            run_concurrently(
                spark,
                lambda: table.add(increments_df, write_id),
                lambda: append(
                    accepted_df.filter(is_late).select(MESSAGE_COLUMNS),
                    job.output / "late_messages",
                    write_id,
                ),
                lambda: job.quarantine(select_dead_letters(batch_df), write_id),
            )

    job.run(messages_df, route_batch)
    totals_schema = "trip_count bigint, total_revenue double, late_count bigint, late_revenue double"
    return table.create_if_missing(
        f"h3_region string, window_start timestamp_ntz, {totals_schema}"
    ).read()
