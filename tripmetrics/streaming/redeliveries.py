"""Streaming deduplication jobs whose state never expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY
from tripmetrics.functions.payloads import (
    INTEGER,
    hash_payload,
    is_object,
    parse_fields,
)
from tripmetrics.operators.messages import (
    select_dead_letters,
    decode_aggregated,
    first_rejection_reason,
    is_accepted,
)
from tripmetrics.session import run_concurrently, persisted
from tripmetrics.sources.logs import MESSAGE_COLUMNS
from tripmetrics.sources.tables import WriteId, append, read_appended
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)


def with_new_key_markers(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a marker row, holding only the key and ``is_new``, to the micro-batch where each key first appears.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an arbitrary one. This
    aggregates before the shuffle, stores two batch timestamps per key as state, and lets the caller choose
    which duplicate in a batch to keep. Requires update output mode.
    """
    markers_df = (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    return df.unionByName(markers_df, allowMissingColumns=True)


def stream_dedupe_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Deduplicate messages by trip, keeping the earliest arrival and breaking ties by lowest ``message_id``.

    An emitted message is never replaced, even if one with an earlier arrival time is added to the log later.
    """
    job = StreamJob(spark, "trip_dedupe", data_dir, output_dir, settings)
    reason = first_rejection_reason(
        {"not_object": ~is_object(), "no_trip_id": F.isnull("fields.trip_id")}
    )
    parsed_df = parse_fields(job.messages_to_order("raw"), {"trip_id": INTEGER})
    feed = Feed(
        job, parsed_df.select(*MESSAGE_COLUMNS, "fields.trip_id", reason), "arrived_at"
    )
    target = job.output / "unique_trip_messages"

    def deduplicate_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        message = F.when(
            F.col("is_new").isNull(), F.struct("arrived_at", "message_id", "payload")
        )
        deduped_df = (
            batch_df.filter(is_accepted())
            .groupBy("trip_id")
            .agg(F.min(message).alias("first"), F.max("is_new").alias("is_new"))
            .filter("is_new")
            .select("trip_id", "first.message_id", "first.arrived_at", "first.payload")
        )
        with persisted(batch_df):
            run_concurrently(
                spark,
                lambda: append(deduped_df, target, write_id),
                lambda: job.quarantine(select_dead_letters(batch_df), write_id),
            )

    feed.run(
        with_new_key_markers(feed.rows, ["trip_id"]), deduplicate_batch, mode="update"
    )
    return read_appended(
        target,
        "trip_id bigint, message_id bigint, arrived_at timestamp_ntz, payload string",
    )


def sink_without_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Sum window results deduplicated by exact payload, and count the messages and trips dropped as duplicates."""
    job = StreamJob(spark, "distinct_sink", data_dir, output_dir, settings)
    results_df = (
        decode_aggregated(job.messages("aggregated"))
        .filter(is_accepted())
        .select(*ENTITY_KEY, hash_payload(), "trip_count", "total_revenue")
    )
    table = job.table("distinct_totals")

    def update_totals(batch_df: DataFrame, write_id: WriteId) -> None:
        # Count every delivery as dropped (+1); the new-key marker (-1) cancels out the first one.
        is_new = F.col("is_new")
        dropped_delta = F.when(is_new, -1).otherwise(1)
        increments_df = batch_df.groupBy(ENTITY_KEY).agg(
            *[
                F.sum(F.when(is_new, F.col(name)).otherwise(0)).alias(name)
                for name in ("trip_count", "total_revenue")
            ],
            F.sum(dropped_delta).alias("dropped_messages"),
            F.sum(dropped_delta * F.col("trip_count")).alias("dropped_trips"),
        )
        table.add(increments_df, write_id)

    job.run(
        with_new_key_markers(results_df, results_df.columns),
        update_totals,
        mode="update",
    )
    totals_schema = "trip_count bigint, total_revenue double, dropped_messages bigint, dropped_trips bigint"
    return table.create_if_missing(
        f"entity_type string, entity_id string, {totals_schema}"
    ).read()
