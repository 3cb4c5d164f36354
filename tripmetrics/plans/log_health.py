"""Health reports for the message logs: lost or duplicate messages, schema drift, lag and arrival gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_TYPES
from tripmetrics.functions.metrics import sum_columns, metered, or_zero
from tripmetrics.functions.payloads import (
    TEXT,
    hash_payload,
    infer_field_types,
    parse_fields,
)
from tripmetrics.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    WINDOW,
    elapsed,
    floor_time,
    parse_iso,
    period_start,
)
from tripmetrics.operators.messages import decode_enriched, is_accepted
from tripmetrics.sources.logs import open_log, read_all_layers

PRICE_TOLERANCE = 0.005
LATE_AFTER_SECONDS = 3600


def conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly trip counts and revenue across the four enriched topics.

    Messages are grouped by trip start time, which all four copies of a trip share, falling back to arrival time
    if the start time is missing or invalid.
    """
    count_columns = [f"{kind}_trips" for kind in ENTITY_TYPES]
    topic_filters = [F.col("entity_type") == kind for kind in ENTITY_TYPES]
    revenues = [
        F.sum(F.when(cond, metered("price", finite_only=True)).otherwise(0.0))
        for cond in topic_filters
    ]
    return (
        decode_enriched(open_log(spark, data_dir, "enriched").read())
        .filter(is_accepted())
        .withColumn("time", F.coalesce("start_time", "arrived_at"))
        .groupBy(period_start("time", HOUR).alias("trip_hour"))
        .agg(
            *[
                F.count_if(cond).alias(name)
                for cond, name in zip(topic_filters, count_columns)
            ],
            (F.greatest(*revenues) - F.least(*revenues)).alias("revenue_gap"),
        )
        .withColumn(
            "balanced",
            (F.least(*count_columns) == F.greatest(*count_columns))
            & (F.col("revenue_gap") < PRICE_TOLERANCE),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields by topic and JSON type, with message counts and first and last seen times."""
    return (
        infer_field_types(read_all_layers(spark, data_dir))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly raw message lag in seconds since trip start, and count arrivals in a different window."""
    start = F.col("start_time")
    arrival = F.col("arrived_at")
    lag = F.col("lag")
    return (
        parse_fields(open_log(spark, data_dir, "raw").read(), {"start_time": TEXT})
        .withColumn("start_time", parse_iso(F.col("fields.start_time")))
        .withColumn("lag", elapsed(start, arrival, SECOND))
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count(lag).alias("message_count"),
            F.count_if(lag < 0).alias("early_count"),
            F.count_if(lag > LATE_AFTER_SECONDS).alias("late_count"),
            F.count_if(floor_time(start, WINDOW) != floor_time(arrival, WINDOW)).alias(
                "moved_count"
            ),
            F.avg(lag).alias("mean_lag"),
            F.max(lag).alias("max_lag"),
        )
        .filter("message_count > 0")
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, bytes, redeliveries and the longest arrival gap in seconds, per topic and hour.

    Gaps are computed within each minute and then between minutes, so no task sorts a whole topic.
    """
    messages = read_all_layers(spark, data_dir)
    arrival = F.col("arrived_at")
    minute_window = Window.partitionBy("topic", "minute").orderBy(arrival)
    per_minute = (
        messages.groupBy("topic", "arrived_at")
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.count("payload").alias("payloads"),
        )
        .withColumn("minute", floor_time(arrival, MINUTE))
        .withColumn(
            "silence", elapsed(F.lag(arrival).over(minute_window), arrival, SECOND)
        )
        .groupBy("topic", "minute")
        .agg(
            *sum_columns("message_count", "payload_bytes", "payloads"),
            F.max("silence").alias("silence"),
            F.min(arrival).alias("arrived_at"),
            F.max(arrival).alias("last_arrival"),
        )
    )
    previous_arrival = F.lag("last_arrival").over(
        Window.partitionBy("topic").orderBy("minute")
    )
    per_minute = per_minute.withColumn(
        "silence", F.greatest("silence", elapsed(previous_arrival, arrival, SECOND))
    )

    first_deliveries = (
        messages.filter(F.col("payload").isNotNull())
        .groupBy("topic", hash_payload())
        .agg(F.min(arrival).alias("arrived_at"))
        .select("topic", "arrived_at", F.lit(1).alias("first_deliveries"))
    )
    return (
        per_minute.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy("topic", period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            *sum_columns(
                "message_count", "payload_bytes", "payloads", "first_deliveries"
            ),
            F.max("silence").alias("longest_silence"),
        )
        .select(
            "topic",
            "arrival_hour",
            "message_count",
            or_zero("payload_bytes"),
            (F.col("payloads") - or_zero("first_deliveries")).alias("redelivered"),
            or_zero("longest_silence"),
        )
    )
