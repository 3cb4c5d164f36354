"""Kafka-backed message log, using Spark's Kafka connector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.times import as_utc
from tripmetrics.sources.tables import WriteId

# Number of low bits of a message id that hold the record's offset. The higher bits hold its partition.
_OFFSET_BITS = 48
# Default maximum number of messages per core in a micro-batch.
_BATCH_MESSAGES_PER_CORE = 1_000_000
# Retention of deduplication state, which bounds how long a producer can be down before it resends a message.
DEDUP_WATERMARK_DELAY = "24 hours"


class KafkaLog:
    """Reads and writes the Kafka topics of one layer.

    Delivery is at-least-once: a batch retried after a crash is sent again. Each record carries a message id that is
    stable across retries, so consumers can deduplicate.
    """

    def __init__(self, spark: SparkSession, brokers: str, topics: list[str]):
        self.spark = spark
        self.brokers = brokers
        self.topics = topics

    def create_if_missing(self) -> None:
        """Do nothing: topics are created by the brokers or their administrator."""

    def read(self, topics: list[str] | None = None) -> DataFrame:
        return from_records(
            self.spark.read.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def stream(
        self, topics: list[str] | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the log from the earliest offset, with at most ``batch_limit`` messages per micro-batch."""
        options = self.source_options(topics, batch_limit)
        return from_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def without_resends(self, stream: DataFrame) -> DataFrame:
        """Deduplicate a stream. The watermark uses processing time, so no message is dropped as late."""
        stamped_df = stream.withColumns(
            {"read_at": F.current_timestamp(), "content": F.xxhash64("payload")}
        )
        watermarked_df = stamped_df.withWatermark("read_at", DEDUP_WATERMARK_DELAY)
        return watermarked_df.dropDuplicatesWithinWatermark(
            ["topic", "message_id", "content"]
        ).select(stream.columns)

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        to_records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        ).save()

    def source_options(
        self, topics: list[str] | None, batch_limit: int | None = None
    ) -> dict[str, str]:
        limit = (
            batch_limit
            or _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(topics or self.topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(limit),
        }


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A missing id is derived from partition and offset, unique within a topic."""
    header_id = F.get(
        F.filter("headers", lambda header: header["key"] == "message_id"), 0
    )["value"]
    fallback_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.coalesce(header_id.cast("string").try_cast("bigint"), fallback_id).alias(
            "message_id"
        ),
        "topic",
        as_utc(F.col("timestamp")).alias("arrived_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def _header(name: str) -> Column:
    return F.struct(
        F.lit(name).alias("key"),
        F.col(name).cast("string").cast("binary").alias("value"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the message id and rejection reason as headers."""
    headers = F.array(
        *[
            _header(name)
            for name in ("message_id", "reason")
            if name in messages.columns
        ]
    )
    headers = F.filter(headers, lambda header: header["value"].isNotNull())
    return messages.select(
        "topic", F.col("payload").alias("value"), headers.alias("headers")
    )
