"""Message logs: the topics of one layer, stored in a Parquet folder or on Kafka.

In both backends, a message has a ``message_id``, a ``topic``, an ``arrived_at`` timestamp and a ``payload``.
Jobs route invalid messages to a ``rejected.*`` dead-letter topic, with the original payload and a ``reason``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import RAW_TOPIC, get_topics
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Location
from tripmetrics.sources.kafka import KafkaLog
from tripmetrics.sources.tables import WriteId, append, read_appended

MESSAGE_COLUMNS = ["message_id", "topic", "arrived_at", "payload"]
MESSAGE_SCHEMA = (
    "message_id bigint, topic string, arrived_at timestamp_ntz, payload string"
)

# Dataset name and topics for each layer.
LOG_NAMES = {
    "raw": "trip_messages",
    "enriched": "enriched_messages",
    "aggregated": "aggregated_messages",
}
TOPICS = {
    "raw": [RAW_TOPIC],
    "enriched": get_topics("enriched"),
    "aggregated": get_topics("aggregated"),
}

# Partition columns come last, matching Spark's column order, so a stream can start on an empty log.
_FILE_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, payload string, reason string, batch string, topic string"
_ROW_GROUP_BYTES = 32 << 20


class FolderLog:
    """Parquet-backed message log. Any number of jobs can publish to it, each exactly once per batch."""

    def __init__(self, folder: Location):
        self.folder = folder

    def create_if_missing(self) -> None:
        if not self.folder.exists():
            self.folder.make_folder()

    def read(self, topics: list[str] | None = None) -> DataFrame:
        return self._messages(self._files(), topics)

    def stream(
        self, topics: list[str] | None = None, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the whole log unordered, at most ``batch_limit`` files per batch. Use a ``Feed`` for time order."""
        return self._messages(
            datasets.stream_files(self.folder, _FILE_SCHEMA, batch_limit), topics
        )

    def without_resends(self, stream: DataFrame) -> DataFrame:
        """Return the stream unchanged: batch writes are idempotent, so retries create no duplicates."""
        return stream

    def rejected(self) -> DataFrame:
        """Return the messages on the ``rejected.*`` topics, each with its ``reason``."""
        return (
            self._files()
            .filter(F.col("topic").startswith("rejected."))
            .select(*MESSAGE_COLUMNS, "reason")
        )

    def publish(self, messages: DataFrame, write_id: WriteId) -> None:
        """Atomically append messages, partitioned by topic. They may include a ``reason`` column."""
        append(messages, self.folder, write_id, partition_by=("topic",))

    def publish_in_order(self, messages: DataFrame, last_write_id: WriteId) -> None:
        """Publish one writer's messages as one batch per ``step`` value, in ascending order.

        Each batch is committed atomically as a numbered folder, so ``has(last_write_id)`` implies all are committed.
        """
        batch = F.concat(
            F.lit(f"{last_write_id.writer}-"),
            F.lpad(F.col("step").cast("string"), 10, "0"),
        )
        with self.folder.scratch() as staging_dir:
            # Rebalance to split a large batch across multiple tasks and files.
            rebalanced_df = messages.hint("rebalance", "step").select(
                *MESSAGE_COLUMNS, batch.alias("batch")
            )
            rebalanced_df.write.parquet(
                staging_dir.path, partitionBy=["batch", "topic"]
            )
            (staging_dir / last_write_id.folder_name).make_folder()
            for name in sorted(set(staging_dir.names()) - set(self.folder.names())):
                (staging_dir / name).rename(self.folder / name)

    def has(self, write_id: WriteId) -> bool:
        """Return whether the write has been committed."""
        return (self.folder / write_id.folder_name).exists()

    def published_by(self, writer: str) -> DataFrame:
        """Return all messages published by ``writer``."""
        return (
            self._files()
            .filter(F.col("batch").startswith(f"{writer}-"))
            .select(MESSAGE_COLUMNS)
        )

    def _files(self) -> DataFrame:
        return self.folder.spark.read.schema(_FILE_SCHEMA).parquet(self.folder.path)

    def _messages(self, df: DataFrame, topics: list[str] | None) -> DataFrame:
        df = df.select(MESSAGE_COLUMNS)
        if topics:
            df = df.filter(F.col("topic").isin(topics))
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        if self.folder.is_file() and self.folder.size() < num_cores * _ROW_GROUP_BYTES:
            # A single small file has too few row groups to parallelize payload parsing across all cores.
            df = df.repartition(num_cores, "message_id")
        return df


MessageLog = FolderLog | KafkaLog


def open_log(
    spark: SparkSession, folder: str, layer: str, brokers: str | None = None
) -> MessageLog:
    """Open the ``raw``, ``enriched`` or ``aggregated`` log in a folder, or on Kafka if brokers are given."""
    if brokers:
        return KafkaLog(spark, brokers, TOPICS[layer])
    return FolderLog(datasets.locate(spark, folder, LOG_NAMES[layer]))


def quarantine(spark: SparkSession, output_dir: str, job_name: str) -> Location:
    """Return the dead-letter folder for a job that has no output topic."""
    return Location(spark, output_dir) / "quarantine" / job_name


def read_dead_letters(spark: SparkSession, output_dir: str, job_name: str) -> DataFrame:
    """Read a job's quarantined messages, each with its ``reason``."""
    return read_appended(
        quarantine(spark, output_dir, job_name), f"{MESSAGE_SCHEMA}, reason string"
    )


def read_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all three logs."""
    return reduce(
        DataFrame.unionByName,
        [open_log(spark, data_dir, layer).read() for layer in LOG_NAMES],
    )
