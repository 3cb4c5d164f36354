"""Shared settings, checkpointing and query lifecycle management for streaming jobs."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmetrics.functions.times import DAY
from tripmetrics.session import (
    is_local,
    materialize,
    resolve_output_dir,
    persisted,
    session_defaults,
)
from tripmetrics.sources.files import Location
from tripmetrics.sources.logs import MessageLog, open_log, quarantine
from tripmetrics.sources.tables import WriteId, Table, append
from tripmetrics.stores.catalog import open_table

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Triggers that can override the one derived from the settings.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
IMMEDIATE_TRIGGER = {"processingTime": "0 seconds"}

BatchHandler = Callable[[DataFrame, WriteId], None]
# Processes the input received since the last call, and returns False once the job has been stopped.
AdvanceCallback = Callable[[], bool]


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    follow: keep running instead of stopping at the end of the input.
    save_every: trigger interval in follow mode, i.e. how often the job ingests new input and checkpoints.
    batch_limit: maximum time slices per batch for jobs that need ordered input; otherwise files or Kafka messages.
    stretch: duration of one time slice of ordered input. A slice is never split across batches.
    max_disorder: how long windows stay open for out-of-order input (the watermark delay).
    input_complete: no more input will arrive, so windows still open at the end of the input are also published.
    brokers: Kafka bootstrap servers, if the topics are in Kafka rather than in directories.
    """

    follow: bool = False
    save_every: str = "5 seconds"
    batch_limit: int | None = None
    stretch: timedelta = DAY
    max_disorder: timedelta | None = None
    input_complete: bool = False
    brokers: str | None = None


DEFAULT_STREAM_SETTINGS = StreamSettings()


class StreamJob:
    """A streaming job's input, output and checkpoint. Rerunning with the same output directory resumes the job."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        settings: StreamSettings,
    ):
        self.spark = spark
        self.name = name
        self.data_dir = data_dir
        self.settings = settings
        self.output = Location(spark, resolve_output_dir(spark, output_dir))
        self.progress = self.output / "_progress" / name
        self.checkpoint = self.progress / "checkpoint"
        # Without an output directory the job cannot resume, so its input is treated as complete.
        self.is_last_run = not settings.follow and (
            settings.input_complete or output_dir is None
        )

    def input_log(self, layer: str) -> MessageLog:
        return open_log(self.spark, self.data_dir, layer, self.settings.brokers)

    def output_log(self, layer: str) -> MessageLog:
        log = open_log(self.spark, self.output.path, layer, self.settings.brokers)
        log.create_if_missing()
        return log

    def messages(self, layer: str, topics: list[str] | None = None) -> DataFrame:
        """Read a layer's input log as a stream, starting from the earliest message."""
        log = self.input_log(layer)
        return log.without_resends(log.stream(topics, self.settings.batch_limit))

    def messages_to_order(
        self, layer: str, topics: list[str] | None = None
    ) -> DataFrame:
        """Like ``messages``, but as the source for a ``Feed``, which applies the batch limit after ordering."""
        log = self.input_log(layer)
        return log.without_resends(log.stream(topics))

    def table(self, name: str) -> Table:
        return open_table(self.output, name)

    def quarantine(self, dead_letters_df: DataFrame, write_id: WriteId) -> None:
        append(
            dead_letters_df,
            quarantine(self.spark, self.output.path, self.name),
            write_id,
        )

    def saved_state(self) -> DataFrame | None:
        """Read ``key`` and ``value`` from the job's state store, or return None if no batch has been committed."""
        if not (self.checkpoint / "commits").names():
            return None
        return materialize(
            self.spark.read.format("statestore").load(self.checkpoint.path)
        )

    def launch(
        self,
        writer: DataStreamWriter,
        pace: dict | None = None,
        checkpoint: Location | None = None,
    ) -> StreamingQuery:
        """Start a query, defaulting to this job's checkpoint and trigger (``pace``)."""
        pace = pace or (
            {"processingTime": self.settings.save_every}
            if self.settings.follow
            else AVAILABLE_NOW_TRIGGER
        )
        with session_defaults(self.spark, self._defaults()):
            return (
                writer.option(
                    "checkpointLocation", (checkpoint or self.checkpoint).path
                )
                .trigger(**pace)
                .start()
            )

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
        pace: dict | None = None,
        checkpoint: Location | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ID for idempotent writes."""
        query_id = Future()
        may_be_replay = ((checkpoint or self.checkpoint) / "state").exists()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            write_id = WriteId(query_id.result(), batch_id)
            if not may_be_replay:
                return handler(batch_df, write_id)
            # Sinks skip a replayed batch that they committed just before a crash, but Spark only commits
            # streaming state if the batch is evaluated.
            may_be_replay = False
            with persisted(batch_df):
                handler(batch_df, write_id)

        query = self.launch(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
            pace,
            checkpoint,
        )
        query_id.set_result(query.id)
        return query

    def run(self, stream_df: DataFrame, handler: BatchHandler, **options) -> None:
        """Like ``start``, but block until the query terminates."""
        await_termination(self.start(stream_df, handler, **options))

    def repeat(self, *stages: AdvanceCallback) -> None:
        """Advance the stages in order once or, in follow mode, repeatedly until one of them stops."""
        interval_seconds = pd.Timedelta(self.settings.save_every).total_seconds()
        while True:
            next_run_at = time.monotonic() + interval_seconds
            if not all(advance() for advance in stages) or not self.settings.follow:
                return
            time.sleep(max(0.0, next_run_at - time.monotonic()))

    def _defaults(self) -> dict[str, str]:
        defaults = {
            # State grows with the number of entities, so keep it on disk rather than on the heap.
            "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            # Merge sessions before the shuffle to reduce skew from hot keys.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            "spark.sql.streaming.pollingDelay": "50ms",
            # The jobs load no custom classes, so queries can share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
        }
        if is_local(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        if self.checkpoint.is_mounted():
            # On mounted paths the default manager starts a shell command for every rename.
            manager_class = f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
        return defaults


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the context exits, including on error."""
    try:
        yield query
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise if it failed."""
    with stopping(query):
        query.awaitTermination()
