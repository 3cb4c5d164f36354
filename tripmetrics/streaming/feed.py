"""Deliver input in time order and in bounded batches, regardless of how it is stored.

Spark reads files in write order, which is unrelated to the timestamps they contain. An order-dependent job therefore
runs two queries. The ingest query reads the input in any order and stages its rows in time partitions (the
``stretch`` column). The reader query, which holds the job's state, streams from a directory into which those
partitions are moved oldest first. Each batch is released with a single rename, so the reader sees all of its files
atomically.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmetrics.functions.times import (
    EPOCH,
    MICROSECOND,
    at,
    epoch_micros,
    interval,
    period_number,
)
from tripmetrics.session import persisted, clone_session
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Draft, Location
from tripmetrics.sources.tables import WriteId, append, empty_dataframe, read_appended
from tripmetrics.streaming.runner import (
    IMMEDIATE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    BatchHandler,
    StreamJob,
    StreamSettings,
    stopping,
)

log = logging.getLogger(__name__)

# Stop adding time partitions to a batch once it has this many rows.
BATCH_ROWS = 50_000_000

_FOOTER_SETTINGS = {
    # Only the DataSource V2 Parquet reader can push count and max aggregates down to the file footers.
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.artifact.isolation.enabled": "false",
}


class Batch(NamedTuple):
    """A released batch, with the latest timestamp delivered before it (if any) and including it, in microseconds."""

    number: int
    fed_before: int | None
    fed_until: int

    @property
    def folder_name(self) -> str:
        return f"batch={self.number:010d}_{self.fed_before}_{self.fed_until}"

    @classmethod
    def named(cls, folder_name: str) -> "Batch":
        return cls(
            *[
                None if part == "None" else int(part)
                for part in folder_name.removeprefix("batch=").split("_")
            ]
        )

    @property
    def latest(self) -> datetime:
        return EPOCH + MICROSECOND * self.fed_until


def _fed_before() -> Column:
    """Parse ``Batch.fed_before`` from the ``batch`` partition column."""
    # ``try_cast`` would raise and catch an exception for every row of the first batch.
    micros = F.substring_index(F.substring_index("batch", "_", 2), "_", -1)
    return F.when(~F.col("batch").contains("None"), micros).cast("bigint")


def _fed_until() -> Column:
    """Parse ``Batch.fed_until`` from the ``batch`` partition column."""
    return F.substring_index("batch", "_", -1).cast("bigint")


class Feed:
    """Delivers a job's ``source`` in batches ordered by the non-null timestamp column named by ``time``.

    ``rows`` is the ordered stream. Its extra column ``fed_before`` holds the latest timestamp of all previous batches;
    only late-arriving rows can precede it. Time partitions are aligned to ``origin``, and ``prepare`` can transform
    each source batch before it is staged.
    """

    def __init__(
        self,
        job: StreamJob,
        source: DataFrame,
        time: str,
        origin: datetime = EPOCH,
        prepare: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
    ):
        self.job = job
        self.source = source
        self.time = time
        self.origin = origin
        self.prepare = prepare
        self._waiting, self._assembly, self._released = (
            job.progress / n for n in ("waiting", "assembly", "feed")
        )
        with prepare(empty_dataframe(job.spark, source.schema)) as prepared:
            self._columns = prepared.columns
            self._schema = prepared.schema.toNullable().toDDL()
            self._types = {f"`{name}`": dtype for name, dtype in prepared.dtypes}
        self._released.make_folder()
        # Processed batches may be deleted while the reader is listing the directory.
        reader = job.spark.readStream.options(
            maxFileAge=datasets.UNLIMITED_FILE_AGE, ignoreMissingFiles=True
        )
        self._stream = self._load(reader)
        self.rows = self._stream.drop("batch")
        self._reader: StreamingQuery | None = None
        self._own_intakes: dict[str, Draft] = {}
        self._own_batches: list[Draft] = []

    @contextmanager
    def read_by(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> Iterator["Feed"]:
        """Run the reader query on a stream derived from ``rows`` for the duration of the ``with`` block."""
        for name in self._assembly.names():
            self._complete(self._assembly / name)
        with stopping(
            self.job.start(stream, handler, mode, IMMEDIATE_TRIGGER)
        ) as self._reader:
            yield self

    def run(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Run a job that only needs its input delivered in order."""
        with self.read_by(stream, handler, mode):
            self.job.repeat(self.advance)

    def advance(self) -> bool:
        """Ingest and deliver all new input. Return whether the reader is still active."""
        self.take_in()
        return self.deliver()

    def take_in(self) -> None:
        """Stage the input that has arrived since the last call, checkpointing after each micro-batch."""

        def stage_batch(batch: DataFrame, write_id: WriteId) -> None:
            with self.prepare(batch) as prepared:
                self._file(prepared, write_id)

        self.job.run(
            self.source,
            stage_batch,
            pace=AVAILABLE_NOW_TRIGGER,
            checkpoint=self.job.progress / "intake",
        )

    def mark(self, timestamp: datetime) -> None:
        """Stage a marker row containing only a timestamp, to advance the reader's watermark."""
        marker = self.job.spark.range(0, 1, 1, 1).select(at(timestamp).alias(self.time))
        marker = empty_dataframe(self.job.spark, self._schema).unionByName(
            marker, allowMissingColumns=True
        )
        self._file(marker, WriteId("marker", (timestamp - datetime.min) // MICROSECOND))

    def waiting(self, to_measure: bool = False) -> DataFrame:
        """Return the staged rows pending delivery, with their partition start (``stretch``) in microseconds.

        With ``to_measure``, the time column is also in microseconds, as stored, and ``batch`` identifies the ingest
        batch. The row count and latest timestamp per ingest batch and partition can then be read from the Parquet
        footers without scanning any rows.
        """
        if not to_measure:
            return read_appended(self._waiting, f"{self._schema}, stretch bigint")
        # Spark looks up column statistics by position, so the schema must list all columns and none may be nested.
        schema = datasets.to_ddl(
            self._types
            | {f"`{self.time}`": "bigint", "batch": "string", "stretch": "bigint"}
        )
        spark = self.job.spark if "<" in schema else self._footer_session
        return read_appended(Location(spark, self._waiting.path), schema)

    def waiting_stretches(self) -> set[int]:
        """Return the start times of the partitions pending delivery, in microseconds."""
        return {partition_start for _, partition_start in self._waiting_parts()}

    def fed_until(self) -> datetime | None:
        """Return the latest timestamp delivered to the reader, including the batch in progress."""
        return (last_batch := self._last_batch()) and last_batch.latest

    def latest(self) -> datetime | None:
        """Return the latest timestamp across delivered and pending rows."""
        timestamps = [self.fed_until()]
        if partition_starts := self.waiting_stretches():
            timestamps += (
                self.waiting()
                .filter(F.col("stretch") == max(partition_starts))
                .agg(F.max(self.time))
                .first()
            )
        return max(filter(None, timestamps), default=None)

    def rows_of(self, batch: Batch) -> DataFrame:
        """Read the rows of the batch that was just delivered."""
        return self._load(
            self.job.spark.read.option("basePath", self._released.path),
            batch.folder_name,
        ).drop("batch")

    def rows_in_windows(self, length: timedelta, disorder: timedelta) -> DataFrame:
        """Return ``rows`` with ``is_whole``, which is true if the row's batch both opens and closes its tumbling window."""
        timestamps = (
            epoch_micros(F.col(self.time)),
            _fed_before(),
            _fed_until() - disorder // MICROSECOND,
        )
        window, last_seen_window, first_open_window = (
            period_number(time, length) for time in timestamps
        )
        is_whole = F.coalesce(window > last_seen_window, F.lit(True)) & (
            window < first_open_window
        )
        return self._stream.withColumn("is_whole", is_whole).drop("batch")

    def deliver(self) -> bool:
        """Deliver all pending partitions. Return whether the reader is still active."""
        for _ in self.batches(self.job.settings.batch_limit):
            continue
        return self._has_read_all()

    def batches(
        self, max_stretches: int | None, before: datetime = datetime.max
    ) -> Iterator[Batch]:
        """Deliver partitions that start earlier than ``before``, yielding each batch once the reader has committed it.

        The last batch of a previous call or run is yielded first, since a crash may have left it unprocessed.
        """
        if (batch := self._last_batch()) and self._has_read_all():
            yield batch
        for last_partition_start, max_time in _iter_batch_boundaries(
            self._measure(before), max_stretches
        ):
            if not self._reader.isActive:
                return
            batch = self._release(batch, last_partition_start, max_time)
            if self._has_read_all():
                yield batch
        self._tidy()

    @cached_property
    def _footer_session(self) -> SparkSession:
        return clone_session(self.job.spark, _FOOTER_SETTINGS)

    def _measure(self, before: datetime) -> list[tuple[int, int, int]]:
        """Return (start, row count, latest timestamp) for each pending partition, sorted by start."""
        if not self.waiting_stretches():
            return []
        rows = self.waiting(to_measure=True).filter(
            F.col("stretch") < epoch_micros(at(before))
        )
        stats = rows.groupBy("batch", "stretch").agg(
            F.count("*").alias("size"), F.max(self.time).alias("latest")
        )
        return sorted(
            stats.groupBy("stretch").agg(F.sum("size"), F.max("latest")).collect()
        )

    def _has_read_all(self) -> bool:
        """Wait for the reader to process all released batches. Return False if it was stopped; raise if it failed."""
        self._reader.processAllAvailable()
        return self._reader.isActive

    def _load(self, reader, folder_name: str = "") -> DataFrame:
        rows = reader.schema(f"{self._schema}, batch string, part string").parquet(
            (self._released / folder_name).path
        )
        fed_before = at(EPOCH) + interval(MICROSECOND) * _fed_before()
        return rows.select(*self._columns, fed_before.alias("fed_before"), "batch")

    def _file(self, rows: DataFrame, write_id: WriteId) -> None:
        time_micros = epoch_micros(F.col(self.time))
        partition_length = self.job.settings.stretch // MICROSECOND
        partition_start = time_micros - F.pmod(
            time_micros - epoch_micros(at(self.origin)), F.lit(partition_length)
        )
        if ingest_dir := append(
            rows.withColumn("stretch", partition_start),
            self._waiting,
            write_id,
            partition_by=("stretch",),
        ):
            self._own_intakes[ingest_dir.name] = ingest_dir

    def _last_batch(self) -> Batch | None:
        return max(map(Batch.named, self._released.names()), default=None)

    def _release(
        self, previous: Batch | None, last_partition_start: int, max_time: int
    ) -> Batch:
        """Release all partitions up to and including ``last_partition_start`` to the reader as one batch.

        The batch plan is persisted first, so that a restarted run can complete it.
        """
        batch = Batch(0, None, max_time)
        if previous:
            batch = Batch(
                previous.number + 1,
                previous.fed_until,
                max(previous.fed_until, max_time),
            )
        batch_dir = Draft(self._assembly, f"{last_partition_start}@{batch.folder_name}")
        batch_dir.make_folder()
        if self._complete(batch_dir) <= self._own_intakes.keys():
            self._own_batches.append(batch_dir)
        while self._own_batches and self._own_batches[0] is not batch_dir:
            self._own_batches.pop(0).discard()
        return batch

    def _complete(self, batch_dir: Location) -> set[str]:
        """Move a planned batch's partitions into ``batch_dir`` and release it. Return their ingest batch names."""
        last_partition_start, _, folder_name = batch_dir.name.partition("@")
        parts = [
            (ingest_name, start)
            for ingest_name, start in self._waiting_parts()
            if start <= int(last_partition_start)
        ]
        for ingest_name, start in parts:
            part_dir = batch_dir / f"part={start}.{ingest_name.removeprefix('batch=')}"
            (self._waiting / ingest_name / f"stretch={start}").rename(part_dir)
        batch_dir.rename(self._released / folder_name)
        return {ingest_name for ingest_name, _ in parts}

    def _waiting_parts(self) -> Iterator[tuple[str, int]]:
        for ingest_name in self._waiting.names():
            for partition_name in (self._waiting / ingest_name).names():
                yield ingest_name, int(partition_name.removeprefix("stretch="))

    def _tidy(self) -> None:
        """Delete this run's empty ingest directories, keeping the last so that a retry of its batch is detected."""
        last = max(
            (name for name in self._own_intakes if not name.startswith("batch=marker")),
            default=None,
        )
        for name in [
            name
            for name, ingest_dir in self._own_intakes.items()
            if name != last and not ingest_dir.names()
        ]:
            self._own_intakes.pop(name).discard()


def _iter_batch_boundaries(
    partitions: list[tuple[int, int, int]], max_stretches: int | None
) -> Iterator[tuple[int, int]]:
    """Group partitions, given as (start, row count, latest timestamp), into batches.

    Yield each batch's last partition start and latest timestamp.
    """
    batch = []
    for partition, next_partition in zip(partitions, [*partitions[1:], None]):
        batch.append(partition)
        max_time = max(time for _, _, time in batch)
        is_full = (
            len(batch) >= (max_stretches or len(partitions))
            or sum(count for _, count, _ in batch) >= BATCH_ROWS
        )
        # Partitions can overlap if the partition length was changed while some were pending.
        if next_partition is None or is_full and next_partition[0] > max_time:
            yield partition[0], max_time
            batch = []


def get_watermark_delay(settings: StreamSettings) -> timedelta:
    """Return the watermark delay for trip-start windows and sessions, which defaults to ten minutes."""
    return (
        timedelta(minutes=10)
        if settings.max_disorder is None
        else settings.max_disorder
    )


def append_closed_windows(
    feed: Feed, is_late: Column, aggregate: Callable[[DataFrame], DataFrame], name: str
) -> DataFrame:
    """Run a watermarked aggregation on a feed, append its results to the output ``name``, and return that output.

    Late rows that Spark would otherwise drop are written to the job's quarantine.
    """
    job = feed.job
    is_late = F.coalesce(is_late, F.lit(False))
    closed_windows = aggregate(feed.rows.filter(~is_late))
    late_stream = (
        feed.rows.filter(is_late).drop("fed_before").select(F.struct("*").alias("late"))
    )

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        with persisted(batch):
            append(
                batch.filter("late IS NULL").drop("late"), job.output / name, write_id
            )
            late_rows = batch.filter("late IS NOT NULL").select(
                "late.*", F.lit("late").alias("reason")
            )
            if late_count := late_rows.count():
                log.warning(
                    "%s quarantined %d rows that came too late; allow for more disorder",
                    job.name,
                    late_count,
                )
                job.quarantine(late_rows, write_id)

    feed.run(
        closed_windows.unionByName(late_stream, allowMissingColumns=True), write_batch
    )
    return read_appended(job.output / name, closed_windows.schema)
