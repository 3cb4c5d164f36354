"""Process a backlog through the window jobs and record progress after each time partition."""

import logging
from collections import Counter
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, ENTITY_TYPES, fill_missing_id
from tripmetrics.functions.times import HOUR, epoch_micros, floor_time, period_end
from tripmetrics.operators.messages import is_accepted
from tripmetrics.sources.tables import WriteId
from tripmetrics.streaming.feed import Batch
from tripmetrics.streaming.runner import StreamJob, StreamSettings
from tripmetrics.streaming.windows import WindowStage

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "messages_read",
    "messages_waiting",
    "trip_count",
    "rejected_count",
    "window_count",
)
_SCHEMA = "stretch_end timestamp_ntz, entity_type string, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


def _count_by_entity_type(window_counts: DataFrame, is_new: Column) -> list[Row]:
    counts = window_counts.groupBy("entity_type").agg(
        F.sum("count").alias("messages_read"),
        F.expr("sum(if(entity_id IS NULL, 0, count)) AS trip_count"),
        F.expr("sum(if(entity_id IS NULL, count, 0)) AS rejected_count"),
        F.count_if(F.isnotnull("entity_id") & is_new).alias("window_count"),
        epoch_micros(F.min("window_start")).alias("first_window"),
    )
    return counts.collect()


def _compute_batch_counts(batch: Batch, stage: WindowStage) -> dict[str, Counter]:
    """Return the count increments per entity type for the batch that was just processed."""
    group_keys = [
        "entity_type",
        F.when(is_accepted(), fill_missing_id("entity_id")).alias("entity_id"),
        floor_time(F.col("arrived_at"), stage.length).alias("window_start"),
    ]
    window_counts = (
        stage.feed.rows_of(batch)
        .filter("entity_type IS NOT NULL")
        .groupBy(group_keys)
        .count()
    )
    counts = _count_by_entity_type(window_counts, is_new=F.lit(True))
    if batch.fed_before is not None and any(
        row.first_window <= batch.fed_before for row in counts
    ):
        # Input that arrived after a previous run may fall into windows that run already counted.
        window_counts = window_counts.join(
            stage.windows(), [*ENTITY_KEY, "window_start"], "left"
        )
        counts = _count_by_entity_type(
            window_counts, is_new=F.expr("trip_count = count")
        )
    return {
        row.entity_type: Counter(
            {name: row[name] for name in _COUNT_COLUMNS if name in row}
        )
        for row in counts
    }


def backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stretch: timedelta = 6 * HOUR,
    input_complete: bool = False,
) -> DataFrame:
    """Aggregate a backlog of all four enriched topics into windows and return the progress table.

    The backlog is processed one time partition of length ``stretch`` at a time. After each partition, closed windows
    are published and open ones are checkpointed, so a crash loses at most one partition of work. The counts are
    running totals per entity type, and ``window_count`` includes windows that are still open.
    """
    settings = StreamSettings(stretch=stretch, input_complete=input_complete)
    job = StreamJob(spark, "windows", data_dir, output_dir, settings)
    progress_table = job.table("catch_up_progress").create_if_missing(_SCHEMA)
    totals = {entity_type: Counter() for entity_type in ENTITY_TYPES}
    for row in progress_table.read().orderBy(F.desc("stretch_end")).take(len(totals)):
        totals[row.entity_type].update({name: row[name] for name in _COUNT_COLUMNS})

    with WindowStage(job).started(for_backlog=True) as stage:
        stage.feed.take_in()
        backlog = (
            stage.feed.waiting().groupBy("stretch", "entity_type").count().collect()
        )
        for batch in stage.feed.batches(max_stretches=1):
            write_id = WriteId("catch-up", batch.number)
            if progress_table.has(write_id) or not (
                increments := _compute_batch_counts(batch, stage)
            ):
                continue
            pending, partition_end, rows = (
                stage.feed.waiting_stretches(),
                period_end(batch.latest, stretch),
                [],
            )
            for entity_type, counts in totals.items():
                counts.update(increments.get(entity_type))
                counts["messages_waiting"] = sum(
                    n
                    for start, kind, n in backlog
                    if kind == entity_type and start in pending
                )
                rows.append(
                    {"stretch_end": partition_end, "entity_type": entity_type}
                    | {c: counts[c] for c in _COUNT_COLUMNS}
                )
            progress_table.add(
                spark.createDataFrame(pa.Table.from_pylist(rows), _SCHEMA).coalesce(1),
                write_id,
            )
            log.info(
                "caught up to %s; %d messages wait",
                partition_end,
                sum(row["messages_waiting"] for row in rows),
            )
        if job.is_last_run:
            stage.advance()
    progress_table.compact()
    return progress_table.read()
