"""Join the request stream with the metric stream to find lookups whose results became stale within minutes.

A stream-stream join would pair every lookup of a hot key with every update to it. Instead, lookups and updates
are unioned into one timeline per entity, and a lookup's update count is the difference of two running counts.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmetrics.entities import ENTITY_KEY, get_topics
from tripmetrics.functions.times import at, interval
from tripmetrics.operators.messages import decode_entity
from tripmetrics.operators.running import running
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Draft, Location
from tripmetrics.sources.tables import WriteId, append, read_appended
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)

STALENESS_WINDOW = timedelta(minutes=5)


def find_stale_lookups(events_df: DataFrame) -> DataFrame:
    """Return the lookups whose entity was updated within the following five minutes.

    Each row of ``events_df`` has an entity key, a ``time``, and either a ``request_id`` or an ``updates`` count.
    """
    is_lookup = F.col("request_id").isNotNull()
    at_deadline = F.col("at_deadline")
    timeline_df = events_df.withColumn(
        "at_deadline",
        F.explode(F.when(is_lookup, F.lit([False, True])).otherwise(F.lit([False]))),
    ).withColumns(
        {
            "time": F.when(
                at_deadline, F.col("time") + interval(STALENESS_WINDOW)
            ).otherwise(F.col("time")),
            "update": F.when(~is_lookup, F.col("time")),
        }
    )
    later_update_count = F.col("running_updates")
    return (
        running(
            timeline_df,
            ENTITY_KEY,
            [F.desc("time"), ~is_lookup],
            sums=["updates"],
            minima=["update"],
        )
        .filter(is_lookup)
        .groupBy("request_id")
        .agg(
            F.sum(
                F.when(at_deadline, -later_update_count).otherwise(later_update_count)
            ).alias("update_count"),
            F.min("running_update").alias("next_update"),
        )
        .filter("update_count > 0")
    )


class _RecentEventBuffer:
    """Buffer of events that can still match future events, assuming each stream arrives in time order.

    Each batch is appended as one immutable bucket, which is evicted once both streams have advanced past it.
    While one stream is idle the other's buckets are retained, and Parquet statistics allow reads to skip them.
    """

    def __init__(self, folder: Location, schema: StructType):
        self.folder, self.schema = folder, schema
        self._own_buckets: list[tuple[datetime, Draft]] = []
        self.last_lookup = self.last_update = self.horizon = datetime.min
        self._move_horizon(read_appended(folder, schema))

    def around(self, min_time: datetime, max_time: datetime) -> DataFrame:
        """Return the buffered events within five minutes of the given time range."""
        is_in_range = F.col("time").between(
            at(max(min_time - STALENESS_WINDOW, self.horizon)),
            at(max_time + STALENESS_WINDOW),
        )
        return read_appended(self.folder, self.schema).filter(is_in_range)

    def add(self, events_df: DataFrame, max_time: datetime, write_id: WriteId) -> None:
        self._move_horizon(events_df)
        if bucket := append(
            events_df.filter(F.col("time") >= at(self.horizon)), self.folder, write_id
        ):
            self._own_buckets.append((max_time, bucket))
        while self._own_buckets and self._own_buckets[0][0] < self.horizon:
            self._own_buckets.pop(0)[1].discard()

    def _move_horizon(self, events_df: DataFrame) -> None:
        is_lookup = F.col("request_id").isNotNull()
        event_time = F.col("time")
        max_lookup_time, max_update_time = events_df.agg(
            F.max(F.when(is_lookup, event_time)), F.max(F.when(~is_lookup, event_time))
        ).first()
        self.last_lookup = max(self.last_lookup, max_lookup_time or datetime.min)
        self.last_update = max(self.last_update, max_update_time or datetime.min)
        if self.last_update > datetime.min:
            self.horizon = min(self.last_lookup, self.last_update - STALENESS_WINDOW)


def stream_stale_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain a table of lookups that became stale within five minutes, with update count and first update time."""
    job = StreamJob(spark, "stale_lookups", data_dir, output_dir, settings)
    lookups_df = datasets.stream(spark, data_dir, "api_requests").select(
        F.col("entity").alias("entity_type"),
        "entity_id",
        F.col("requested_at").alias("time"),
        "request_id",
    )
    updates_df = decode_entity(
        job.messages_to_order("aggregated", get_topics("aggregated")), "aggregated"
    ).select(*ENTITY_KEY, F.col("arrived_at").alias("time"), F.lit(1).alias("updates"))
    events_df = lookups_df.unionByName(updates_df, allowMissingColumns=True).dropna(
        subset="entity_id"
    )
    table = job.table("stale_lookups")
    event_buffer = _RecentEventBuffer(job.progress / "recent_events", events_df.schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        min_time, max_time = datasets.get_time_bounds(batch_df, "time")
        if not table.has(write_id):
            # Exclude lookups after this batch: it cannot affect them, and their updates may fall outside the range.
            buffered_df = event_buffer.around(min_time, max_time).filter(
                F.col("request_id").isNull() | (F.col("time") <= at(max_time))
            )
            table.add(find_stale_lookups(batch_df.unionByName(buffered_df)), write_id)
        event_buffer.add(batch_df, max_time, write_id)

    feed = Feed(job, events_df, "time")
    feed.run(feed.rows.select(events_df.columns), process_batch)
    return table.create_if_missing(
        "request_id bigint, update_count bigint, next_update timestamp_ntz"
    ).read()
