"""Lifetime metrics with trip corrections: a resent trip replaces its previous version.

The current version of every trip is kept in streaming state. When a newer version arrives, it is emitted along with
a retraction of the old one (a row with a negative sign), and the difference is applied to the totals.
"""

from collections.abc import Iterator
from contextlib import nullcontext

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripmetrics.functions.metrics import MEASURES
from tripmetrics.functions.times import epoch_micros
from tripmetrics.operators.enrichment import trip_entities
from tripmetrics.operators.messages import (
    select_dead_letters,
    decode_raw,
    is_accepted,
    clear_accepted_payloads,
)
from tripmetrics.session import run_concurrently, persisted
from tripmetrics.sources.datasets import to_ddl
from tripmetrics.sources.logs import MESSAGE_COLUMNS
from tripmetrics.sources.tables import WriteId, empty_dataframe
from tripmetrics.stores.ledger import compute_trip_deltas
from tripmetrics.streaming.enrich import DriverSnapshot
from tripmetrics.streaming.feed import Feed
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
)

_ID_COLUMNS = ("driver_id", "passenger_id", "start_location_id")
# The fields of a trip version that contribute to the totals, stored in state as a JSON string.
_VERSION_FIELDS = dict.fromkeys(_ID_COLUMNS, "string") | dict.fromkeys(
    MEASURES, "double"
)
# Trips whose ids differ only in this many low bits share a state key, which avoids one function call per trip.
_TRIP_BITS = 6


def _keep_latest_versions(messages: DataFrame) -> DataFrame:
    """Deduplicate a batch to the latest row per trip, so that frequently resent trips do not cause skew.

    Messages without a trip id are all kept.
    """
    fallback_key = F.when(F.col("trip_id").isNull(), F.struct("topic", "message_id"))
    latest = F.max_by(
        F.struct(*messages.columns), F.struct("arrived_at", "message_id")
    ).alias("latest")
    return messages.groupBy("trip_id", fallback_key).agg(latest).select("latest.*")


def _to_changelog(trips: DataFrame) -> DataFrame:
    """Return a changelog stream of ``version`` and ``sign``: 1 for a new version, -1 for the version it replaces."""

    def upsert_versions(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_versions = (
            {trip_id: tuple(fields) for trip_id, *fields in zip(*state.get)}
            if state.exists
            else {}
        )
        changes = []
        for batch in batches:
            for trip_id, *fields in zip(
                *[
                    batch[name].tolist()
                    for name in ("trip_id", "time", "message_id", "version")
                ]
            ):
                old = current_versions.get(trip_id)
                new = tuple(fields)
                if old is None or new > old:
                    current_versions[trip_id] = new
                    changes += (
                        [(new[-1], 1)] if old is None else [(new[-1], 1), (old[-1], -1)]
                    )
        state.update(
            (list(current_versions), *map(list, zip(*current_versions.values())))
        )
        yield pd.DataFrame(changes, columns=["version", "sign"])

    state_key = F.shiftright("trip_id", _TRIP_BITS).alias("neighbours")
    arrival_micros = epoch_micros(F.col("arrived_at")).alias("time")
    state_schema = "trip_id array<bigint>, time array<bigint>, message_id array<bigint>, version array<string>"
    return (
        trips.select(state_key, "trip_id", arrival_micros, "message_id", "version")
        .groupBy("neighbours")
        .applyInPandasWithState(
            upsert_versions,
            "version string, sign bigint",
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def stream_trip_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Maintain live lifetime metrics from only the latest message of each trip, however late it arrives.

    Versions are ordered by arrival time, then by ``message_id``. Messages without a trip id are all counted. Rejected
    messages are quarantined and never replace a version. An entity is removed from the table when corrections leave
    it with no trips.
    """
    job = StreamJob(spark, "corrections", data_dir, output_dir, settings)
    messages = clear_accepted_payloads(decode_raw(job.messages_to_order("raw"))).select(
        *MESSAGE_COLUMNS,
        "reason",
        F.when(is_accepted(), F.col("trip_id")).alias("trip_id"),
        F.when(is_accepted(), F.to_json(F.struct(*_VERSION_FIELDS))).alias("version"),
    )
    feed = Feed(
        job,
        messages,
        "arrived_at",
        prepare=lambda batch: nullcontext(_keep_latest_versions(batch)),
    )
    unkeyed_rows = feed.rows.where("trip_id IS NULL").withColumn("sign", F.lit(1))
    changes = _to_changelog(feed.rows.where("trip_id IS NOT NULL")).unionByName(
        unkeyed_rows, allowMissingColumns=True
    )
    drivers = DriverSnapshot(job)
    totals = job.table("corrected_totals")

    def update_totals(batch: DataFrame, write_id: WriteId) -> None:
        versions = batch.where(is_accepted()).select(
            "sign", F.from_json("version", to_ddl(_VERSION_FIELDS)).alias("trip")
        )
        with drivers.joined_to(versions.select("sign", "trip.*")) as trips:
            totals.add(
                compute_trip_deltas(trips.select("*", F.inline(trip_entities()))),
                write_id,
            )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with persisted(batch):
            run_concurrently(
                spark,
                lambda: update_totals(batch, write_id),
                lambda: job.quarantine(select_dead_letters(batch), write_id),
            )

    feed.run(changes, process_batch)
    if not totals.exists():
        update_totals(empty_dataframe(spark, changes.schema), WriteId("no-input"))
    return totals.read().drop("ledger")
