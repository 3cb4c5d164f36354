"""Batch jobs that backfill or incrementally update the four lifetime tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.entities import ENTITY_KEY
from tripmetrics.functions.metrics import METRICS, metric_columns
from tripmetrics.operators.enrichment import aggregate_entity_totals
from tripmetrics.operators.messages import (
    select_dead_letters,
    decode_aggregated,
    is_accepted,
    clear_accepted_payloads,
)
from tripmetrics.session import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    persisted,
)
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import open_log, quarantine
from tripmetrics.sources.tables import WriteId, append
from tripmetrics.stores.lifetime import LifetimeTables

log = logging.getLogger(__name__)


def _load(tables: LifetimeTables, results: DataFrame, write_id: WriteId) -> None:
    if not tables.add(results, write_id):
        log.warning(
            "added nothing: the tables have the load %s already", write_id.writer
        )
    tables.compact()


def _compute_trip_totals(
    spark: SparkSession, data_dir: str, trips: DataFrame
) -> DataFrame:
    totals = aggregate_entity_totals(trips, datasets.read(spark, data_dir, "drivers"))
    return totals.select(*ENTITY_KEY, *metric_columns(), "total_duration", "start_time")


def backfill_metric_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the lifetime tables from the trip file, and return each entity's metrics and earliest start time."""
    totals = materialize(
        _compute_trip_totals(spark, data_dir, datasets.read(spark, data_dir, "trips"))
    )
    LifetimeTables(spark, resolve_output_dir(spark, output_dir)).replace(totals)
    return totals.select(*ENTITY_KEY, *METRICS, "start_time")


def incremental_trip_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Merge a trip file into the lifetime tables, seeding new tables from ``stored_totals``.

    Loads are idempotent: each table tracks its applied loads, so a repeated or interrupted load is safe to rerun.
    A load is identified by ``load_id`` if given, otherwise by its files and their contents.
    """
    trips = datasets.read(spark, data_dir, "trips")
    initial_totals = datasets.read_if_present(spark, data_dir, "stored_totals")
    tables = LifetimeTables(
        spark, resolve_output_dir(spark, output_dir), initial_totals
    )
    _load(
        tables,
        _compute_trip_totals(spark, data_dir, trips),
        WriteId(f"trips-{datasets.resolve_load_id(trips, load_id)}"),
    )
    return tables.read()


def persistent_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert a batch of window results into the lifetime tables, weighting average durations by trip count.

    Invalid messages are quarantined. Each batch is applied only once, and is identified by ``load_id`` if given,
    otherwise by its files and their contents.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    messages = open_log(spark, data_dir, "aggregated").read()
    write_id = WriteId(f"results-{datasets.resolve_load_id(messages, load_id)}")
    tables = LifetimeTables(
        spark, output_dir, datasets.read_if_present(spark, data_dir, "stored_totals")
    )
    with persisted(clear_accepted_payloads(decode_aggregated(messages))) as results:
        run_concurrently(
            spark,
            lambda: _load(tables, results.filter(is_accepted()), write_id),
            lambda: append(
                select_dead_letters(results),
                quarantine(spark, output_dir, "store_upsert"),
                write_id,
            ),
        )
    return tables.read()
