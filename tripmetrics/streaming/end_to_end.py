"""Single entry point for the full pipeline: raw messages, enrichment, five-minute windows and both stores."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.functions.times import WINDOW
from tripmetrics.session import resolve_output_dir
from tripmetrics.stores.cache import MetricCache
from tripmetrics.stores.lifetime import LifetimeTables
from tripmetrics.stores.mirrors import NO_MIRRORS, MirrorTargets
from tripmetrics.streaming.enrich import make_enrichment_handler
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    StreamSettings,
)
from tripmetrics.streaming.sink import start_sink
from tripmetrics.streaming.windows import WindowStage


def all_jobs_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
    mirrors: MirrorTargets = NO_MIRRORS,
    window_length: timedelta = WINDOW,
) -> DataFrame:
    """Run the enrichment, window and sink stages, and return the lifetime tables.

    The stages run sequentially, each processing the previous stage's new output in bounded batches. A run that stops
    at the end of the input also publishes the last window, so that the stores include every trip. Anything a later
    run adds to that window reaches the stores as an additional result.
    """
    output_dir, settings = resolve_output_dir(spark, output_dir), replace(
        settings, input_complete=True
    )
    cache = MetricCache(spark, output_dir)
    tables = LifetimeTables(spark, output_dir)
    enrichment_job = StreamJob(spark, "enrichment", data_dir, output_dir, settings)
    raw_messages = enrichment_job.messages("raw")
    enrichment_handler = make_enrichment_handler(enrichment_job)

    def run_enrichment() -> bool:
        enrichment_job.run(raw_messages, enrichment_handler, pace=AVAILABLE_NOW_TRIGGER)
        return True

    window_job, sink_job = (
        StreamJob(spark, name, output_dir, output_dir, settings)
        for name in ("windows", "sink")
    )
    with (
        WindowStage(window_job, length=window_length).started() as window_stage,
        start_sink(sink_job, cache, tables, mirrors) as sink,
    ):
        enrichment_job.repeat(run_enrichment, window_stage.advance, sink.advance)
    cache.create_if_missing()
    return tables.create_if_missing().read()
