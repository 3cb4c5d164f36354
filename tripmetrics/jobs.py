"""Registry of the jobs available from the command line.

Each job is a function that takes a Spark session, an input directory and any additional options, and returns
a DataFrame.
"""

from tripmetrics.models import churn, demand, durations, fares, segments
from tripmetrics.plans import (
    estimates,
    fleet,
    lifetime,
    log_health,
    messages,
    metrics,
    networks,
    passengers,
    regions,
    replay,
    serving,
    stores,
    trip_quality,
    vehicles,
)
from tripmetrics.stores import catalog
from tripmetrics.streaming import (
    archive,
    catch_up,
    clock,
    corrections,
    end_to_end,
    enrich,
    forward,
    live_totals,
    redeliveries,
    sessions,
    sink,
    stale_lookups,
    trip_time,
    windows,
)

JOBS_BY_CATEGORY = {
    "From trips to stored metrics": [
        replay.publish_trip_messages,
        forward.time_ordered_log_feed,
        forward.forward_trips_to_kafka,
        enrich.enrich_and_split_job,
        enrich.stream_driver_refresh,
        windows.driver_window_job,
        windows.passenger_window_job,
        windows.vehicle_type_window_job,
        windows.region_window_job,
        clock.clock_fired_windows,
        sink.metrics_sink_job,
        sink.latest_store_merge,
        end_to_end.all_jobs_end_to_end,
    ],
    "Serving": [
        serving.lookup_metric,
        serving.list_keys,
        serving.serve_metric_lookups,
        serving.serve_key_listings,
        serving.list_live_keys,
        serving.lookups_as_of,
        serving.lookup_outcomes,
        stores.store_health,
    ],
    "Backfills and upkeep": [
        lifetime.backfill_metric_tables,
        lifetime.incremental_trip_load,
        lifetime.persistent_store_upsert,
        metrics.event_time_window_metrics,
        metrics.reprocess_time_range,
        metrics.hourly_daily_rollup,
        stores.export_store_snapshots,
        stores.fill_store_copies,
        catalog.compact_tables,
        archive.archive_topics_json_lines,
        catch_up.backlog_catch_up,
        windows.window_jobs_restart,
    ],
    "Preparing input": [
        replay.trips_in_time_order,
        replay.replay_chunk_report,
        trip_quality.dedupe_trip_file,
        vehicles.current_drivers,
        vehicles.trips_with_vehicle_type,
        messages.typed_trip_table,
        messages.rejected_trip_messages,
        messages.replay_repaired_trips,
        messages.lenient_measures,
        messages.route_aggregated_messages,
    ],
    "Checks": [
        trip_quality.trip_file_profile,
        trip_quality.overlapping_driver_trips,
        trip_quality.fare_outliers,
        trip_quality.spoiled_totals,
        vehicles.unmatched_drivers,
        vehicles.vehicle_type_as_of,
        log_health.conservation_check,
        log_health.payload_field_profile,
        log_health.arrival_lag_report,
        log_health.topic_throughput,
        stores.store_reconciliation,
        stores.expiry_generations,
    ],
    "Live views": [
        live_totals.stream_running_totals,
        corrections.stream_trip_corrections,
        live_totals.stream_quality_counters,
        live_totals.stream_approx_active_entities,
        live_totals.stream_region_leaderboard,
        trip_time.stream_closed_windows,
        trip_time.stream_sliding_region_demand,
        trip_time.stream_late_split,
        redeliveries.stream_dedupe_trips,
        redeliveries.sink_without_redeliveries,
        sessions.stream_driver_sessions,
        stale_lookups.stream_stale_lookups,
    ],
    "Reports": [
        metrics.metrics_vehicle_type,
        metrics.running_totals,
        metrics.rider_plan_metrics,
        metrics.region_vehicle_subtotals,
        regions.top_drivers_per_region,
        regions.region_hourly_series,
        regions.region_weekly_profile,
        regions.demand_spikes,
        regions.origin_destination_flows,
        fleet.driver_shifts,
        fleet.concurrent_trips,
        passengers.passenger_retention,
        passengers.passenger_revenue_ranking,
        estimates.approx_active_entities,
        estimates.approx_trip_percentiles,
        estimates.rolling_distinct_passengers,
        estimates.heavy_hitter_entities,
    ],
    "Networks and models": [
        networks.region_flow_rank,
        networks.region_travel_times,
        networks.regular_rider_groups,
        fares.fare_model,
        durations.trip_duration_model,
        durations.score_trip_durations,
        demand.region_demand_forecast,
        segments.driver_segments,
        churn.passenger_churn_model,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
