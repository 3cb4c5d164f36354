"""Check physical plans for column pruning, predicate pushdown and partial aggregation before shuffles."""

import re

import pytest

from tests.helpers import (
    T0,
    minutes,
    get_physical_plan,
    get_shared_data_dir,
    write_datasets,
)
from tripmetrics.jobs import JOBS
from tripmetrics.operators.enrichment import aggregate_entity_totals
from tripmetrics.operators.messages import decode_aggregated
from tripmetrics.plans import serving
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import open_log
from tripmetrics.stores.cache import aggregate_daily_writes

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize(
    "name, columns",
    [
        ("metrics_vehicle_type", "driver_id start_time duration_min distance_km price"),
        # These two reports join individual trips and need trip_id to salt skewed driver keys.
        (
            "region_vehicle_subtotals",
            "trip_id driver_id start_location_id duration_min distance_km price",
        ),
        ("concurrent_trips", "trip_id driver_id start_time end_time"),
        ("region_hourly_series", "start_location_id start_time price"),
        ("passenger_retention", "passenger_id start_time"),
    ],
)
def test_reports_scan_trips_once_and_prune_columns(spark, name, columns, no_broadcasts):
    plan = get_physical_plan(JOBS[name](spark, get_shared_data_dir("sf0.001")))
    [schema] = re.findall(
        r"trips\.parquet\].*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "partial_" in plan and not any(
        operator in plan for operator in SLOW_OPERATORS
    )


def test_all_entity_types_share_one_scan(spark):
    trips_df, drivers_df = (
        datasets.read(spark, get_shared_data_dir("sf0.001"), name)
        for name in ("trips", "drivers")
    )
    assert (
        get_physical_plan(aggregate_entity_totals(trips_df, drivers_df)).count(
            "trips.parquet]"
        )
        == 1
    )


def test_point_lookup_pushes_down_filter(spark):
    plan = get_physical_plan(
        JOBS["lookup_metric"](spark, get_shared_data_dir("sf0.001"), "h3", "6", T0)
    )
    assert "EqualTo(cache_key,h3:6)" in plan


def test_trip_and_message_aggregations_avoid_sort_aggregate(spark):
    data_dir = get_shared_data_dir("sf0.001")
    daily_writes_df = aggregate_daily_writes(
        decode_aggregated(open_log(spark, data_dir, "aggregated").read())
    )
    assert "SortAggregate" not in get_physical_plan(
        daily_writes_df
    ) + get_physical_plan(JOBS["replay_chunk_report"](spark, data_dir))


def test_key_listings_avoid_fan_out_per_pattern(spark, inbox, monkeypatch):
    input_row_counts = []
    original_running = serving.running

    def spy_on_running(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(serving, "running", spy_on_running)
    entries = [
        {"cache_key": f"h3:{n}", "payload": "{}", "expires_at": minutes(n)}
        for n in range(1000)
    ]
    requests = [
        {"request_id": n, "requested_at": minutes(n), "entity": "*" * n + "3"}
        for n in range(1, 31)
    ]
    listings_df = serving.serve_key_listings(
        spark, write_datasets(inbox, cache_entries=entries, api_requests=requests)
    )
    assert dict(listings_df.select("request_id", "key_count").collect()) == {
        n: 999 - n for n in range(1, 31)
    }
    assert input_row_counts == [1000 + 2 * 30]


def test_rankings_apply_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        JOBS["top_drivers_per_region"](spark, get_shared_data_dir("sf0.001"))
    )
    assert "row_number(), 10, Partial" in plan
