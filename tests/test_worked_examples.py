"""Check reports against hand-calculated results on small, synthetic edge-case datasets."""

import json
from datetime import date
from math import inf, nan

import pytest

from tests.helpers import T0, assert_same_rows, make_message, minutes, write_datasets
from tripmetrics.entities import ID_FIELDS
from tripmetrics.jobs import JOBS

HOUR, DAY = 60, 24 * 60
TRIP_COLUMNS = {
    "driver": "driver_id",
    "rider": "passenger_id",
    "origin": "start_location_id",
    "to": "end_location_id",
    "took": "duration_min",
    "km": "distance_km",
}


def trip(start: float | None = None, end: float | None = None, **fields) -> dict:
    """Build a trip row, with start and end times given as minute offsets from T0."""
    timestamps = {
        name: minutes(offset)
        for name, offset in [("start_time", start), ("end_time", end)]
        if offset is not None
    }
    return (
        {"trip_id": 1}
        | timestamps
        | {TRIP_COLUMNS.get(name, name): value for name, value in fields.items()}
    )


def make_driver_rows(*rows: tuple) -> list[dict]:
    columns = ("driver_id", "vehicle_type", "updated_at")
    return [
        {"row_no": row_no} | dict(zip(columns, row)) for row_no, row in enumerate(rows)
    ]


def log(*rows: tuple) -> list[dict]:
    """Build messages from (topic, arrival offset in minutes, payload) tuples, with IDs starting at 0."""
    return [
        make_message(i, topic, minutes(offset), payload)
        for i, (topic, offset, payload) in enumerate(rows)
    ]


def raw(*payloads) -> list[dict]:
    return log(*[("trips_stream", 0, payload) for payload in payloads])


def result(
    arrival_minute: float,
    trip_count: int,
    avg_duration: float = 1,
    revenue: float = 1,
    region: object = "6",
) -> tuple:
    metrics = {
        "trip_count": trip_count,
        "avg_duration": avg_duration,
        "total_distance": 1,
        "total_revenue": revenue,
    }
    return "aggregated.h3", arrival_minute, {"h3_region": region} | metrics


def make_metrics_row(entity_id: str, *metrics, kind: str = "h3") -> dict:
    columns = ("trip_count", "avg_duration", "total_distance", "total_revenue")
    return {"entity_type": kind, "entity_id": entity_id} | dict(zip(columns, metrics))


def make_cache_entry(key: str, expiry_minute: float, **fields) -> dict:
    return {
        "cache_key": key,
        "payload": json.dumps(fields),
        "expires_at": minutes(expiry_minute),
    }


def make_api_requests(*rows: tuple) -> list[dict]:
    """Build API requests from (offset in minutes, entity, entity ID) tuples, with request IDs starting at 0."""
    return [
        {
            "request_id": request_id,
            "requested_at": minutes(offset),
            "entity": entity,
            "entity_id": entity_id,
        }
        for request_id, (offset, entity, entity_id) in enumerate(rows)
    ]


VALID_METRICS = {
    "trip_count": 2,
    "avg_duration": 1,
    "total_distance": 1,
    "total_revenue": 1,
}

# Maps each job name to its input datasets and expected rows.
EXAMPLES = {
    "driver_shifts": (
        {
            "trips": [
                trip(0, 100, driver="d", price=1.0),
                trip(10, 20, driver="d", price=nan),
                trip(160, 150, driver="d", price=2.0),
                trip(221, driver="d"),
                trip(0, 5),
            ]
        },
        [
            ("d", T0, minutes(160), 3, 100.0, 3.0),
            ("d", minutes(221), minutes(221), 1, 0.0, 0.0),
        ],
    ),
    "lookups_as_of": (
        {
            "stored_totals": [make_metrics_row("6", 10, 1.0, 1.0, None)],
            "aggregated_messages": log(
                result(5, 1, revenue=2), result(5, 1, revenue=2), result(9, 3, region=7)
            ),
            "api_requests": make_api_requests(
                (4, "h3", "6"),
                (5, "h3", "6"),
                (8, "h3", "7"),
                (9, "h3", "7"),
                (9, "h3", None),
            ),
        },
        [
            (0, True, 10, 0.0, None),
            (1, True, 12, 4.0, minutes(5)),
            (2, False, None, None, None),
            (3, True, 3, 1.0, minutes(9)),
        ],
    ),
    "vehicle_type_as_of": (
        {
            "drivers": make_driver_rows(
                ("d", "bike", minutes(10)),
                ("d", "van", minutes(10)),
                ("d", "cab", None),
            ),
            "trips": [
                trip(9, driver="d", price=1.0),
                trip(10, driver="d", price=2.0),
                trip(driver="d", price=4.0),
            ],
        },
        [("unknown", "cab", 2, 0.0, 0.0, 5.0), ("van", "cab", 1, 0.0, 0.0, 2.0)],
    ),
    "serve_key_listings": (
        {
            "cache_entries": [
                make_cache_entry("h3:1", 10),
                make_cache_entry("h3:2", 20),
                make_cache_entry("h3:3", 20),
                make_cache_entry("h3:a:b", 30),
            ],
            "api_requests": make_api_requests(
                *[(offset, "h?", None) for offset in (9, 10, 20, 20)],
                (0, "H3", None),
                (0, "*a", None),
            ),
        },
        [
            (0, "h?:*", 4, "h3:1", "h3:a:b"),
            (1, "h?:*", 3, "h3:2", "h3:a:b"),
            (2, "h?:*", 1, "h3:a:b", "h3:a:b"),
            (3, "h?:*", 1, "h3:a:b", "h3:a:b"),
            (4, "H3:*", 0, None, None),
            (5, "*a:*", 1, "h3:a:b", "h3:a:b"),
        ],
    ),
    "fare_outliers": (
        {
            "trips": [
                trip(km=1.9, price=price)
                for price in (9.0, 10.0, 10.0, 11.0, 11.0, 12.0, 18.004, 18.01)
            ]
            + [
                trip(km=2.0, price=99.0),
                trip(km=1.0, price=inf),
                trip(km=1.0, price=-5.0),
            ]
        },
        [(1, "unknown", 1.9, 18.01, 18.0)],
    ),
    "demand_spikes": (
        {
            "trips": [trip(0)] * 6
            + [trip(2 * DAY)] * 12
            + [trip(3 * DAY)] * 25
            + [trip(DAY + HOUR)] * 4
        },
        [("unknown", minutes(3 * DAY), 25, 6.0)],
    ),
    "spoiled_totals": (
        {
            "trips": [
                trip(5, driver="d", took=10.0, price=nan),
                trip(1, driver="d", took=2.0, km=1.0, price=3.0),
            ],
            "stored_totals": [
                make_metrics_row("d", 2, 4.0, 10.0, 100.0, kind="driver"),
                make_metrics_row("only stored", 5, 1.0, nan, 7.0, kind="driver"),
                make_metrics_row("sound", 0, None, 0.0, 0.0, kind="driver"),
            ],
        },
        [
            ("driver", "d", 1, minutes(5), 4, 5.0, 11.0, 103.0, True),
            ("driver", "only stored", 0, None, 5, 1.0, None, 7.0, False),
            *[
                (entity_type, "unknown", 1, minutes(5), 2, 6.0, 1.0, 3.0, True)
                for entity_type in list(ID_FIELDS)[1:]
            ],
        ],
    ),
    "store_health": (
        {
            "stored_totals": [
                make_metrics_row("1", 0, None, 0.0, 0.0),
                make_metrics_row("2", 3, None, 1.0, 1.0),
            ],
            "cache_entries": [
                make_cache_entry("h3:1", DAY, **VALID_METRICS),
                make_cache_entry("h3:2", 0, **VALID_METRICS),
                make_cache_entry("no colon", 1, **VALID_METRICS),
            ],
        },
        [
            ("persistent", "h3", 2, 0, 1, 0, 3),
            ("latest", "h3", 1, 1, 0, 0, 2),
            ("latest", None, 1, 0, 0, 1, 2),
        ],
    ),
    "replay_repaired_trips": (
        {
            "trip_messages": raw(
                {"quote": {"price": "1,5"}, "note": "}", "price": "12,50"},
                {"price": "1,250"},
                {},
            )
        },
        [
            (
                0,
                -(2**63),
                T0,
                "bad_price",
                '{"quote": {"price": "1,5"}, "note": "}", "price": "12.50"}',
            )
        ],
    ),
    "rejected_trip_messages": (
        {
            "trip_messages": raw(
                "[{}]",
                '{"driver_id": {"a": 1, "a": 2}}',
                '{"price": "x", "distance_km": [1]}',
                {},
            )
        },
        [
            (0, T0, "not_object", "[{}]"),
            (1, T0, "bad_driver_id", '{"driver_id": {"a": 1, "a": 2}}'),
            (2, T0, "bad_distance_km", '{"price": "x", "distance_km": [1]}'),
        ],
    ),
    "payload_field_profile": (
        {
            "trip_messages": log(
                ("t", 1, '{"zz": 1, "quote": {"a": 1, "a": 2}}'),
                ("t", 2, '{"zz": "x", "zz": NaN}'),
            )
        },
        [
            ("t", "zz", "number", 2, minutes(1), minutes(2)),
            ("t", "quote", "object", 1, minutes(1), minutes(1)),
        ],
    ),
    "arrival_lag_report": (
        {
            "trip_messages": log(
                *[
                    ("t", offset, {"start_time": "2025-03-31T00:04:00"})
                    for offset in (3, 5, 64, 65)
                ],
                ("t", 0, {}),
            )
        },
        [(T0, 2, 1, 0, 1, 0.0, 60.0), (minutes(HOUR), 2, 0, 1, 2, 3630.0, 3660.0)],
    ),
    "concurrent_trips": (
        {
            "trips": [
                trip(0, 10, driver="d"),
                trip(1, 6, driver="d"),
                trip(5, 5.5),
                trip(6, 9),
                trip(15, 15),
            ]
        },
        [("unknown", T0, 1, 1), ("unknown", minutes(5), 3, 1)],
    ),
    "conservation_check": (
        {
            "enriched_messages": log(
                *[
                    (
                        f"enriched.{entity_type}",
                        90,
                        {"start_time": "2025-03-31T00:59:59", "price": 2},
                    )
                    for entity_type in ID_FIELDS
                ],
                ("enriched.h3", 90, {"start_time": "soon", "price": 3}),
                ("enriched.driver", 90, {"price": "n/a"}),
            )
        },
        [(T0, 1, 1, 1, 1, 0.0, True), (minutes(HOUR), 0, 0, 0, 1, 3.0, False)],
    ),
    "current_drivers": (
        {
            "drivers": make_driver_rows(
                ("d", "van"), ("d", "Van"), ("d", None), (None, "bike"), ("e", "")
            )
        },
        [("d", "unknown", 2, 3, 2), ("e", "", 4, 1, 1)],
    ),
    "event_time_window_metrics": (
        {"trips": [trip(9, took=3.0, price=nan), trip(5, km=2.0), trip()]},
        [
            (
                entity_type,
                "unknown",
                minutes(5),
                minutes(10),
                2,
                1.5,
                2.0,
                nan,
                minutes(5),
            )
            for entity_type in ID_FIELDS
        ],
    ),
    "expiry_generations": (
        {
            "aggregated_messages": log(
                result(0, 1), result(DAY - 1, 2), result(2 * DAY - 1, 4)
            )
        },
        [
            ("h3:6", 1, T0, minutes(2 * DAY - 1), 2, 3, 2.0),
            ("h3:6", 2, minutes(2 * DAY - 1), minutes(3 * DAY - 1), 1, 4, 1.0),
        ],
    ),
    "hourly_daily_rollup": (
        {
            "aggregated_messages": log(
                result(0, 1, 10), result(59, 3, 2), result(HOUR, 0, 7)
            )
        },
        [
            ("hour", T0, "h3", "6", 2, 4, 4.0, 2.0, 2.0),
            ("hour", minutes(HOUR), "h3", "6", 1, 0, None, 1.0, 1.0),
            ("day", T0, "h3", "6", 3, 4, 4.0, 3.0, 3.0),
        ],
    ),
    "lenient_measures": (
        {
            "trip_messages": raw(
                {"duration_min": " 1e1 ", "distance_km": "1.5d", "price": False},
                {},
                "17",
            )
        },
        [(0, 10.0, 0.0, 0.0, 1), (1, 0.0, 0.0, 0.0, 3)],
    ),
    "list_live_keys": (
        {
            "cache_entries": [
                make_cache_entry("h3:1", 1),
                make_cache_entry("h3:2", 0),
                make_cache_entry("driver:d", 1),
            ],
            "api_requests": make_api_requests(
                (0, "*", None), (1, "*", None), (0, "[^d]3", None), (0, "driver", "d")
            ),
        },
        [("*", "h3:1", 2), ("*", "driver:d", 2), ("[^d]3", "h3:1", 1)],
    ),
    "lookup_outcomes": (
        {
            "cache_entries": [make_cache_entry("h3:1", 10)],
            "stored_totals": [make_metrics_row("1"), make_metrics_row("2")],
            "api_requests": make_api_requests(
                (9, "h3", "1"),
                (10, "h3", "1"),
                (0, "h3", "2"),
                (0, "h3", "3"),
                (0, "zone", "1"),
            ),
        },
        [(T0, "h3", 4, 1, 1, 1, 1), (T0, "other", 1, 0, 0, 0, 1)],
    ),
    "origin_destination_flows": (
        {
            "trips": [trip(origin=1, to=2, took=2.0)] * 3
            + [trip(origin=2, to=1), trip(origin=1, to=1, price=5.0)]
        },
        [
            ("1", "2", 3, 2.0, 0.0, 0.0, 0.75, 2),
            ("2", "1", 1, 0.0, 0.0, 0.0, 1.0, -2),
            ("1", "1", 1, 0.0, 0.0, 5.0, 0.25, 0),
        ],
    ),
    "overlapping_driver_trips": (
        {
            "trips": [
                trip(*interval, driver="d")
                for interval in [(0, 10), (0, 10), (5, 15), (10, 20), (20, 30), (7, 7)]
            ]
        },
        [
            (1, "d", minutes(start), minutes(start + 10), count)
            for start, count in [(0, 1), (5, 2), (10, 1)]
        ],
    ),
    "passenger_retention": (
        {
            "trips": [
                trip(0, rider="a"),
                trip(7 * DAY - 1, rider="b"),
                trip(14 * DAY, rider="a"),
                trip(-1, rider="c"),
            ]
        },
        [
            (date(2025, 3, 31), 0, 2, 2, 1.0),
            (date(2025, 3, 31), 2, 1, 2, 0.5),
            (date(2025, 3, 24), 0, 1, 1, 1.0),
        ],
    ),
    "passenger_revenue_ranking": (
        {
            "trips": [
                trip(rider=name, price=price)
                for name, price in [("a", 3), ("B", 3), ("B", nan), ("c", -2)]
            ]
        },
        [("B", 2, 3.0, 1, 0.75), ("a", 1, 3.0, 2, 1.5), ("c", 1, -2.0, 3, 1.0)],
    ),
    "region_hourly_series": (
        {"trips": [trip(0, price=2.0), trip(59, price=inf), trip(DAY)]},
        [
            ("unknown", T0, 2, 2.0, 2, None),
            *[
                ("unknown", minutes(hour * HOUR), 0, 0.0, 2, None)
                for hour in range(1, 24)
            ],
            ("unknown", minutes(DAY), 1, 0.0, 1, 2),
        ],
    ),
    "region_travel_times": (
        {
            "trips": [
                trip(origin=src, to=dst, took=duration)
                for src, dst, duration in [(1, 2, 2), (1, 2, 4), (2, 3, 1), (1, 3, 9)]
            ]
        },
        [(1, 2, 3.0, 3.0), (2, 3, 1.0, 1.0), (1, 3, 4.0, 9.0)],
    ),
    "region_vehicle_subtotals": (
        {"trips": [trip(origin=1, took=4.0, price=nan), trip(origin=2, price=3.0)]},
        [
            *[
                (grain, "1", vehicle_type, 1, 4.0, 0.0, 0.0)
                for grain, vehicle_type in [
                    ("region_vehicle", "unknown"),
                    ("region", "*"),
                ]
            ],
            *[
                (grain, "2", vehicle_type, 1, 0.0, 0.0, 3.0)
                for grain, vehicle_type in [
                    ("region_vehicle", "unknown"),
                    ("region", "*"),
                ]
            ],
            *[
                (grain, "*", vehicle_type, 2, 2.0, 0.0, 3.0)
                for grain, vehicle_type in [("vehicle", "unknown"), ("all", "*")]
            ],
        ],
    ),
    "region_weekly_profile": (
        {
            "trips": [
                trip(0, took=1.0),
                trip(7 * DAY, took=4.0),
                trip(59, took=nan),
                trip(-1),
            ]
        },
        [("unknown", 1, 0, 3, 0.75, 2.5), ("unknown", 7, 23, 1, 0.25, None)],
    ),
    "regular_rider_groups": (
        {
            "trips": [
                trip(trip_id=n, driver=driver, rider="a")
                for driver in "ab"
                for n in range(5)
            ]
            + [trip(trip_id=n % 4, driver="a", rider="c") for n in range(8)]
        },
        [
            ("driver", "a", "a", 2, 1),
            ("driver", "b", "a", 2, 1),
            ("passenger", "a", "a", 2, 1),
        ],
    ),
    "replay_chunk_report": (
        {
            "trips": [
                trip(start, trip_id=n)
                for start, n in [(1, 7), (1, -3), (5, -9), (11, 2**63 - 1), (16, 1)]
            ]
        },
        [
            (0, minutes(1), minutes(6), 3, -3, minutes(1)),
            (1, minutes(6), minutes(11), 0, None, None),
            (2, minutes(11), minutes(16), 1, 2**63 - 1, minutes(11)),
        ],
    ),
    "rider_plan_metrics": (
        {
            "passengers": [
                {"row_no": n, "passenger_id": "p", "rider_plan": plan}
                for n, plan in enumerate("ab")
            ],
            "trips": [
                trip(rider="p", km=1.0),
                trip(rider="p", km=2.0),
                trip(rider="P"),
                trip(),
            ],
        },
        [
            ("b", "unknown", 1, 2, 0.0, 3.0, 0.0),
            ("unknown", "unknown", 1, 2, 0.0, 0.0, 0.0),
        ],
    ),
    "route_aggregated_messages": (
        {
            "aggregated_messages": log(
                ("aggregated.H3", 0, {}),
                ("aggregated.h3", 0, None),
                ("aggregated.h3", 0, {"driver_id": "d"}),
                result(0, -1),
                ("aggregated.h3", 0, {"h3_region": 6}),
                result(0, 1, nan),
            )
        },
        [
            (0, None, None, "unknown_topic"),
            (1, "h3_metrics", None, "not_object"),
            (2, "h3_metrics", None, "no_id"),
            (3, "h3_metrics", "h3:6", "bad_metric"),
            (4, "h3_metrics", "h3:6", "incomplete"),
            (5, "h3_metrics", "h3:6", "ok"),
        ],
    ),
    "running_totals": (
        {
            "trips": [
                trip(0, took=2.0, price=1.0),
                trip(5, price=nan),
                trip(9, took=4.0),
                trip(20, took=2.0),
            ]
        },
        [
            ("unknown", T0, 1, 1, 2.0, 0.0, 1.0),
            ("unknown", minutes(5), 2, 3, 2.0, 0.0, nan),
            ("unknown", minutes(20), 1, 4, 2.0, 0.0, nan),
        ],
    ),
    "serve_metric_lookups": (
        {
            "cache_entries": [
                make_cache_entry(
                    "h3:1",
                    10,
                    trip_count=2.0,
                    avg_duration="3",
                    total_revenue=nan,
                    start_time="x",
                )
            ],
            "api_requests": make_api_requests(
                (9, "h3", "1"), (10, "h3", "1"), (0, "h?", "1")
            ),
        },
        [
            (0, "h3:1", 200, None, None, None, nan, "x"),
            (1, "h3:1", 404, *[None] * 5),
            (2, "h?:1", 404, *[None] * 5),
        ],
    ),
    "store_reconciliation": (
        {
            "stored_totals": [
                make_metrics_row("a:b", 1),
                make_metrics_row("2", 5),
                make_metrics_row("3", None),
            ],
            "cache_entries": [
                make_cache_entry(key, -1, trip_count=2)
                for key in ("h3:a:b", "h3:2", "h3:4", "no colon")
            ],
        },
        [
            ("h3", "a:b", 1, 2, "cache_ahead"),
            ("h3", "2", 5, 2, "consistent"),
            ("h3", "3", 0, None, "store_only"),
            ("h3", "4", None, 2, "cache_only"),
        ],
    ),
    "topic_throughput": (
        {
            "trip_messages": log(("t", 50, "é"), ("t", 51, None)),
            "enriched_messages": log(("t", 61, "é"), ("t", 61, None)),
        },
        [("t", T0, 2, 2, 0, 60.0), ("t", minutes(HOUR), 2, 2, 1, 600.0)],
    ),
    "trip_file_profile": (
        {
            "trips": [
                trip(driver=" ", km=0.0, price=nan),
                trip(driver="", km=-0.0, price=nan),
                trip(0, price=-1.0),
            ]
        },
        [
            ("trip_id", 3, 0, 0, 0, 0, 1),
            ("driver_id", 3, 1, 0, 0, 2, 2),
            ("start_time", 3, 2, 0, 0, 0, 1),
            ("distance_km", 3, 1, 0, 0, 0, 1),
            ("price", 3, 0, 2, 1, 0, 2),
            *[
                (TRIP_COLUMNS[name], 3, 3, 0, 0, 0, 0)
                for name in ("rider", "origin", "to", "took")
            ],
            *[(name, 3, 3, 0, 0, 0, 0) for name in ("end_time", "rider_note")],
        ],
    ),
    "trips_with_vehicle_type": (
        {
            "drivers": make_driver_rows(("d", "van"), ("d", None), (None, "van")),
            "trips": [trip(driver="d"), trip(origin=6)],
        },
        [
            (1, "d", *[None] * 5, "unknown", True, "unknown"),
            (1, *[None] * 6, "unknown", False, "6"),
        ],
    ),
    "unmatched_drivers": (
        {
            "drivers": make_driver_rows(("d", "van"), ("e", "van"), ("e", None)),
            "trips": [
                trip(driver="d"),
                trip(3, driver="D", price=2.0),
                trip(1, driver="D"),
                trip(driver="e"),
                trip(),
            ],
        },
        [
            ("D", "unlisted", 2, 2.0, minutes(1), minutes(3)),
            ("e", "no_type", 1, 0.0, None, None),
        ],
    ),
    "latest_store_merge": (
        {
            "aggregated_messages": log(
                *[
                    result(0, count, avg_duration, region="forgotten")
                    for count, avg_duration in [(0, nan), (0, 1), (2, 5)]
                ],
                *[
                    result(0, count, avg_duration, region="leads")
                    for count, avg_duration in [(0, nan), (2, 5), (0, 1)]
                ],
                *[
                    result(0, count, avg_duration, region="follows")
                    for count, avg_duration in [(0, 1), (2, 5), (0, nan)]
                ],
            )
        },
        [
            (f"h3:{region}", 2, avg_duration, 3.0, 3.0, None, minutes(DAY))
            for region, avg_duration in [
                ("forgotten", 5.0),
                ("leads", nan),
                ("follows", nan),
            ]
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, inbox, name):
    datasets, expected = EXAMPLES[name]
    assert_same_rows(
        JOBS[name](spark, write_datasets(inbox, **datasets)).collect(), expected
    )
