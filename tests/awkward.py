"""Small datasets with a high rate of edge cases. All data is synthetic, including the malformed payloads.

Keys are skewed: a third of the rows share one driver, passenger and location. Timestamps cluster on window and
expiry boundaries, and some fall into the DST gap of the test session's time zone.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import T0, make_message
from tripmetrics.entities import ID_FIELDS
from tripmetrics.functions.metrics import FLOAT_METRICS, MEASURES

ABSENT = object()

EDGE_CASE_IDS = [
    "",
    " d1",
    "D1",
    "unknown",
    "a:b",
    "é",
    "é",
    "😀",
    "￮",
    "6",
    "[x]",
    'say "hi"\n',
    "x" * 300,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "oops",
    "null",
    "17",
    "[]",
    '[{"price": 1}]',
    '{"price": 1',
    "{} {}",
    "{'price': 1}",
    "{}",
]
EDGE_CASE_MEASURES = [
    ABSENT,
    None,
    "",
    True,
    False,
    math.nan,
    " 2.5 ",
    "1e1",
    "NaN",
    "12,50",
    "1,250",
    "1.5d",
    [1],
    {"a": 1},
]
EDGE_CASE_TIMESTAMPS = [
    ABSENT,
    None,
    "unknown",
    "2025-02-30T10:00:00",
    "2025-03-31 00:01:00",
    "2025-03-31T00:01:00Z",
    17,
]
EDGE_CASE_METRICS = [ABSENT, None, math.nan, "n/a", "3", True, 0, -1.5]

_DST_GAP_START = datetime(2025, 3, 9, 2)


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def id_of(self, entity_type: str) -> str:
        number = 1 if self.random() < 0.4 else self.randint(2, 9)
        return self.mostly(
            str(number) if entity_type == "h3" else f"{entity_type[0]}{number}",
            EDGE_CASE_IDS,
        )

    def moment(self, start: datetime = T0, days: int = 4) -> datetime:
        day = self.randrange(days)
        minute = self.choice([0, 1, 5, 10, 30, 35, 60, 65, 125])
        return start + timedelta(
            days=day,
            minutes=minute,
            microseconds=self.choice([0, 0, 0, -1, 1, 250_000]),
        )

    def amount(self) -> float:
        return round(self.uniform(1, 4), 2)

    def payload(self, fields: dict) -> str | None:
        present_fields = [
            (name, value) for name, value in fields.items() if value is not ABSENT
        ]
        self.shuffle(present_fields)
        json_text = json.dumps(
            dict(present_fields),
            indent=self.choice([None, None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.mostly(json_text, MALFORMED_PAYLOADS, 0.06)

    def trip(self, trip_id: int) -> dict:
        start = self.moment(_DST_GAP_START, days=self.choice([1, 3, 20]))
        row = {
            "driver_id": self.id_of("driver"),
            "passenger_id": self.id_of("passenger"),
            "start_location_id": self.choice([1, 1, 2, 3, 4, -7]),
            "end_location_id": self.randint(1, 6),
            "start_time": start,
            "end_time": start
            + timedelta(minutes=self.mostly(self.choice([4, 5, 25]), [0, -5, 1500])),
            **{
                name: self.mostly(self.amount(), [0.0, -0.0, -3.5, 80.0], 0.1)
                for name in MEASURES
            },
            "rider_note": self.mostly(
                None, [" ", ',"price":"NaN"', "\\ \r\n", *EDGE_CASE_IDS]
            ),
        }
        if row["driver_id"] == "d9":
            row[self.choice(MEASURES)] = self.choice([math.nan, math.inf])
        return {"trip_id": trip_id} | {
            name: self.mostly(value, [None], 0.04) for name, value in row.items()
        }

    def trip_fields(self, arrived_at: datetime) -> dict:
        start = arrived_at - timedelta(minutes=self.choice([-5, 0, 4, 60, 61]))
        measures = {
            name: self.mostly(self.amount(), EDGE_CASE_MEASURES, 0.12)
            for name in MEASURES
        }
        return {
            "start_time": self.mostly(start.isoformat(), EDGE_CASE_TIMESTAMPS),
            **measures,
        }

    def raw(self, arrived_at: datetime) -> tuple[str, dict]:
        return "trips_stream", {
            "trip_id": self.mostly(
                self.randint(1, 150), [ABSENT, None, "7", 7.0, 2**63, -(2**63), True]
            ),
            "driver_id": self.mostly(
                self.id_of("driver"), [ABSENT, None, 6, 6.0, ["d1"], {}]
            ),
            "passenger_id": self.mostly(self.id_of("passenger"), [ABSENT, None, 6]),
            "start_location_id": self.mostly(
                self.randint(1, 6), [ABSENT, None, 6.0, "6", "Z6"]
            ),
            "quote": self.mostly(ABSENT, [{"price": "n/a", "driver_id": "nested"}]),
            **self.trip_fields(arrived_at),
        }

    def addressed(self, layer: str) -> tuple[str, dict]:
        entity_type = self.choice(list(ID_FIELDS))
        id_field = self.mostly(ID_FIELDS[entity_type], list(ID_FIELDS.values()), 0.05)
        topic = self.mostly(
            f"{layer}.{entity_type}",
            [f"{layer}.Driver", f"{layer}.h3 ", "", "a/b=c"],
            0.04,
        )
        return topic, {
            id_field: self.mostly(self.id_of(entity_type), [ABSENT, None, 6, 6.0], 0.08)
        }

    def enriched(self, arrived_at: datetime) -> tuple[str, dict]:
        topic, fields = self.addressed("enriched")
        return topic, fields | self.trip_fields(arrived_at)

    def metrics(self) -> dict:
        return {
            "trip_count": self.mostly(
                self.randint(1, 4), [ABSENT, None, 0, 0, -1, 2.0, "2"]
            ),
            **{
                name: self.mostly(self.amount(), EDGE_CASE_METRICS, 0.06)
                for name in FLOAT_METRICS
            },
            "start_time": self.mostly(T0.isoformat(), EDGE_CASE_TIMESTAMPS),
        }

    def aggregated(self, arrived_at: datetime) -> tuple[str, dict]:
        topic, fields = self.addressed("aggregated")
        return topic, fields | self.metrics()

    def log(self, message_factory, size: int) -> list[dict]:
        """Generate messages sorted by arrival time, about 20% of which are redeliveries."""
        rows = []
        for message_id in self.sample(range(size), size):
            arrived_at = self.moment()
            topic, fields = message_factory(arrived_at)
            rows.append(
                make_message(message_id, topic, arrived_at, self.payload(fields))
            )
            if self.random() < 0.2:
                original = self.choice(rows[:20])
                rows[-1] |= {"topic": original["topic"], "payload": original["payload"]}
        return sorted(rows, key=lambda row: (row["arrived_at"], row["message_id"]))

    def entities(self, count: int) -> list[tuple[str, str]]:
        entity_types = [
            self.mostly(self.choice(list(ID_FIELDS)), ["Driver", "zone"], 0.08)
            for _ in range(count)
        ]
        return sorted(
            {(entity_type, self.id_of(entity_type)) for entity_type in entity_types}
        )


def generate_edge_case_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every dataset. Datasets that are read as streams are sorted by time."""
    generator = _EdgeCaseGenerator(seed)
    trips = [generator.trip(generator.randint(1, 500)) for _ in range(600)]
    trips += generator.choices(trips[:10], k=60)
    drivers = [
        {
            "row_no": row_no,
            "driver_id": generator.mostly(generator.id_of("driver"), [None]),
            "vehicle_type": generator.mostly(
                generator.choice(["van", "bike"]), [None, "", "Van", "unknown"], 0.3
            ),
            "updated_at": generator.mostly(generator.moment(_DST_GAP_START), [None]),
        }
        for row_no in generator.sample(range(30), 30)
    ]
    passengers = [
        {
            "row_no": row_no,
            "passenger_id": generator.mostly(generator.id_of("passenger"), [None]),
            "rider_plan": generator.choice(["casual", "student", "Casual", None]),
        }
        for row_no in range(20)
    ]
    stored_totals = [
        {
            "entity_type": entity_type,
            "entity_id": entity_id,
            "trip_count": generator.mostly(generator.randint(1, 9), [None, 0], 0.3),
        }
        | {
            name: generator.mostly(generator.amount(), [None, math.nan])
            for name in FLOAT_METRICS
        }
        for entity_type, entity_id in generator.entities(70)
    ]
    cache_entries = [
        {
            "cache_key": key,
            "payload": generator.payload(generator.metrics()) or "",
            "expires_at": generator.moment(days=5),
        }
        for key in [
            "no colon",
            ":",
            *[":".join(entity) for entity in generator.entities(70)],
        ]
    ]
    requests = []
    for request_id in range(300):
        entity_type = generator.choice(list(ID_FIELDS))
        entity = generator.mostly(
            entity_type,
            ["*", "h?", "[dp]*", "[^d]*", "Driver", "driver:a", "", "*e*"],
            0.25,
        )
        entity_id = generator.mostly(generator.id_of(entity_type), [None], 0.25)
        requests.append(
            {
                "request_id": request_id,
                "requested_at": generator.moment(),
                "entity": entity,
            }
        )
        requests[-1]["entity_id"] = entity_id
    return {
        "trips": sorted(trips, key=lambda row: row["start_time"] or T0),
        "drivers": drivers,
        "passengers": passengers,
        "trip_messages": generator.log(generator.raw, 400),
        "enriched_messages": generator.log(generator.enriched, 600),
        "aggregated_messages": generator.log(generator.aggregated, 500),
        "stored_totals": stored_totals,
        "cache_entries": cache_entries,
        "api_requests": sorted(requests, key=lambda row: row["requested_at"]),
    }
