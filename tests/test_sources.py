"""Check input schema validation, type casting and conversion between Kafka records and messages."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import T0, add_file, make_message, minutes
from tripmetrics.functions.times import WINDOW
from tripmetrics.jobs import JOBS
from tripmetrics.session import get_checkpoint_root
from tripmetrics.sources.kafka import KafkaLog, from_records, to_records
from tripmetrics.sources.logs import open_log
from tripmetrics.streaming.runner import StreamSettings

# Trip data with only the required columns, using nonstandard types, plus one extra column.
PLAIN_TRIPS = {
    "trip_id": [1, 2],
    "driver_id": [7, 7],
    "passenger_id": ["p1", "p2"],
    "start_location_id": pa.array([1, 2], pa.int32()),
    "start_time": ["2025-03-31T00:00:00", "2025-03-31T00:06:00"],
    "duration_min": [4, 6],
    "distance_km": [1.0, 2.0],
    "price": [3.0, 4.0],
    "promo.code": ["spring", None],
}

# Placeholder address. No test connects to it.
BROKERS = "broker.invalid:9092"


def write_parquet(data_dir: str, name: str, columns: dict) -> None:
    Path(data_dir).mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")


def test_reads_files_without_row_numbers_or_optional_columns(spark, inbox, out):
    write_parquet(inbox, "trips", PLAIN_TRIPS)
    write_parquet(
        inbox, "drivers", {"driver_id": ["7", "7"], "vehicle_type": ["van", "bike"]}
    )
    assert JOBS["metrics_vehicle_type"](spark, inbox).collect() == [
        ("bike", 2, 5.0, 3.0, 7.0, T0)
    ]
    assert JOBS["dedupe_trip_file"](spark, inbox).columns == [
        *PLAIN_TRIPS,
        "copies",
        "versions",
    ]
    JOBS["publish_trip_messages"](spark, inbox, out)
    assert (
        '"promo.code":"spring"'
        in open_log(spark, out, "raw").read().orderBy("arrived_at").first().payload
    )


@pytest.mark.parametrize(
    "time_type", [pa.timestamp("ns"), pa.timestamp("ms"), pa.timestamp("us", "UTC")]
)
def test_normalizes_timestamp_precision_and_time_zone(spark, inbox, time_type):
    write_parquet(
        inbox,
        "trips",
        PLAIN_TRIPS | {"start_time": pa.array([T0, minutes(6)], time_type)},
    )
    assert sorted(JOBS["trips_in_time_order"](spark, inbox).collect()) == [
        (1, 1, T0),
        (2, 2, minutes(6)),
    ]


def test_stream_ingests_new_file_with_old_modification_time(spark, inbox, out):
    for trip_id in (1, 2):
        add_file(
            inbox,
            "trip_messages",
            [make_message(trip_id, "trips_stream", T0, {"trip_id": trip_id})],
        )
        if trip_id == 2:
            os.utime(
                max(Path(inbox).glob("*/*.parquet"), key=os.path.getmtime), (1e9, 1e9)
            )
        assert JOBS["stream_dedupe_trips"](spark, inbox, out).count() == trip_id


def test_missing_column_error_includes_column_name(spark, inbox):
    write_parquet(
        inbox,
        "trips",
        {name: values for name, values in PLAIN_TRIPS.items() if name != "price"},
    )
    with pytest.raises(ValueError, match=r"trips lacks the column\(s\) price"):
        JOBS["backfill_metric_tables"](spark, inbox)


def test_checkpoint_root_uses_configured_directory(spark):
    assert spark.conf.get(
        "spark.checkpoint.dir", "tripmetrics-"
    ) in get_checkpoint_root(spark)


def test_kafka_source_starts_from_earliest_offset(spark):
    assert open_log(spark, "unused", "raw", BROKERS).source_options(None, 500) == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "trips_stream",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }


def test_converts_kafka_records_to_and_from_messages(spark):
    # Synthetic records, including one with invalid UTF-8.
    records_df = spark.sql(
        """SELECT *, 'trips_stream' AS topic, TIMESTAMP '2025-03-31 00:00:00Z' AS timestamp,
            CAST(NULL AS array<struct<key: string, value: binary>>) AS headers
        FROM VALUES (0, 5L, binary('{"é": 1}')), (1, 5L, X'FF'), (1, 6L, NULL) AS records(partition, offset, value)"""
    )
    messages_df = from_records(records_df)
    rows = messages_df.collect()
    assert len({row.message_id for row in rows}) == 3
    assert [(row.arrived_at, row.payload) for row in rows] == [
        (T0, '{"é": 1}'),
        (T0, "�"),
        (T0, None),
    ]
    rejected_record = to_records(
        messages_df.selectExpr("*", "'not_object' AS reason")
    ).first()
    assert rejected_record == (
        "trips_stream",
        '{"é": 1}',
        [("message_id", b"5"), ("reason", b"not_object")],
    )


def test_forwards_file_log_to_kafka_in_chronological_order(
    spark, inbox, out, monkeypatch
):
    published_batches = []
    monkeypatch.setattr(
        KafkaLog,
        "publish",
        lambda _, df, write_id: published_batches.append(to_records(df).collect()),
    )
    for i in (2, 0, 1):
        add_file(
            inbox,
            "trip_messages",
            [make_message(i, "trips_stream", minutes(5 * i), str(i))],
        )
    JOBS["forward_trips_to_kafka"](
        spark, inbox, out, StreamSettings(stretch=WINDOW, brokers=BROKERS)
    )
    assert [[record[:2] for record in batch] for batch in published_batches] == [
        [("trips_stream", payload)] for payload in "012"
    ]


def test_redelivered_kafka_batches_are_deduplicated(
    spark, inbox, out, tmp_path, monkeypatch
):
    # Mock the brokers with one directory of records per pipeline layer.
    def ensure_log_dir(log: KafkaLog) -> str:
        (tmp_path / log.topics[0]).mkdir(exist_ok=True)
        return str(tmp_path / log.topics[0])

    def publish_twice(log: KafkaLog, messages_df, write_id) -> None:
        metadata_exprs = [
            "now() AS timestamp",
            "explode(array(0, 1)) AS partition",
            "xxhash64(headers) >> 20 AS offset",
        ]
        to_records(messages_df).selectExpr("*", *metadata_exprs).write.parquet(
            ensure_log_dir(log), "append"
        )

    def read_stream(log: KafkaLog, topics, batch_limit=None):
        schema = """topic string, value string, headers array<struct<key: string, value: binary>>,
            timestamp timestamp, partition int, offset bigint"""
        records_df = spark.readStream.schema(schema).parquet(ensure_log_dir(log))
        return from_records(
            records_df.filter(records_df.topic.isin(topics or log.topics))
        )

    monkeypatch.setattr(KafkaLog, "publish", publish_twice)
    monkeypatch.setattr(KafkaLog, "stream", read_stream)
    add_file(inbox, "drivers", [])
    add_file(
        inbox,
        "trip_messages",
        [make_message(i, "trips_stream", T0, {"price": 2}) for i in range(3)],
    )
    for name in ("forward_trips_to_kafka", "all_jobs_end_to_end"):
        totals_df = JOBS[name](spark, inbox, out, StreamSettings(brokers=BROKERS))
    assert totals_df.select("trip_count", "total_revenue").collect() == [(3, 6.0)] * 4
