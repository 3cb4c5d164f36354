"""Check timestamp functions against Python's, in a session time zone with a DST gap (2025-03-09, 02:00-03:00)."""

from datetime import datetime

from pyspark.sql import functions as F

from tripmetrics.functions import times

TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 34, 59, 999_999),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 3, 31, 0, 5, 0, 250_000),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1000, 1, 1),
]


def test_flooring_and_conversions_ignore_session_time_zone(spark):
    time_col = F.col("time")
    actual_df = spark.createDataFrame(
        [(timestamp,) for timestamp in TIMESTAMPS], "time timestamp_ntz"
    ).select(
        time_col,
        times.floor_time(time_col, times.WINDOW),
        times.period_start("time", times.WINDOW),
        times.iso_text(time_col),
        times.parse_iso(times.iso_text(time_col)),
        times.from_event_time(times.to_event_time(time_col)),
    )
    for timestamp, *results in actual_df.collect():
        window_start = timestamp - (timestamp - times.EPOCH) % times.WINDOW
        assert results == [
            window_start,
            window_start,
            timestamp.isoformat(),
            timestamp,
            timestamp,
        ]


def test_parse_iso_accepts_only_valid_timestamps(spark):
    inputs = [
        "2025-02-30T10:00:00",
        "2025-03-31T24:00:00",
        "2025-03-31T10:00:60",
        "2025-03-31 10:00:00",
        "2025-03-31T10:00",
        "2025-03-31T10:00:00Z",
        "2025-03-31T10:00:00.",
        "2025-03-31T10:00:00.1234567",
        "2025-03-31T10:00:00\n",
        " 2025-03-31T10:00:00",
        "0000-01-01T00:00:00",
        "now",
        None,
        "2024-02-29T10:00:00.5",
    ]
    parsed_df = spark.createDataFrame(
        [(text,) for text in inputs], "text string"
    ).select(times.parse_iso(F.col("text")))
    assert [timestamp for (timestamp,) in parsed_df.collect() if timestamp] == [
        datetime(2024, 2, 29, 10, 0, 0, 500_000)
    ]
