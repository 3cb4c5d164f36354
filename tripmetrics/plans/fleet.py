"""Fleet utilization reports: driver shifts and concurrent trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import sum_columns, sum_finite_revenue, trip_count
from tripmetrics.functions.times import (
    MICROSECOND,
    MINUTE,
    WINDOW,
    floor_time,
    interval,
    count_whole_intervals,
)
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type
from tripmetrics.sources import datasets

MAX_BREAK_DURATION = timedelta(minutes=60)

# Sort each driver's trips within time buckets to spread a skewed key, such as a shared account, across tasks.
_TIME_BUCKET = timedelta(minutes=15)

# Explode a trip's sample times in batches of this size, so an outlier end time cannot create an oversized row.
_MARKS_PER_ROW = 1 << 15


def _max_preceding_time(timestamp: Column, window_spec: WindowSpec) -> Column:
    return F.max(timestamp).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))


def _running_count_if(condition: Column, window_spec: WindowSpec) -> Column:
    return F.count_if(condition).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )


def _merge_busy_intervals(trips: DataFrame) -> DataFrame:
    """Merge each driver's overlapping trips that start in the same time bucket.

    Busier accounts collapse into fewer intervals, so even a shared account's result fits in a single task.
    Zero-duration trips add no busy time and are aggregated into one row per bucket with a null ``busy_until``.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    by_start = Window.partitionBy("driver_id", "slot").orderBy(start)
    return (
        trips.groupBy("driver_id", "start_time")
        .agg(
            F.max(F.greatest(start, end)).alias("end_time"),
            trip_count(),
            sum_finite_revenue(),
        )
        .withColumn("slot", floor_time(start, _TIME_BUCKET))
        .withColumn("was_idle", start > _max_preceding_time(end, by_start))
        .withColumn(
            "stretch",
            F.when(end > start, _running_count_if(F.col("was_idle"), by_start)),
        )
        .groupBy("driver_id", "slot", "stretch")
        .agg(
            F.min(start).alias("start_time"),
            F.max(end).alias("end_time"),
            *sum_columns("trip_count", "total_revenue"),
        )
        .withColumn("busy_until", F.when(F.col("stretch").isNotNull(), end))
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts, split at gaps of over an hour, with revenue and busy time.

    Trips without a valid end time have zero duration, and time covered by overlapping trips is counted once.
    """
    trips = datasets.read(spark, data_dir, "trips").dropna(
        subset=["driver_id", "start_time"]
    )
    start = F.col("start_time")
    end = F.col("end_time")
    busy_until = F.col("busy_until")
    by_start = Window.partitionBy("driver_id").orderBy(start)
    added_busy_micros = count_whole_intervals(
        F.greatest(start, _max_preceding_time(busy_until, by_start)),
        busy_until,
        MICROSECOND,
    )
    return (
        _merge_busy_intervals(trips)
        .withColumns(
            {
                "after_break": start - _max_preceding_time(end, by_start)
                > interval(MAX_BREAK_DURATION),
                "busy_micros": F.greatest(added_busy_micros, F.lit(0)),
            }
        )
        .withColumn("shift", _running_count_if(F.col("after_break"), by_start))
        .groupBy("driver_id", "shift")
        .agg(
            F.min(start).alias("shift_start"),
            F.max(end).alias("shift_end"),
            *sum_columns("trip_count"),
            (F.sum("busy_micros") / (MINUTE // MICROSECOND)).alias("busy_minutes"),
            *sum_columns("total_revenue"),
        )
        .drop("shift")
    )


def concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and distinct drivers per vehicle type, sampled at every five-minute boundary."""
    first_sample_time = floor_time(
        F.col("start_time") + interval(WINDOW - MICROSECOND), WINDOW
    )
    last_index = count_whole_intervals(
        F.col("first_mark"), F.col("end_time") - interval(MICROSECOND), WINDOW
    )
    return (
        read_trips_with_vehicle_type(spark, data_dir)
        .withColumn("first_mark", first_sample_time)
        .filter(F.col("first_mark") < F.col("end_time"))
        .withColumn(
            "mark", F.explode(F.sequence(F.lit(0), last_index, F.lit(_MARKS_PER_ROW)))
        )
        .withColumn(
            "mark",
            F.explode(
                F.sequence(
                    "mark", F.least(F.col("mark") + _MARKS_PER_ROW - 1, last_index)
                )
            ),
        )
        .groupBy(
            "vehicle_type",
            (F.col("first_mark") + interval(WINDOW) * F.col("mark")).alias("mark_time"),
        )
        .agg(
            F.count("*").alias("active_trips"),
            F.count_distinct("driver_id").alias("active_drivers"),
        )
    )
