"""Regional demand reports: time series, weekly profiles, spikes, origin-destination flows and top drivers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import fill_missing_id, start_region
from tripmetrics.functions.metrics import (
    sum_finite_revenue,
    is_finite,
    metric_columns,
    sum_trips,
    trip_count,
)
from tripmetrics.functions.times import (
    EPOCH,
    HOUR,
    at,
    floor_time,
    interval,
    period_start,
    count_whole_intervals,
)
from tripmetrics.operators.running import running, weighted_percentile
from tripmetrics.sources import datasets

BASELINE_DAYS = 7
SPIKE_FACTOR = 4
SPIKE_MIN_TRIPS = 5


def _aggregate_hourly_demand(trips: DataFrame) -> DataFrame:
    hour_start = period_start("start_time", HOUR).alias("hour_start")
    return trips.groupBy(start_region(), hour_start).agg(
        trip_count(), sum_finite_revenue()
    )


def region_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series per region, with a 24-hour rolling sum and 24-hour lag of the trip count."""
    trips = datasets.read(spark, data_dir, "trips")
    first_hour, last_hour = (
        floor_time(at(bound), HOUR)
        for bound in datasets.get_time_bounds(trips) or (EPOCH, EPOCH)
    )
    by_hour = Window.partitionBy("h3_region").orderBy("hour_start")

    # Explode each hour with trips to fill the gap after it. A region's first row also fills the leading gap.
    hour = F.col("hour_start")
    start_offset = F.when(
        F.lag(hour).over(by_hour).isNull(),
        count_whole_intervals(hour, first_hour, HOUR),
    ).otherwise(0)
    end_offset = F.coalesce(
        count_whole_intervals(hour, F.lead(hour).over(by_hour), HOUR) - 1,
        count_whole_intervals(hour, last_hour, HOUR),
    )
    series = (
        _aggregate_hourly_demand(trips)
        .withColumns({"back": start_offset, "forth": end_offset})
        .withColumn("shift", F.explode(F.sequence("back", "forth")))
        .select(
            "h3_region",
            (hour + interval(HOUR) * F.col("shift")).alias("hour_start"),
            *[
                F.expr(f"if(shift = 0, {name}, 0) AS {name}")
                for name in ("trip_count", "total_revenue")
            ],
        )
    )
    return series.withColumns(
        {
            "trips_24h": F.sum("trip_count").over(by_hour.rowsBetween(-23, 0)),
            "trips_day_before": F.lag("trip_count", 24).over(by_hour),
        }
    )


def region_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's demand and exact median trip duration by weekday (1 is Monday) and hour of day."""
    group_keys = ["h3_region", "weekday", "hour_of_day"]
    duration = F.when(is_finite("duration_min"), F.col("duration_min"))
    histogram = (
        datasets.read(spark, data_dir, "trips")
        .filter(F.col("start_time").isNotNull())
        .groupBy(
            start_region(),
            (F.weekday("start_time") + 1).alias("weekday"),
            F.hour("start_time").alias("hour_of_day"),
            duration.alias("duration"),
        )
        .agg(trip_count(), F.count(duration).alias("timed"))
    )
    median_low, median_high = (
        weighted_percentile("duration", "timed", 0.5, is_upper)
        for is_upper in (False, True)
    )
    return (
        running(histogram, group_keys, ["duration"], sums=["timed"])
        .groupBy(group_keys)
        .agg(
            F.sum("trip_count").alias("trip_count"),
            (median_low / 2 + median_high / 2).alias("median_duration"),
        )
        .withColumn(
            "region_share",
            F.col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("h3_region")),
        )
        .select(*group_keys, "trip_count", "region_share", "median_duration")
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a region's trip count exceeds four times its mean for that hour over the previous seven days.

    Days before the dataset begins are excluded from the baseline, and its first day is never flagged.
    """
    trips = datasets.read(spark, data_dir, "trips")
    min_start_time, _ = datasets.get_time_bounds(trips) or (EPOCH, EPOCH)
    same_hour = Window.partitionBy("h3_region", F.hour("hour_start")).orderBy("day")
    baseline_trips = F.coalesce(
        F.sum("trip_count").over(same_hour.rangeBetween(-BASELINE_DAYS, -1)), F.lit(0)
    )
    baseline_days = F.least("day", F.lit(BASELINE_DAYS))
    count = F.col("trip_count")
    return (
        _aggregate_hourly_demand(trips)
        .withColumn("day", F.datediff("hour_start", F.lit(min_start_time.date())))
        .withColumn("recent", baseline_trips)
        .filter(
            (count >= SPIKE_MIN_TRIPS)
            & (count * baseline_days > SPIKE_FACTOR * F.col("recent"))
        )
        .select(
            "h3_region",
            "hour_start",
            "trip_count",
            F.try_divide("recent", baseline_days).alias("baseline"),
        )
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per origin-destination pair, with its share of the origin's trips and its net flow."""
    origin = F.col("origin")
    destination = F.col("destination")
    count = F.col("trip_count")
    pair_total = F.sum(count).over(
        Window.partitionBy(
            F.least(origin, destination), F.greatest(origin, destination)
        )
    )
    reverse_count = F.when(origin == destination, count).otherwise(pair_total - count)
    return (
        datasets.read(spark, data_dir, "trips")
        .groupBy(
            fill_missing_id("start_location_id").alias("origin"),
            fill_missing_id("end_location_id").alias("destination"),
        )
        .agg(*sum_trips())
        .select(
            origin,
            destination,
            *metric_columns(),
            (count / F.sum(count).over(Window.partitionBy(origin))).alias(
                "origin_share"
            ),
            (count - reverse_count).alias("net_trips"),
        )
    )


def top_drivers_per_region(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` drivers by revenue in each start region.

    Spark applies the per-region limit in each task before the shuffle, so a skewed region is not a bottleneck.
    """
    by_revenue = Window.partitionBy("h3_region").orderBy(
        F.desc("total_revenue"), "driver_id"
    )
    return (
        datasets.read(spark, data_dir, "trips")
        .filter(F.col("driver_id").isNotNull())
        .groupBy(start_region(), "driver_id")
        .agg(trip_count(), sum_finite_revenue())
        .withColumn("place", F.row_number().over(by_revenue))
        .filter(F.col("place") <= places)
        .select("h3_region", "place", "driver_id", "trip_count", "total_revenue")
    )
