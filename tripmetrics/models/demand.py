"""Forecast hourly demand per start location one week ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import or_zero
from tripmetrics.functions.times import HOUR, at, interval, count_whole_intervals
from tripmetrics.models.holdout import get_training_bounds
from tripmetrics.session import materialize
from tripmetrics.sources import datasets

HOURS_PER_WEEK = 168

# Prior strength: at this many expected trips, a location's own history for an hour of the week has the
# same weight as the citywide pattern.
PRIOR_TRIPS = 30.0


def region_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per location and hour of the holdout week.

    The forecast uses only earlier trips. It is the location's share of trips times the citywide mean for that
    hour of the week, adjusted towards the location's own history for that hour with a weight that grows with volume.
    """
    trips = datasets.read(spark, data_dir, "trips")
    train_start, holdout_start = get_training_bounds(trips)
    train_hours = (holdout_start - train_start) // HOUR
    hour_offset = (
        count_whole_intervals(at(train_start), F.col("start_time"), HOUR) - train_hours
    )
    hour_of_week = F.pmod(hour_offset, HOURS_PER_WEEK).cast("int")
    counts = materialize(
        trips.dropna(subset=["start_location_id", "start_time"])
        .groupBy(
            F.col("start_location_id").alias("location_id"), hour_of_week.alias("slot")
        )
        .agg(
            F.count_if(hour_offset < 0).alias("past_trips"),
            F.count_if(hour_offset >= 0).alias("actual_trips"),
        )
    )

    city_counts = dict(counts.groupBy("slot").sum("past_trips").collect())
    city_total = max(sum(city_counts.values()), 1)
    slot_occurrences = [
        max(train_hours + slot, 0) // HOURS_PER_WEEK for slot in range(HOURS_PER_WEEK)
    ]
    # Smooth with a pseudocount of one trip at the citywide mean rate so that hours without history stay positive.
    hours_per_trip = max(train_hours, 1) / city_total
    city_rates = [
        (city_counts.get(slot, 0) + 1) / (occurrences + hours_per_trip)
        for slot, occurrences in enumerate(slot_occurrences)
    ]

    baseline = F.col("location_trips") / city_total * F.col("city_rate")
    location_factor = (or_zero("past_trips") + PRIOR_TRIPS) / (
        baseline * F.get(F.lit(slot_occurrences), "slot") + PRIOR_TRIPS
    )
    return (
        counts.groupBy("location_id")
        .agg(F.sum("past_trips").alias("location_trips"))
        .filter("location_trips > 0")
        .select("*", F.posexplode(F.lit(city_rates)).alias("slot", "city_rate"))
        .join(counts, ["location_id", "slot"], "left")
        .select(
            "location_id",
            (at(holdout_start) + interval(HOUR) * F.col("slot")).alias("hour_start"),
            or_zero("actual_trips"),
            (baseline * location_factor).alias("forecast_trips"),
        )
    )
