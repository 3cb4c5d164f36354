"""Approximate reports based on sketches, whose size is bounded regardless of input cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import fill_missing_id, start_region
from tripmetrics.functions.metrics import (
    MEASURES,
    build_hll_sketch,
    is_finite,
    trip_count,
)
from tripmetrics.operators.enrichment import TRIP_ID_COLUMNS
from tripmetrics.operators.frequent import find_frequent_values
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type
from tripmetrics.sources import datasets
from tripmetrics.sources.tables import save

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct driver and passenger counts and the exact trip count per day and region."""
    return (
        datasets.read(spark, data_dir, "trips")
        .filter(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("trip_date"), start_region())
        .agg(
            trip_count(),
            F.hll_sketch_estimate(build_hll_sketch("driver_id")).alias(
                "active_drivers"
            ),
            F.hll_sketch_estimate(build_hll_sketch("passenger_id")).alias(
                "active_passengers"
            ),
        )
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of each measure's finite values per vehicle type."""
    summaries = []
    for name in MEASURES:
        value = F.when(is_finite(name), F.col(name))
        percentiles = F.percentile_approx(
            value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(value).alias("value_count"),
                percentiles.alias("found"),
            )
        )
    return (
        read_trips_with_vehicle_type(spark, data_dir)
        .groupBy("vehicle_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("vehicle_type", F.inline("summaries"))
        .filter("value_count > 0")
        .withColumns({name: F.col("found")[i] for i, name in enumerate(PERCENTILES)})
        .drop("found")
    )


def estimate_distinct_passengers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and lifetime distinct passengers from one ``riders`` sketch per vehicle type and day."""
    by_day = Window.partitionBy("vehicle_type").orderBy(F.unix_date("trip_date"))
    frame_starts = {
        "passengers_1d": 0,
        "passengers_7d": -6,
        "passengers_to_date": Window.unboundedPreceding,
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("riders").over(by_day.rangeBetween(frame_start, 0))
        ).alias(name)
        for name, frame_start in frame_starts.items()
    ]
    return daily_sketches.select("vehicle_type", "trip_date", *estimates)


def rolling_distinct_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HLL sketches of passengers per vehicle type, and merge them to estimate rolling distinct counts."""
    daily_sketches = (
        read_trips_with_vehicle_type(spark, data_dir)
        .dropna(subset=["passenger_id", "start_time"])
        .groupBy("vehicle_type", F.to_date("start_time").alias("trip_date"))
        .agg(build_hll_sketch("passenger_id").alias("riders"))
    )
    return estimate_distinct_passengers(
        save(daily_sketches, output_dir, "daily_rider_sketches")
    )


def heavy_hitter_entities(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among drivers, passengers and regions without keeping a count for every id.

    The result includes every entity with at least ``share`` of the trips, and none with less than half of that.
    """
    ids = {
        kind: fill_missing_id(column)
        for kind, column in TRIP_ID_COLUMNS.items()
        if kind != "vehicle_type"
    }
    heavy_hitters = find_frequent_values(
        datasets.read(spark, data_dir, "trips"), ids, 0.75 * share, error=0.2 * share
    )
    return heavy_hitters.drop("share").toDF(
        "entity_type", "entity_id", "estimated_trips"
    )
