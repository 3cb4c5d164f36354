"""Build the vehicle type lookup table, enrich trips with it, and report missing or changed vehicle types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import fill_missing_id, start_region
from tripmetrics.functions.metrics import (
    MEASURES,
    ADDITIVE_METRICS,
    sum_columns,
    metered,
    metric_columns,
    sum_trips,
    trip_count,
)
from tripmetrics.operators.enrichment import (
    get_current_vehicle_types,
    with_vehicle_type,
)
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.operators.running import running
from tripmetrics.sources import datasets
from tripmetrics.sources.tables import save


def read_trips_with_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip file and add ``vehicle_type`` and ``driver_listed`` to each trip."""
    vehicle_types = get_current_vehicle_types(datasets.read(spark, data_dir, "drivers"))
    return with_vehicle_type(datasets.read(spark, data_dir, "trips"), vehicle_types)


def current_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table: each driver's last row, with row and distinct vehicle type counts."""
    drivers = (
        datasets.read(spark, data_dir, "drivers")
        .filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.max_by("vehicle_type", "row_no").alias("vehicle_type"),
            F.max("row_no").alias("row_no"),
            F.count("*").alias("row_count"),
            F.count_distinct("vehicle_type").alias("type_count"),
        )
        .withColumn("vehicle_type", fill_missing_id("vehicle_type"))
    )
    return save(drivers, output_dir, "current_drivers")


def trips_with_vehicle_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every trip with its driver's vehicle type and its start region."""
    enriched = read_trips_with_vehicle_type(spark, data_dir).select(
        "trip_id",
        "driver_id",
        "passenger_id",
        "start_time",
        *MEASURES,
        "vehicle_type",
        "driver_listed",
        start_region()
    )
    return save(enriched, output_dir, "enriched_trips")


def unmatched_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers whose trips have no vehicle type, with the reason and the affected trip count and revenue."""
    return (
        datasets.read(spark, data_dir, "trips")
        .filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            trip_count(),
            F.sum(metered("price")).alias("total_revenue"),
            F.min("start_time").alias("first_trip"),
            F.max("start_time").alias("last_trip"),
        )
        .join(
            get_current_vehicle_types(datasets.read(spark, data_dir, "drivers")),
            "driver_id",
            "left",
        )
        .filter(F.col("vehicle_type").isNull())
        .withColumn(
            "reason", F.when(F.col("driver_listed"), "no_type").otherwise("unlisted")
        )
        .select(
            "driver_id",
            "reason",
            "trip_count",
            "total_revenue",
            "first_trip",
            "last_trip",
        )
    )


def vehicle_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by the driver's vehicle type at trip time and their current type in the lookup table.

    Most trips start after their driver's latest change or before the earliest, and are resolved by a single
    lookup join. Only those in between need an as-of join with the driver's history.
    """
    drivers = datasets.read(spark, data_dir, "drivers").filter(
        F.col("driver_id").isNotNull()
    )
    change = F.when(
        F.col("updated_at").isNotNull(),
        F.struct("updated_at", "row_no", "vehicle_type"),
    )
    latest_change = F.max(change)
    driver_summaries = drivers.groupBy("driver_id").agg(
        F.max_by("vehicle_type", "row_no").alias("current_type"),
        F.min("updated_at").alias("first_change"),
        latest_change.updated_at.alias("last_change"),
        latest_change.vehicle_type.alias("last_type"),
    )

    start_time = F.col("start_time")
    is_between_changes = (start_time >= F.col("first_change")) & (
        start_time < F.col("last_change")
    )
    trip_totals = (
        lookup_join(
            datasets.read(spark, data_dir, "trips"), driver_summaries, ["driver_id"]
        )
        .groupBy(
            "current_type",
            F.when(start_time >= F.col("last_change"), F.col("last_type")).alias(
                "settled_type"
            ),
            F.when(is_between_changes, F.col("driver_id")).alias("driver_id"),
            F.when(is_between_changes, start_time).alias("time"),
        )
        .agg(*sum_trips())
    )
    history = drivers.filter(change.isNotNull()).select(
        "driver_id", F.col("updated_at").alias("time"), change.alias("change")
    )
    is_trip = F.col("trip_count").isNotNull()
    timeline = trip_totals.unionByName(history, allowMissingColumns=True)
    return (
        running(timeline, ["driver_id"], ["time", is_trip], maxima=["change"])
        .filter(is_trip)
        .withColumn(
            "type_at_trip", F.coalesce("settled_type", "running_change.vehicle_type")
        )
        .groupBy(fill_missing_id("type_at_trip"), fill_missing_id("current_type"))
        .agg(*sum_columns(*ADDITIVE_METRICS))
        .select("type_at_trip", "current_type", *metric_columns())
    )
