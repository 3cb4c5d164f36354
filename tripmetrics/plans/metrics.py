"""Trip metrics by vehicle type, rider plan, region and period."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, fill_missing_id, start_region
from tripmetrics.functions.metrics import (
    ADDITIVE_METRICS,
    sum_columns,
    metric_columns,
    sum_trips,
)
from tripmetrics.functions.times import DAY, HOUR, WINDOW, at, interval, period_start
from tripmetrics.operators.enrichment import (
    trip_entities,
    join_vehicle_type,
    get_latest_per_key,
)
from tripmetrics.operators.messages import decode_aggregated, is_accepted
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type
from tripmetrics.session import resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Location
from tripmetrics.sources.logs import open_log
from tripmetrics.sources.tables import overwrite_partitions, save


def metrics_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: trip count, average duration, distance, revenue and earliest start per vehicle type."""
    min_start_time = F.min("start_time").alias("start_time")
    per_driver = (
        datasets.read(spark, data_dir, "trips")
        .groupBy("driver_id")
        .agg(*sum_trips(), min_start_time)
    )
    return (
        join_vehicle_type(per_driver, datasets.read(spark, data_dir, "drivers"))
        .groupBy("vehicle_type")
        .agg(*sum_columns(*ADDITIVE_METRICS), min_start_time)
        .select("vehicle_type", *metric_columns(), "start_time")
    )


def event_time_window_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the aggregated layer with five-minute metrics for all four entity types, windowed by trip start."""
    window_metrics = (
        read_trips_with_vehicle_type(spark, data_dir)
        .select("*", F.inline(trip_entities()))
        .groupBy(*ENTITY_KEY, period_start("start_time", WINDOW).alias("window_start"))
        .agg(*sum_trips(), F.min("start_time").alias("start_time"))
        .withColumn("window_end", F.col("window_start") + interval(WINDOW))
        .select(
            *ENTITY_KEY, "window_start", "window_end", *metric_columns(), "start_time"
        )
    )
    return save(
        window_metrics, output_dir, "window_metrics", partition_by=("entity_type",)
    )


def reprocess_time_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2025, 3, 10),
    end: date = date(2025, 3, 17),
) -> DataFrame:
    """Recompute the daily driver metrics from ``start`` (inclusive) to ``end`` (exclusive).

    Only the date partitions in that range are overwritten and returned. Partitions that no longer have trips
    are cleared.
    """
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    lower, upper = (at(datetime.combine(day, time.min)) for day in (start, end))
    daily = (
        datasets.read(spark, data_dir, "trips")
        .filter((F.col("start_time") >= lower) & (F.col("start_time") < upper))
        .groupBy(
            F.to_date("start_time").alias("trip_date"), fill_missing_id("driver_id")
        )
        .agg(*sum_trips())
        .select("trip_date", "driver_id", *metric_columns())
    )
    table = (
        Location(spark, resolve_output_dir(spark, output_dir)) / "daily_driver_metrics"
    )
    dates = [(start + DAY * offset).isoformat() for offset in range((end - start).days)]
    return overwrite_partitions(daily, table, "trip_date", dates).filter(
        F.col("trip_date").between(start, end - DAY)
    )


def hourly_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up window results by hour and day per entity. Daily totals are computed from the saved hourly table."""
    output_dir = resolve_output_dir(spark, output_dir)

    def write_rollup(
        df: DataFrame, time_column: str, grain: str, period_length, table_name: str
    ) -> DataFrame:
        totals = (
            df.groupBy(
                period_start(time_column, period_length).alias("period_start"),
                *ENTITY_KEY,
            )
            .agg(*sum_columns("message_count", *ADDITIVE_METRICS))
            .withColumn("grain", F.lit(grain))
            .select(
                "grain",
                "period_start",
                *ENTITY_KEY,
                "message_count",
                *metric_columns(),
                "total_duration",
            )
        )
        return save(totals, output_dir, table_name)

    results = decode_aggregated(open_log(spark, data_dir, "aggregated").read()).filter(
        is_accepted()
    )
    hourly = write_rollup(
        results.withColumn("message_count", F.lit(1)),
        "arrived_at",
        "hour",
        HOUR,
        "hourly_metrics",
    )
    daily = write_rollup(hourly, "period_start", "day", DAY, "daily_metrics")
    return hourly.unionByName(daily).drop("total_duration")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative metrics after every five-minute window in which they have trips.

    Trips are pre-aggregated per window, which limits even the busiest account to 288 rows per day.
    """
    cumulative = (
        Window.partitionBy("driver_id")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        datasets.read(spark, data_dir, "trips")
        .groupBy(
            fill_missing_id("driver_id"),
            period_start("start_time", WINDOW).alias("window_start"),
        )
        .agg(*sum_trips())
        .select(
            "driver_id",
            "window_start",
            F.col("trip_count").alias("window_trips"),
            *[F.sum(name).over(cumulative).alias(name) for name in ADDITIVE_METRICS],
        )
        .select("driver_id", "window_start", "window_trips", *metric_columns())
    )


def rider_plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics and distinct passenger counts per rider plan and vehicle type.

    Trips are pre-aggregated per passenger before the join with the large passenger dataset.
    """
    plans = get_latest_per_key(
        datasets.read(spark, data_dir, "passengers"), "passenger_id", "rider_plan"
    )
    return (
        read_trips_with_vehicle_type(spark, data_dir)
        .groupBy("passenger_id", "vehicle_type")
        .agg(*sum_trips())
        .join(plans, "passenger_id", "left")
        .groupBy(fill_missing_id("rider_plan"), "vehicle_type")
        .agg(
            F.count("passenger_id").alias("passenger_count"),
            *sum_columns(*ADDITIVE_METRICS),
        )
        .select("rider_plan", "vehicle_type", "passenger_count", *metric_columns())
    )


def region_vehicle_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by region and vehicle type, with both subtotals and the grand total; ``*`` means all values."""
    grains = F.lit(["region_vehicle", "region", "vehicle", "all"])
    return (
        read_trips_with_vehicle_type(spark, data_dir)
        .groupBy(start_region(), "vehicle_type")
        .agg(*sum_trips(finite_only=True))
        .cube("h3_region", "vehicle_type")
        .agg(
            F.grouping_id().cast("int").alias("level"), *sum_columns(*ADDITIVE_METRICS)
        )
        .select(
            F.get(grains, "level").alias("grain"),
            "h3_region",
            "vehicle_type",
            *metric_columns(),
        )
        .fillna("*", ["h3_region", "vehicle_type"])
    )
