"""Passenger cohort retention and revenue ranking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import sum_finite_revenue, trip_count
from tripmetrics.operators.running import running
from tripmetrics.sources import datasets


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per cohort, grouping passengers by the week of their first trip."""
    week_start = F.date_sub(F.to_date("start_time"), F.weekday("start_time"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        datasets.read(spark, data_dir, "trips")
        .dropna(subset=["passenger_id", "start_time"])
        .select("passenger_id", week_start.alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("passenger_id"))
        )
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_passengers"))
        .withColumn(
            "cohort_size",
            F.max("active_passengers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_passengers") / F.col("cohort_size"))
    )


def passenger_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all passengers by revenue, with the cumulative share of total revenue at each rank."""
    per_passenger = (
        datasets.read(spark, data_dir, "trips")
        .filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(trip_count(), sum_finite_revenue())
        .withColumn("passengers", F.lit(1))
    )
    ranked = running(
        per_passenger,
        [],
        [F.desc("total_revenue"), "passenger_id"],
        sums=["passengers", "total_revenue"],
    )
    return ranked.select(
        "passenger_id",
        "trip_count",
        "total_revenue",
        F.col("running_passengers").alias("place"),
        F.try_divide("running_total_revenue", "overall_total_revenue").alias(
            "cumulative_share"
        ),
    )
