"""Graph analytics on locations linked by trips, and on drivers and passengers linked by repeated rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import is_positive
from tripmetrics.operators.graphs import connected_components, page_rank, shortest_paths
from tripmetrics.operators.lookup import lookup_join
from tripmetrics.sources import datasets


def _read_trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        datasets.read(spark, data_dir, "trips")
        .select(
            F.col("start_location_id").alias("source"),
            F.col("end_location_id").alias("target"),
            "duration_min",
        )
        .dropna(subset=["source", "target"])
    )


def region_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each location, with edges weighted by trip count."""
    edges = (
        _read_trip_edges(spark, data_dir)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).toDF("location_id", "score")


def region_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected locations, with mean trip duration as edge cost."""
    edges = (
        _read_trip_edges(spark, data_dir)
        .filter((F.col("source") != F.col("target")) & is_positive("duration_min"))
        .groupBy("source", "target")
        .agg(F.avg("duration_min").alias("cost"))
    )
    return shortest_paths(edges).toDF(
        "origin_id", "destination_id", "best_minutes", "direct_minutes"
    )


def regular_rider_groups(
    spark: SparkSession, data_dir: str, min_trips: int = 5
) -> DataFrame:
    """Find connected components of drivers and passengers linked by repeated rides, keyed by minimum driver id."""
    # Prefix node ids so that a driver and a passenger with the same id do not collide.
    edges = (
        datasets.read(spark, data_dir, "trips")
        .dropna(subset=["driver_id", "passenger_id"])
        .groupBy("driver_id", "passenger_id")
        .agg(F.count_distinct("trip_id").alias("trips"))
        .filter(F.col("trips") >= min_trips)
        .select(
            F.concat(F.lit("d"), "driver_id").alias("source"),
            F.concat(F.lit("p"), "passenger_id").alias("target"),
        )
    )
    is_driver = F.col("node").startswith("d")
    members = connected_components(edges).withColumn(
        "entity_id", F.substr("node", F.lit(2))
    )
    groups = members.groupBy("component").agg(
        F.min(F.when(is_driver, F.col("entity_id"))).alias("group_id"),
        F.count_if(is_driver).alias("group_drivers"),
        F.count_if(~is_driver).alias("group_passengers"),
    )
    return lookup_join(members, groups, ["component"], "inner").select(
        F.when(is_driver, "driver").otherwise("passenger").alias("entity_type"),
        "entity_id",
        "group_id",
        "group_drivers",
        "group_passengers",
    )
