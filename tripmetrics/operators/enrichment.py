"""Enrich trips with their vehicle type and aggregate them by the four entity types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, fill_missing_id
from tripmetrics.functions.metrics import ADDITIVE_METRICS, sum_columns, sum_trips
from tripmetrics.operators.lookup import lookup_join

# The trip column that holds each entity type's id.
TRIP_ID_COLUMNS = {
    "driver": "driver_id",
    "passenger": "passenger_id",
    "vehicle_type": "vehicle_type",
    "h3": "start_location_id",
}


def get_latest_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the latest ``value_col`` (by ``row_no``) for each non-null ``key_col``, even if that value is null."""
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.max_by(value_col, "row_no").alias(value_col))
    )


def get_current_vehicle_types(drivers: DataFrame) -> DataFrame:
    """Return each driver's current vehicle type.

    After a join, ``driver_listed`` distinguishes a null vehicle type from an unmatched driver.
    """
    return get_latest_per_key(drivers, "driver_id", "vehicle_type").withColumn(
        "driver_listed", F.lit(True)
    )


def with_vehicle_type(trips: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Add ``vehicle_type`` and ``driver_listed`` to every trip from the output of ``get_current_vehicle_types``."""
    return lookup_join(trips, vehicle_types, ["driver_id"]).withColumns(
        {
            "vehicle_type": fill_missing_id("vehicle_type"),
            "driver_listed": F.col("driver_listed").isNotNull(),
        }
    )


def join_vehicle_type(driver_totals: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``vehicle_type`` to rows that are already aggregated per driver and therefore have no hot keys."""
    joined = driver_totals.join(get_current_vehicle_types(drivers), "driver_id", "left")
    return joined.withColumn("vehicle_type", fill_missing_id("vehicle_type"))


def entity_struct(entity_type: Column, entity_id: Column) -> Column:
    """Build a struct of ``entity_type`` and ``entity_id``."""
    return F.struct(entity_type.alias("entity_type"), entity_id.alias("entity_id"))


def trip_entities() -> Column:
    """Build an array of a trip's four entities for use with ``inline``. Requires a ``vehicle_type`` column."""
    return F.array(
        *[
            entity_struct(F.lit(entity_type), fill_missing_id(column))
            for entity_type, column in TRIP_ID_COLUMNS.items()
        ]
    )


def aggregate_entity_totals(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute the ``ADDITIVE_METRICS`` and earliest ``start_time`` per entity in a single scan of the trips.

    Vehicle type totals are rolled up from driver totals to avoid a trip-level join.
    """
    direct_entities = [
        entity_struct(F.lit(entity_type), F.col(column).cast("string"))
        for entity_type, column in TRIP_ID_COLUMNS.items()
        if entity_type != "vehicle_type"
    ]
    earliest_start = F.min("start_time").alias("start_time")
    totals = (
        trips.select("*", F.inline(F.array(*direct_entities)))
        .groupBy(ENTITY_KEY)
        .agg(*sum_trips(), earliest_start)
    )

    vehicle_types = get_current_vehicle_types(drivers).select(
        F.lit("driver").alias("entity_type"),
        F.col("driver_id").alias("entity_id"),
        "vehicle_type",
    )
    base_entity = entity_struct(F.col("entity_type"), fill_missing_id("entity_id"))
    vehicle_entity = entity_struct(
        F.lit("vehicle_type"), fill_missing_id("vehicle_type")
    )
    rollup_entities = F.when(
        F.col("entity_type") == "driver", F.array(base_entity, vehicle_entity)
    ).otherwise(F.array(base_entity))
    return (
        totals.join(vehicle_types, ENTITY_KEY, "left")
        .select(F.inline(rollup_entities), *ADDITIVE_METRICS, "start_time")
        .groupBy(ENTITY_KEY)
        .agg(*sum_columns(*ADDITIVE_METRICS), earliest_start)
    )
