"""Estimate the effective fare rates for each vehicle type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import is_positive, trip_count
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type

# Longer trips are treated as outliers caused by a meter left running.
MAX_TRIP_DURATION_MIN = 90
MIN_TRIPS = 30

# Distance and duration are treated as collinear if they are linearly dependent up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-11


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vehicle type's base fare, price per kilometre and price per minute by least squares.

    The fit is solved in closed form from means and covariances computed in a single aggregation.
    It is null when distance and duration are collinear.
    """
    km = "distance_km"
    minutes = "duration_min"
    price = "price"
    moments = {
        "kk": F.var_pop(km),
        "mm": F.var_pop(minutes),
        "pp": F.var_pop(price),
        "km": F.covar_pop(km, minutes),
        "kp": F.covar_pop(km, price),
        "mp": F.covar_pop(minutes, price),
        "mean_km": F.avg(km),
        "mean_minutes": F.avg(minutes),
        "mean_price": F.avg(price),
    }
    return (
        read_trips_with_vehicle_type(spark, data_dir)
        .filter(
            is_positive(km)
            & is_positive(price)
            & is_positive(minutes)
            & (F.col(minutes) <= MAX_TRIP_DURATION_MIN)
        )
        .groupBy("vehicle_type")
        .agg(trip_count(), *[moment.alias(name) for name, moment in moments.items()])
        .filter(F.col("trip_count") >= MIN_TRIPS)
        .withColumn("det", F.expr("kk * mm - km * km"))
        .withColumn(
            "det",
            F.when(
                F.col("det") > _COLLINEARITY_TOLERANCE * F.expr("kk * mm"), F.col("det")
            ),
        )
        .withColumns(
            {
                "per_km": F.expr("(kp * mm - mp * km) / det"),
                "per_minute": F.expr("(mp * kk - kp * km) / det"),
            }
        )
        .selectExpr(
            "vehicle_type",
            "trip_count",
            "mean_price - per_km * mean_km - per_minute * mean_minutes AS base_fare",
            "per_km",
            "per_minute",
            "sqrt(abs(pp - per_km * kp - per_minute * mp)) AS rmse",
        )
    )
