"""Predict trip durations.

The model is a ridge regression on log duration, so vehicle type, hourly traffic and the start and end locations
act as multipliers on the distance-based duration. Feature hashing handles unseen categories.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import is_positive
from tripmetrics.functions.times import at
from tripmetrics.models.fares import MAX_TRIP_DURATION_MIN
from tripmetrics.models.holdout import get_training_bounds
from tripmetrics.operators.enrichment import (
    get_current_vehicle_types,
    with_vehicle_type,
)
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type
from tripmetrics.session import resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Location
from tripmetrics.sources.tables import empty_dataframe

_CATEGORIES = ["vehicle_type", "traffic_slot", "start_location_id", "end_location_id"]
_NUM_HASH_FEATURES = 1024


def _with_features(trips: DataFrame) -> DataFrame:
    log_km = F.log("distance_km")
    traffic_slot = F.hour("start_time") + F.when(
        F.weekday("start_time") >= 5, 24
    ).otherwise(0)
    return trips.withColumns(
        {
            "log_km": log_km,
            "log1p_km": F.log1p("distance_km"),
            "traffic_slot": traffic_slot,
        }
    )


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit the model in a single pass over trips with a vehicle type and a positive distance and duration."""
    stages = [
        FeatureHasher(
            inputCols=_CATEGORIES,
            categoricalCols=_CATEGORIES,
            outputCol="hashed",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(
            inputCols=["log_km", "log1p_km", "hashed"], outputCol="features"
        ),
        GeneralizedLinearRegression(labelCol="log_minutes", regParam=0.005),
    ]
    return Pipeline(stages=stages).fit(
        _with_features(trips).withColumn("log_minutes", F.log("duration_min"))
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_min`` to trips with a vehicle type and a positive distance."""
    predicted = F.least(F.exp("prediction"), F.lit(float(MAX_TRIP_DURATION_MIN)))
    return model.transform(_with_features(trips)).select(
        *trips.columns, predicted.alias("predicted_min")
    )


def load_duration_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model saved by ``trip_duration_model``."""
    model_root = Location(spark, output_dir) / "duration_model"
    if not model_root.names():
        raise FileNotFoundError(f"no model has been saved to {model_root.path}")
    return PipelineModel.load((model_root / model_root.names()[-1]).path)


def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on trips before the holdout week, save the model, and predict durations for the holdout trips.

    Raises ``ValueError`` if there are trips to predict but no training data.
    """
    trips = datasets.read(spark, data_dir, "trips")
    _, holdout_start = get_training_bounds(trips)
    is_training = F.col("start_time") < at(holdout_start)
    valid_trips = trips.filter(
        is_positive("distance_km")
        & is_positive("duration_min")
        & (F.col("duration_min") <= MAX_TRIP_DURATION_MIN)
    )
    enriched_trips = with_vehicle_type(
        valid_trips,
        get_current_vehicle_types(datasets.read(spark, data_dir, "drivers")),
    )
    training = enriched_trips.filter(is_training)
    holdout = enriched_trips.filter(~is_training)
    if valid_trips.filter(is_training).isEmpty():
        if not valid_trips.filter(~is_training).isEmpty():
            raise ValueError(
                f"there is no timed trip before {holdout_start:%Y-%m-%d} to learn durations from"
            )
        return empty_dataframe(
            spark, "trip_id bigint, duration_min double, predicted_min double"
        )

    model = fit_duration_model(training)
    model_root = (
        Location(spark, resolve_output_dir(spark, output_dir)) / "duration_model"
    )
    with model_root.staged(
        f"{int(max(model_root.names(), default=-1)) + 1:010d}"
    ) as staging_dir:
        model.save(staging_dir.path)
    return predict_durations(model, holdout).select(
        "trip_id", "duration_min", "predicted_min"
    )


def score_trip_durations(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict the duration of every trip with a start time and a positive distance, using the latest saved model."""
    trips = read_trips_with_vehicle_type(spark, data_dir).filter(
        is_positive("distance_km") & F.isnotnull("start_time")
    )
    return predict_durations(load_duration_model(spark, model_dir), trips).select(
        "trip_id", "predicted_min"
    )
