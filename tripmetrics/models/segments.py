"""Cluster drivers into segments with similar activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.metrics import is_positive, trip_count
from tripmetrics.session import materialize
from tripmetrics.sources import datasets

FEATURE_COLUMNS = ("trip_count", "avg_duration", "avg_price")

# A log feature with a standard deviation of at most this is constant up to floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def driver_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Segment drivers using k-means on the standardised logs of trip count, average duration and average price."""
    drivers = materialize(
        datasets.read(spark, data_dir, "trips")
        .filter(
            F.col("driver_id").isNotNull()
            & is_positive("duration_min")
            & is_positive("price")
        )
        .groupBy("driver_id")
        .agg(
            trip_count(),
            F.avg("duration_min").alias("avg_duration"),
            F.avg("price").alias("avg_price"),
        )
    )
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    stats = drivers.select(
        [F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return drivers.withColumn("segment", F.lit(0))

    points = drivers.withColumn("point", array_to_vector(F.array(*scaled_features)))
    model = KMeans(
        k=segments,
        featuresCol="point",
        predictionCol="segment",
        seed=1,
        maxIter=100,
        tol=0.01,
    ).fit(points)
    return model.transform(points).drop("point")
