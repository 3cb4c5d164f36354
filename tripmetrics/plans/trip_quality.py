"""Trip data quality checks: column profiling, duplicates, overlaps, fare outliers and non-finite meter readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY
from tripmetrics.functions.metrics import (
    MEASURES,
    METRICS,
    ADDITIVE_METRICS,
    sum_columns,
    derive_total_duration,
    is_finite,
    is_positive,
    metric_columns,
    or_zero,
    sum_trips,
)
from tripmetrics.operators.enrichment import trip_entities
from tripmetrics.operators.lookup import find_hot_keys, lookup_join
from tripmetrics.operators.running import running, weighted_percentile
from tripmetrics.plans.vehicles import read_trips_with_vehicle_type
from tripmetrics.session import run_concurrently, materialize, resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.tables import empty_dataframe, save
from tripmetrics.stores.catalog import load

# The file doesn't record which version of a trip is newer, so deduplication keeps the maximum by these columns.
VERSION_ORDER = [
    "price",
    "driver_id",
    "passenger_id",
    "start_location_id",
    "end_location_id",
    "start_time",
    "end_time",
    "duration_min",
    "distance_km",
    "rider_note",
]

IQR_MULTIPLIER = 3
PRICE_TOLERANCE = 0.005

# Profiling unpivots all columns into one value field per type family. Other types are profiled as strings.
_VALUE_FIELD_TYPES = {
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
    "text": "string",
}
_VALUE_FIELD_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "float": "real",
    "double": "real",
    "timestamp_ntz": "time",
}


def _unpivot_struct(position: int, name: str, kind: str) -> Column:
    target_field = _VALUE_FIELD_BY_TYPE.get(kind, "text")
    value_fields = [
        (F.col(f"`{name}`") if field == target_field else F.lit(None))
        .cast(field_type)
        .alias(field)
        for field, field_type in _VALUE_FIELD_TYPES.items()
    ]
    return F.struct(F.lit(position).alias("position"), *value_fields)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, NaN, negative, blank and distinct counts for each column in a single scan."""
    is_null = F.coalesce(
        *[F.when(F.col(field).isNotNull(), True) for field in _VALUE_FIELD_TYPES]
    ).isNull()
    count_conditions = {
        "row_count": F.lit(True),
        "null_count": is_null,
        "nan_count": F.isnan("real"),
        "negative_count": (F.col("whole") < 0) | (F.col("real") < 0),
        "blank_count": F.trim("text") == "",
    }
    value_structs = F.array(
        *[
            _unpivot_struct(position, name, dtype)
            for position, (name, dtype) in enumerate(df.dtypes)
        ]
    )
    profile = (
        df.select(F.inline(value_structs))
        .groupBy("position", *_VALUE_FIELD_TYPES)
        .count()
        .groupBy("position")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    column_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    )
    counts = [or_zero(name) for name in [*count_conditions, "distinct_count"]]
    return column_names.join(profile, "position", "left").select("column_name", *counts)


def trip_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the trip file before it is published."""
    return profile_columns(datasets.read(spark, data_dir, "trips"))


def _version_struct(columns: list[str]) -> Column:
    """Build a sortable struct of all columns except ``trip_id``, with the ``VERSION_ORDER`` columns first."""
    ordered_cols = [name for name in VERSION_ORDER if name in columns]
    extra_cols = [name for name in columns if name not in ("trip_id", *ordered_cols)]
    return F.struct(*[f"`{name}`" for name in ordered_cols + extra_cols])


def dedupe_trip_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per trip with its copy and version counts, and write the rejected versions separately.

    Duplicates are detected from the id column alone, so only their rows are compared column by column.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    trips = datasets.read(spark, data_dir, "trips")
    version = _version_struct(trips.columns)
    duplicate_ids = materialize(
        trips.groupBy("trip_id").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    trips = lookup_join(trips, duplicate_ids, ["trip_id"])

    versions = materialize(trips.filter(F.col("copies").isNotNull()).distinct())
    deduplicated = materialize(
        versions.groupBy("trip_id", "copies")
        .agg(F.max(version).alias("kept"), F.count("*").alias("versions"))
        .select("trip_id", "kept.*", "copies", "versions")
    )
    one = F.lit(1).cast("bigint")
    unique_trips = trips.filter(F.col("copies").isNull()).withColumns(
        {"copies": one, "versions": one}
    )
    rejected_versions = versions.drop("copies").subtract(
        deduplicated.to(versions.schema).drop("copies")
    )
    run_concurrently(
        spark,
        lambda: save(
            unique_trips.unionByName(deduplicated), output_dir, "cleaned_trips"
        ),
        lambda: save(rejected_versions, output_dir, "conflicting_trips"),
    )
    return load(spark, output_dir, "cleaned_trips")


def _find_overlap_candidates(trips: DataFrame) -> DataFrame:
    """Return the distinct trips that may overlap another by the same driver. Other trips don't affect the counts.

    A single shuffle by driver drops both duplicates and non-overlapping trips. Hot keys (drivers with too many trips
    for one task) are only deduplicated.
    """
    is_hot_key = F.xxhash64("driver_id").isin(*find_hot_keys(trips, ["driver_id"]))
    driver_window = Window.partitionBy("driver_id").orderBy(
        "start_time", "end_time", "trip_id"
    )
    is_duplicate = F.least(
        *[
            F.col(name).eqNullSafe(F.lag(name).over(driver_window))
            for name in trips.columns
        ]
    )
    max_previous_end = F.max("end_time").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.lead("start_time").over(driver_window)
    overlapping = (
        trips.filter(~is_hot_key)
        .withColumn("is_copy", is_duplicate)
        .filter("NOT is_copy")
        .withColumn(
            "has_overlap",
            (F.col("start_time") < max_previous_end) | (next_start < F.col("end_time")),
        )
        .filter("has_overlap")
        .select(trips.columns)
    )
    # Materialize because range partitioning reads its input twice, once for sampling.
    return materialize(overlapping.unionByName(trips.filter(is_hot_key).distinct()))


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that overlap in time with other trips by the same driver, with their overlap counts.

    Avoids a self-join: a trip overlaps all trips that start before it ends, minus itself and those that have
    ended by the time it starts. Both terms are running counts over the driver's timeline.
    """
    trip_cols = ["trip_id", "driver_id", "start_time", "end_time"]
    timeline = (
        datasets.read(spark, data_dir, "trips")
        .filter(
            F.col("driver_id").isNotNull() & (F.col("end_time") > F.col("start_time"))
        )
        .select(trip_cols)
        .transform(_find_overlap_candidates)
        .withColumn("starts", F.explode(F.lit([1, 0])))
        .withColumn("ends", 1 - F.col("starts"))
    )
    is_start = F.col("starts") == 1
    event_time = F.when(is_start, F.col("start_time")).otherwise(F.col("end_time"))
    overlap_term = F.when(is_start, -F.col("running_ends")).otherwise(
        F.col("running_starts")
    )
    return (
        running(
            timeline, ["driver_id"], [event_time, is_start], sums=["starts", "ends"]
        )
        .groupBy(trip_cols)
        .agg((F.sum(overlap_term) - 1).alias("overlap_count"))
        .filter("overlap_count > 0")
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips priced more than three interquartile ranges above the upper quartile of their group.

    Trips are grouped by vehicle type and distance in whole kilometres. The quartiles are exact.
    """
    group_cols = ["vehicle_type", "whole_km"]
    trips = (
        read_trips_with_vehicle_type(spark, data_dir)
        .filter(is_positive("price") & is_positive("distance_km"))
        .withColumn("whole_km", F.col("distance_km") - F.col("distance_km") % 1)
    )
    price_counts = running(
        trips.groupBy(*group_cols, "price").count(),
        group_cols,
        ["price"],
        sums=["count"],
    )
    q1, q3 = (
        weighted_percentile("price", "count", quantile) for quantile in (0.25, 0.75)
    )
    upper_fences = materialize(
        price_counts.groupBy(group_cols).agg(
            (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("fence")
        )
    )
    return (
        lookup_join(trips, upper_fences, group_cols, "inner")
        .filter(F.col("price") > F.col("fence") + PRICE_TOLERANCE)
        .select("trip_id", "vehicle_type", "distance_km", "price", "fence")
    )


def spoiled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities with corrupted lifetime metrics, with their first fault time and corrected metrics.

    A single NaN or infinite meter reading permanently corrupts a lifetime total. Metrics are recomputed from the
    history in ``stored_totals`` plus the trip file, treating such readings as 0. A total already corrupted in that
    history cannot be recomputed: it is null, and the entity is not ``restorable``.
    """
    is_faulty = ~F.least(*[is_finite(f"float({name})") for name in MEASURES])
    trip_totals = (
        read_trips_with_vehicle_type(spark, data_dir)
        .select("*", F.inline(trip_entities()))
        .groupBy(ENTITY_KEY)
        .agg(
            F.count_if(is_faulty).alias("faulty_trips"),
            F.min(F.when(is_faulty, F.col("start_time"))).alias("first_fault"),
            *sum_trips(finite_only=True),
        )
    )
    stored = datasets.read_if_present(spark, data_dir, "stored_totals")
    stored = (
        empty_dataframe(spark, datasets.to_ddl(datasets.SCHEMAS["stored_totals"]))
        if stored is None
        else stored
    )
    history = stored.select(
        *ENTITY_KEY,
        F.lit(0).alias("faulty_trips"),
        *map(or_zero, METRICS),
        derive_total_duration(),
    )
    return (
        trip_totals.unionByName(history, allowMissingColumns=True)
        .groupBy(ENTITY_KEY)
        .agg(
            *sum_columns("faulty_trips", *ADDITIVE_METRICS),
            F.min("first_fault").alias("first_fault"),
        )
        .withColumn("restorable", F.least(*map(is_finite, ADDITIVE_METRICS)))
        .filter("faulty_trips > 0 OR NOT restorable")
        .withColumns(
            {name: F.when(is_finite(name), F.col(name)) for name in ADDITIVE_METRICS}
        )
        .select(
            *ENTITY_KEY, "faulty_trips", "first_fault", *metric_columns(), "restorable"
        )
    )
