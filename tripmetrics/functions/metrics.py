"""Aggregate expressions for trip metrics.

Aggregates store ``total_duration`` rather than an average so that partial results can be merged in
any order; ``metric_columns`` derives the average at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("duration_min", "distance_km", "price")
METRICS = ("trip_count", "avg_duration", "total_distance", "total_revenue")
FLOAT_METRICS = METRICS[1:]
ADDITIVE_METRICS = ("trip_count", "total_duration", "total_distance", "total_revenue")

# 2**14 registers (8 KB) give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity.
    return f"abs({name}) < double('inf')"


def _normalize_measure_sql(name: str, finite_only: bool) -> str:
    return f"if({_is_finite_sql(name) if finite_only else f'{name} IS NOT NULL'}, double(float({name})), 0D)"


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.expr(_is_finite_sql(name))


def is_positive(name: str) -> Column:
    """Check that a value is finite and greater than zero."""
    return F.expr(f"{name} > 0 AND {_is_finite_sql(name)}")


def metered(name: str, finite_only: bool = False) -> Column:
    """Round a measure to the meters' 32-bit precision and cast it to double for summing. Nulls become 0.

    With ``finite_only``, NaN and infinities also become 0, so one faulty meter cannot corrupt a total.
    """
    return F.expr(_normalize_measure_sql(name, finite_only))


def trip_count() -> Column:
    """Count the rows in a group."""
    return F.expr("count(*) AS trip_count")


def sum_finite_revenue() -> Column:
    """Sum the finite prices in a group."""
    return F.sum(metered("price", finite_only=True)).alias("total_revenue")


def sum_trips(finite_only: bool = False) -> list[Column]:
    """Aggregate a group of trips into ``ADDITIVE_METRICS``, normalizing measures as in ``metered``."""
    totals = [
        F.expr(f"sum({_normalize_measure_sql(name, finite_only)}) AS {alias}")
        for name, alias in zip(MEASURES, ADDITIVE_METRICS[1:])
    ]
    return [trip_count(), *totals]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def metric_columns() -> list[Column | str]:
    """Derive the four ``METRICS`` columns from ``ADDITIVE_METRICS``."""
    avg_duration = F.expr("try_divide(total_duration, trip_count) AS avg_duration")
    return ["trip_count", avg_duration, "total_distance", "total_revenue"]


def or_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0."""
    return F.expr(f"coalesce({name}, 0) AS {name}")


def derive_total_duration() -> Column:
    """Derive ``total_duration`` from ``avg_duration`` and ``trip_count``."""
    return F.expr(
        "coalesce(avg_duration, 0) * coalesce(trip_count, 0) AS total_duration"
    )


def merge_metrics() -> list[Column]:
    """Merge rows that contain both ``METRICS`` and ``ADDITIVE_METRICS``.

    A single-row group keeps its original average. Otherwise the average is weighted by trip count, and is
    null if there are no trips.
    """
    weighted_avg = "try_divide(sum(total_duration), sum(trip_count))"
    return [
        *sum_columns(*ADDITIVE_METRICS),
        F.expr(f"if(count(*) = 1, max(avg_duration), {weighted_avg}) AS avg_duration"),
    ]


def build_hll_sketch(name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values.

    Values are hashed first because the sketch would otherwise skip the empty string, which is a valid id.
    """
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), _SKETCH_BITS
    )
