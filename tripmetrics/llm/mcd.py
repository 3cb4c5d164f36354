"""Minimum covariance determinant estimates for any number of groups at once, in built-in functions only.

The estimate is the mean and covariance of the share of a group's points that lie closest together, so the other
points cannot distort it. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): take the points
nearest to the present estimate, and estimate again from them. A step is one aggregation of the points into thin
shells of distance, so no group is ever sorted or gathered.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.operators.lookup import lookup_join
from tripmetrics.session import materialize

# Shells per factor of e in squared distance.
_SHELLS = 32


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function of chi-square, by the series of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which a share of normally distributed points lies."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(size), 2))


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``point`` from ``center`` under the flattened matrix ``precision``."""
    terms = [
        f"{1 + (i != j)} * precision[{i * size + j}] * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(size)
    ]
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def _invert_covariance(estimates: DataFrame, size: int) -> DataFrame:
    """Replace the flattened matrix ``covariance`` by its inverse ``precision`` and its ``log_det``, by sweeping."""
    row = f"(at div {size})"
    column = f"(at % {size})"
    pivot = f"m.cells[k * {size + 1}]"
    swept = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', covariance, 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - m.cells[{row} * {size} + k] * m.cells[k * {size} + {column}] / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""
    inverse = {
        "precision": F.expr("transform(swept.cells, cell -> -cell)"),
        "log_det": F.col("swept.log_det"),
    }
    return (
        estimates.withColumn("swept", F.expr(swept))
        .withColumns(inverse)
        .drop("swept", "covariance")
    )


def _build_moment_exprs(size: int) -> dict[str, str]:
    """What is averaged over points to get their mean and covariance, by name."""
    firsts = {f"m_{i}": f"point[{i}]" for i in range(size)}
    return firsts | {
        f"m_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(size)
    }


def _estimate_from_moments(floors: Sequence[float], inflation: float) -> list[Column]:
    size = len(floors)
    cells = [
        f"{inflation}D * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) + {(i == j) * floors[i] ** 2}D"
        for i, j in itertools.product(range(size), repeat=2)
    ]
    center = F.array(*[f"m_{i}" for i in range(size)])
    return [
        center.alias("center"),
        F.expr(f"array({', '.join(cells)})").alias("covariance"),
    ]


def _compute_initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two first estimates per group: the classical one, and a ball around the median."""
    size = len(floors)
    # Rounding bounds the number of values that an exact median has to count.
    median = F.array(
        *[F.expr(f"median(rint(point[{i}] * 64) / 64)") for i in range(size)]
    )
    means = [
        F.expr(f"avg({moment}) AS {name}")
        for name, moment in _build_moment_exprs(size).items()
    ]
    classical = F.struct(
        F.lit("classical").alias("start"), *_estimate_from_moments(floors, 1.0)
    )
    ball = F.struct(
        F.lit("median").alias("start"),
        F.col("median").alias("center"),
        _estimate_from_moments(floors, 0.0)[1],
    )
    summed = points.groupBy("group").agg(median.alias("median"), *means)
    return _invert_covariance(
        summed.select("group", F.inline(F.array(classical, ball))), size
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate again from the ``support`` share of points that are nearest, and say how much that ``gained``."""
    size = len(floors)
    moments = _build_moment_exprs(len(floors))
    shell = F.floor(F.log(squared_mahalanobis_distance(size) + 1e-9) * _SHELLS).alias(
        "shell"
    )
    shells = (
        lookup_join(points, estimates, ["group"], "inner")
        .groupBy("group", "start", F.col("log_det").alias("before"), shell)
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()],
        )
    )
    estimate = Window.partitionBy("group", "start")
    nearer = F.sum("n").over(estimate.orderBy("shell")) - F.col("n")
    # The points of the shell in which the support ends all count in part, which settles ties without an order.
    weight = F.least(
        (support * F.sum("n").over(estimate) - nearer) / F.col("n"), F.lit(1.0)
    )
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in moments
    ]
    inner = (
        shells.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group", "start", "before")
        .agg(*means)
    )

    # The inner part of a normal distribution is narrower than the whole by this factor.
    consistency = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    refitted = _invert_covariance(
        inner.select(
            "group", "start", "before", *_estimate_from_moments(floors, consistency)
        ),
        size,
    )
    return refitted.withColumn("gained", F.col("before") - F.col("log_det")).drop(
        "before"
    )


def estimate(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """``center``, ``precision`` and ``log_det`` of each ``group`` of rows with an array ``point``.

    ``floors`` holds the least standard deviation of each coordinate. Their squares are added to the diagonal, so
    an estimate exists even for a single point, or where most points agree exactly. An estimate is stepped until its
    log determinant falls by less than ``tolerance``, and of two starts the lower determinant wins.
    """
    # A start is not the covariance of any subset, so its determinant is none to beat.
    moving = materialize(
        _compute_initial_estimates(points, floors).withColumn(
            "log_det", F.lit(math.inf)
        )
    )
    settled = moving.limit(0)
    while not moving.isEmpty():
        stepped = materialize(_run_concentration_step(points, moving, floors, support))
        settled = settled.unionByName(
            stepped.filter(F.col("gained") < tolerance).drop("gained")
        )
        moving = (
            stepped.filter(F.col("gained") >= tolerance)
            .filter(~F.isnan("gained"))
            .drop("gained")
        )
    best = F.min(F.struct("log_det", "center", "precision")).alias("best")
    return settled.groupBy("group").agg(best).select("group", "best.*")
