"""Lifetime metrics that support exact retraction of trips.

Subtracting from a floating-point total cannot undo a NaN or restore the precision lost to a very large value. Each
row therefore stores a ledger with its metrics: integer amounts of units per measure, which add and subtract exactly.
A finite 32-bit float is an integer multiple of a power of two. NaN and the infinities are tracked as separate units.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY
from tripmetrics.functions.metrics import (
    MEASURES,
    ADDITIVE_METRICS,
    metered,
    metric_columns,
)

# Spacing between consecutive units, in bits. With a value's 24-bit significand, an amount still fits in 64 bits.
_UNIT_BITS = 32


def _ledger_entry(total: str, value: Column) -> Column:
    """Encode a value, multiplied by its row's ``sign``, as an integer ``amount`` of a ``unit``."""
    is_finite_nonzero = (value != 0) & (F.abs(value) < float("inf"))
    unit = F.pow(
        F.lit(2.0), _UNIT_BITS * F.floor((F.log2(F.abs(value)) - 24) / _UNIT_BITS)
    )
    amount = F.when(is_finite_nonzero, (value / unit).cast("bigint")).otherwise(
        1
    ) * F.col("sign")
    return F.struct(
        F.lit(total).alias("total"),
        F.when(is_finite_nonzero, unit).otherwise(value).alias("unit"),
        amount.cast("decimal(38,0)").alias("amount"),
    )


def _compute_balances(entries: DataFrame) -> DataFrame:
    """Compute each entity's metrics and ``ledger``, dropping entities whose entries all net to zero."""
    balances = (
        entries.groupBy(*ENTITY_KEY, "total", "unit")
        .agg(F.sum("amount").alias("amount"))
        .filter("amount != 0")
    )
    sums = [
        F.expr(f"sum(if(total = '{name}', unit * double(amount), 0D)) AS {name}")
        for name in ADDITIVE_METRICS
    ]
    return (
        balances.groupBy(ENTITY_KEY)
        .agg(*sums, F.collect_list(F.struct("total", "unit", "amount")).alias("ledger"))
        .withColumn("trip_count", F.col("trip_count").cast("bigint"))
        .select(*ENTITY_KEY, *metric_columns(), "ledger")
    )


def compute_trip_deltas(trips: DataFrame) -> DataFrame:
    """Compute per-entity deltas from trips that have an entity key and a ``sign``: 1 to add, -1 to retract."""
    values = [F.lit(1.0), *map(metered, MEASURES)]
    return _compute_balances(
        trips.select(
            *ENTITY_KEY,
            F.inline(F.array(*map(_ledger_entry, ADDITIVE_METRICS, values))),
        )
    )


def fold_ledgers(rows: DataFrame) -> DataFrame:
    """Merge the ledgers of each entity and recompute its metrics."""
    return _compute_balances(rows.select(*ENTITY_KEY, F.inline("ledger")))
