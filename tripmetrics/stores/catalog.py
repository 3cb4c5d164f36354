"""Catalog of incrementally updated tables, with helpers to read and compact the tables in an output folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.entities import ENTITY_KEY, ID_FIELDS
from tripmetrics.sources.files import Location
from tripmetrics.sources.tables import MergeFunction, Table
from tripmetrics.stores.cache import fold_writes
from tripmetrics.stores.folds import merge_sketches_by_key, sum_by_key, upsert_by_key
from tripmetrics.stores.ledger import fold_ledgers
from tripmetrics.stores.lifetime import merge_totals_by_key, table_name

MERGE_FUNCTIONS: dict[str, MergeFunction] = {
    **{
        table_name(entity_type): merge_totals_by_key(id_field)
        for entity_type, id_field in ID_FIELDS.items()
    },
    "active_entities": merge_sketches_by_key("entity_type", "hour_start"),
    "cache": fold_writes,
    "catch_up_progress": upsert_by_key("stretch_end", "entity_type"),
    "corrected_totals": fold_ledgers,
    "distinct_totals": sum_by_key(*ENTITY_KEY),
    "live_totals": upsert_by_key(*ENTITY_KEY),
    "quality_counters": sum_by_key("window_start"),
    "region_demand": sum_by_key("h3_region", "window_start", "window_end"),
    "region_hours": sum_by_key("hour_start", "h3_region"),
    "region_leaderboard": upsert_by_key("hour_start", "place"),
    "region_windows": sum_by_key("h3_region", "window_start"),
    "stale_lookups": upsert_by_key("request_id"),
}


def open_table(folder: Location, name: str) -> Table:
    """Open a table with its registered merge function."""
    return Table(folder / name, MERGE_FUNCTIONS[name])


def load(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current contents of a job's output table, including uncompacted batches."""
    folder = Location(spark, output_dir) / name
    if all(entry.startswith("version=") for entry in folder.names()):
        return Table(folder, MERGE_FUNCTIONS.get(name)).read()
    # Each partition is versioned independently.
    return spark.read.parquet(folder.path).drop("version")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tables that streaming jobs write to a folder, and return the number of batches merged per table.

    Any Parquet reader then sees a table's current rows. The jobs can keep running during compaction.
    """
    tables = {
        name: open_table(Location(spark, data_dir), name) for name in MERGE_FUNCTIONS
    }
    batch_counts = [
        (name, table.compact()) for name, table in tables.items() if table.exists()
    ]
    return spark.createDataFrame(
        batch_counts, "table_name string, folded_batches bigint"
    )
