"""The four persistent tables of lifetime metrics, such as ``driver_metrics`` keyed by ``driver_id``."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import ENTITY_KEY, ENTITY_TYPES, ID_FIELDS
from tripmetrics.functions.metrics import METRICS, derive_total_duration, merge_metrics
from tripmetrics.session import run_concurrently, persisted
from tripmetrics.sources import datasets
from tripmetrics.sources.files import Location
from tripmetrics.sources.tables import MergeFunction, WriteId, Table

# Store the total duration alongside the average so that repeated merges don't accumulate rounding errors.
_VALUE_COLUMNS = [*METRICS, "total_duration"]
_VALUE_SCHEMA = "trip_count bigint, " + ", ".join(
    f"{name} double" for name in _VALUE_COLUMNS[1:]
)


def table_name(entity_type: str) -> str:
    """Return the name of an entity type's metrics table."""
    return f"{entity_type}_metrics"


def _select_entity_type(df: DataFrame, entity_type: str) -> DataFrame:
    filtered_df = df.filter(f"entity_type = '{entity_type}'")
    return filtered_df.selectExpr(
        f"entity_id AS {ID_FIELDS[entity_type]}", *_VALUE_COLUMNS
    )


def merge_totals_by_key(id_field: str) -> MergeFunction:
    """Return a merge function that sums totals per id and weights averages by trip count."""
    return (
        lambda df: df.groupBy(id_field)
        .agg(*merge_metrics())
        .select(id_field, *_VALUE_COLUMNS)
    )


class LifetimeTables:
    """The lifetime tables in a folder, read and written as one DataFrame keyed by ``entity_type`` and ``entity_id``.

    ``initial_totals`` seeds the tables if they don't exist yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial_totals: DataFrame | None = None
    ):
        self.spark = spark
        self.opening = (
            None
            if initial_totals is None
            else initial_totals.select(*ENTITY_KEY, *METRICS, derive_total_duration())
        )
        self.tables = {
            entity_type: Table(
                Location(spark, folder) / table_name(entity_type),
                merge_totals_by_key(id_field),
                initial=(
                    None
                    if self.opening is None
                    else _select_entity_type(self.opening, entity_type)
                ),
            )
            for entity_type, id_field in ID_FIELDS.items()
        }

    def create_if_missing(self) -> "LifetimeTables":
        for entity_type, table in self.tables.items():
            table.create_if_missing(f"{ID_FIELDS[entity_type]} string, {_VALUE_SCHEMA}")
        return self

    def read(self) -> DataFrame:
        """Return the union of all tables. Initial totals of entity types without a table pass through unchanged."""
        dfs = [
            table.read().selectExpr(
                f"'{entity_type}' AS entity_type",
                f"{ID_FIELDS[entity_type]} AS entity_id",
                *METRICS,
            )
            for entity_type, table in self.tables.items()
        ]
        if self.opening is not None:
            dfs.append(
                self.opening.filter(~F.col("entity_type").isin(*ENTITY_TYPES)).select(
                    *ENTITY_KEY, *METRICS
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def replace(self, totals: DataFrame) -> None:
        """Overwrite all tables with ``totals``, which is evaluated four times and so should be cheap to read."""
        writes = [
            partial(table.replace, _select_entity_type(totals, entity_type))
            for entity_type, table in self.tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def add(self, results: DataFrame, write_id: WriteId) -> bool:
        """Append any number of result rows per entity without reading the tables.

        The write is idempotent per table. Return False if every table had already committed ``write_id``.
        """
        pending = {
            entity_type: table
            for entity_type, table in self.tables.items()
            if not table.has(write_id)
        }
        if pending:
            with persisted(results.groupBy(ENTITY_KEY).agg(*merge_metrics())) as totals:
                writes = [
                    partial(
                        table.add, _select_entity_type(totals, entity_type), write_id
                    )
                    for entity_type, table in pending.items()
                ]
                run_concurrently(self.spark, *writes)
        return bool(pending)

    def compact(self) -> None:
        """Compact each table that has pending changes to one row per id."""
        run_concurrently(self.spark, *[table.compact for table in self.tables.values()])


def read_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lifetime tables from a folder, falling back to the ``stored_totals`` snapshot if any is missing."""
    store = LifetimeTables(spark, folder)
    all_exist = all(table.exists() for table in store.tables.values())
    return store.read() if all_exist else datasets.read(spark, folder, "stored_totals")
