"""Parquet outputs with atomic, idempotent writes.

Spark's ``overwrite`` deletes a table before it writes the new one, and ``append`` duplicates the rows of a
retried batch. Here Spark writes to a hidden staging folder, which is renamed on completion.
Each output supports one writer at a time and requires a file system with atomic renames.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmetrics.session import resolve_output_dir
from tripmetrics.sources.files import Draft, Location

# Merges the union of a table's base rows and pending changes into its current rows. The ``change`` column is null
# for base rows and sorts the changes in commit order.
MergeFunction = Callable[[DataFrame], DataFrame]


class WriteId(NamedTuple):
    """Idempotency key for a write, such as batch 7 of a given stream."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"

    @property
    def folder_name(self) -> str:
        return f"batch={self}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def append(
    df: DataFrame,
    folder: Location,
    write_id: WriteId,
    partition_by: tuple[str, ...] = (),
) -> Draft | None:
    """Append ``df`` to a Parquet folder unless ``write_id`` is already committed. Return the new folder, if any."""
    if (folder / write_id.folder_name).exists():
        return None
    with folder.staged(write_id.folder_name) as staging_dir:
        df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
        if not staging_dir.names():
            return staging_dir.discard()
    return staging_dir


def read_appended(folder: Location, schema: StructType | str) -> DataFrame:
    """Read all rows written to a folder by ``append``."""
    empty_df = empty_dataframe(folder.spark, schema)
    return (
        folder.spark.read.schema(schema).parquet(folder.path).select(empty_df.columns)
        if folder.exists()
        else empty_df
    )


class Table:
    """A merge-on-read Parquet table: batches are appended without reading the existing data.

    The base data is in the folder's only visible entry, ``version=<n>``. New batches are stored in ``_changes`` until
    ``compact`` merges them in; ``read`` merges them on the fly. A new table is seeded from ``initial``.
    """

    def __init__(
        self,
        folder: Location,
        merge_fn: MergeFunction | None = None,
        initial: DataFrame | None = None,
    ):
        self.folder = folder
        self.fold = merge_fn
        self.initial = initial
        self.spark = folder.spark
        self._changes = folder / "_changes"

    def exists(self) -> bool:
        return bool(self.folder.names())

    def create_if_missing(self, schema: StructType | str) -> "Table":
        """Create the table if it is missing, either from the initial rows or empty with the given schema."""
        if not self.exists():
            self.replace(
                empty_dataframe(self.spark, schema)
                if self.initial is None
                else self.initial
            )
        return self

    def files(self) -> Location:
        """Return the folder of the current version."""
        return self.folder / self._state()[0]

    def has(self, write_id: WriteId) -> bool:
        """Return whether the write has been committed."""
        return (
            self.exists()
            and self._steps(*self._state()).get(write_id.writer, -1) >= write_id.number
        )

    def read(self) -> DataFrame:
        return self._rows(*self._state())

    def added_by(self, write_id: WriteId) -> DataFrame | None:
        """Return the rows added by a write, or None if they are already merged into the base version."""
        names = [name for name in self._state()[1] if name.endswith(f"_{write_id}")]
        return (
            self.spark.read.parquet((self._changes / names[0]).path) if names else None
        )

    def replace(self, df: DataFrame, **write_options) -> None:
        """Overwrite the table with ``df`` and clear its record of committed write ids."""
        self._write(df, self._next_number(), {}, **write_options)

    def adopt(self, source_dir: Location) -> None:
        """Like ``replace``, but move an already written folder into place as the new version."""
        source_dir.rename(self.folder / f"version={self._next_number():010d}")
        self._retire()

    def add(self, df: DataFrame, write_id: WriteId) -> None:
        """Append a batch idempotently. If the table is missing, create it from the batch and the initial rows."""
        if not self.exists():
            combined_df = (
                df
                if self.initial is None
                else df.unionByName(self.initial, allowMissingColumns=True)
            )
            self._write(
                self.fold(combined_df.withColumn("change", F.lit(""))),
                0,
                dict([write_id]),
            )
        elif not self.has(write_id):
            with self._changes.staged(
                f"change={self._next_number():010d}_{write_id}"
            ) as staging_dir:
                df.write.parquet(staging_dir.path)

    def compact(self) -> int:
        """Merge the pending batches into a new version and return the number merged."""
        version, changes = self._state()
        if changes:
            self._write(
                self._rows(version, changes),
                _parse_partition_number(changes[-1]),
                self._steps(version, changes),
            )
        self._retire()
        return len(changes)

    def _state(self) -> tuple[str, list[str]]:
        """Return the folder names of the current version and its pending changes."""
        versions = self.folder.names()
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return versions[-1], [
            name
            for name in self._changes.names()
            if _parse_partition_number(name) > _parse_partition_number(versions[-1])
        ]

    def _next_number(self) -> int:
        return 1 + max(
            map(_parse_partition_number, self.folder.names() + self._changes.names()),
            default=-1,
        )

    def _steps(self, version: str, changes: list[str]) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        pending_writes = (name.partition("_")[2].rpartition("-") for name in changes)
        compacted_writes = json.loads(
            (self.folder / version / "_steps.json").read_text()
        )
        return compacted_writes | {
            writer: int(number) for writer, _, number in pending_writes
        }

    def _rows(self, version: str, changes: list[str]) -> DataFrame:
        base_df = self.spark.read.parquet((self.folder / version).path)
        if not changes:
            return base_df
        paths = [(self._changes / name).path for name in changes]
        changes_df = self.spark.read.option("basePath", self._changes.path).parquet(
            *paths
        )
        return self.fold(changes_df.unionByName(base_df, allowMissingColumns=True))

    def _write(
        self,
        df: DataFrame,
        number: int,
        last_writes: dict,
        partition_by=(),
        file_format="parquet",
    ) -> None:
        with self.folder.staged(f"version={number:010d}") as staging_dir:
            df.write.save(staging_dir.path, file_format, partitionBy=list(partition_by))
            (staging_dir / "_steps.json").write_text(json.dumps(last_writes))
        self._retire()

    def _retire(self) -> None:
        """Move old versions and compacted changes to ``_superseded``, hiding them from readers without deletion."""
        *old_versions, current = self.folder.names()
        compacted = [
            self._changes / name
            for name in self._changes.names()
            if _parse_partition_number(name) <= _parse_partition_number(current)
        ]
        for entry in [self.folder / name for name in old_versions] + compacted:
            entry.rename(self.folder / "_superseded" / entry.name)


def _parse_partition_number(name: str) -> int:
    return int(name.partition("=")[2].partition("_")[0])


def save(
    df: DataFrame, output_dir: str | None, name: str, **write_options
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` with ``df`` and read it back."""
    spark = df.sparkSession
    schema = df.schema.toNullable()
    table = Table(Location(spark, resolve_output_dir(spark, output_dir)) / name)
    table.replace(df, **write_options)
    return spark.read.load(
        table.files().path, write_options.get("file_format", "parquet"), schema
    ).to(schema)


def overwrite_partitions(
    df: DataFrame, folder: Location, column: str, values: list[str]
) -> DataFrame:
    """Overwrite the partitions for the given values of ``column``, including those with no rows in ``df``."""
    with folder.scratch() as staging_dir:
        df.write.parquet(staging_dir.path, partitionBy=column)
        for name in (f"{column}={value}" for value in values):
            (staging_dir / name).make_folder()
            Table(folder / name).adopt(staging_dir / name)
    return read_appended(folder, df.schema)
