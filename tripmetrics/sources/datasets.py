"""Input datasets, stored as Parquet files or directories at ``<data_dir>/<name>.parquet``."""

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.times import as_utc
from tripmetrics.sources.files import Location

SCHEMAS = {
    "trips": {
        "trip_id": "bigint",
        "driver_id": "string",
        "passenger_id": "string",
        "start_location_id": "bigint",
        "end_location_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "duration_min": "double",
        "distance_km": "double",
        "price": "double",
        "rider_note": "string",
    },
    "drivers": {
        "row_no": "bigint",
        "driver_id": "string",
        "vehicle_type": "string",
        "updated_at": "timestamp_ntz",
    },
    "passengers": {
        "row_no": "bigint",
        "passenger_id": "string",
        "rider_plan": "string",
        "signup_time": "timestamp_ntz",
    },
    "stored_totals": {
        "entity_type": "string",
        "entity_id": "string",
        "trip_count": "bigint",
        "avg_duration": "double",
        "total_distance": "double",
        "total_revenue": "double",
    },
    "cache_entries": {
        "cache_key": "string",
        "payload": "string",
        "expires_at": "timestamp_ntz",
    },
    "api_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "entity": "string",
        "entity_id": "string",
    },
}

# Columns that the core metrics don't need. If one is missing, only the jobs that use it fail.
OPTIONAL_COLUMNS = {
    "end_location_id",
    "end_time",
    "rider_note",
    "updated_at",
    "signup_time",
}

# By default a stream would skip a new file whose modification time is a week behind the others.
UNLIMITED_FILE_AGE = "36500d"
# Maximum micro-batch size per core, used unless ``files_per_batch`` is set.
_BATCH_BYTES_PER_CORE = 256 << 20


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def locate(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of a dataset."""
    return Location(spark, data_dir) / f"{name}.parquet"


def _cast_column(column: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("bigint", "timestamp_ntz"):
        # pandas writes nanosecond timestamps, which Spark can only read as longs.
        return as_utc(F.timestamp_micros(F.expr(f"{column} div 1000")))
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return as_utc(F.col(column))
    return F.col(column).cast(target_type)


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    source_types = dict(df.dtypes)
    missing = [
        column
        for column in SCHEMAS[name]
        if column not in source_types.keys() | OPTIONAL_COLUMNS
    ]
    if missing:
        raise ValueError(
            f"{name} lacks the column(s) {', '.join(missing)}; it has {', '.join(source_types)}"
        )
    casts = {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if source_types.get(column, dtype) != dtype
    }
    return df.withColumns(
        {
            column: _cast_column(column, source_types[column], dtype)
            for column, dtype in casts.items()
        }
    )


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, validate its schema and cast to the expected types. Extra columns pass through.

    A single file may omit ``row_no``, which is then derived from the file's row index.
    """
    location = locate(spark, data_dir, name)
    df = spark.read.parquet(location.path)
    if "row_no" in SCHEMAS[name] and "row_no" not in df.columns and location.is_file():
        df = df.withColumn("row_no", F.col("_metadata.row_index"))
    return _conform_to_schema(df, name)


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Like ``read``, but return None if the dataset does not exist."""
    return (
        read(spark, data_dir, name) if locate(spark, data_dir, name).exists() else None
    )


def stream_files(location: Location, schema, files_per_batch: int | None) -> DataFrame:
    """Stream a Parquet file or directory in bounded micro-batches, ordered by file modification time."""
    reader = location.spark.readStream.schema(schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = location.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    parent_dir, _, name = location.path.rpartition("/")
    return reader.parquet(
        f"{parent_dir}/{{{name}}}" if location.is_file() else location.path
    )


def stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a stream, with the same schema validation as ``read``."""
    location = locate(spark, data_dir, name)
    return _conform_to_schema(
        stream_files(
            location, spark.read.parquet(location.path).schema, files_per_batch
        ),
        name,
    )


def get_time_bounds(
    df: DataFrame, column: str = "start_time"
) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column, or None if it has no non-null values."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    return None if min_time is None else (min_time, max_time)


def content_hash(df: DataFrame) -> Column:
    """Return an aggregate expression that hashes every value of every row, independent of row order."""
    columns = [(F.col(f"`{name}`"), dtype) for name, dtype in df.dtypes]
    # xxhash64 rejects maps, so encode them as JSON. It skips nulls, so add null flags to detect values shifting columns.
    values = [
        F.to_json(F.struct(column)) if "map<" in dtype else column
        for column, dtype in columns
    ]
    return F.sum(
        F.xxhash64(*values, *[column.isNull() for column, _ in columns]).cast(
            "decimal(38,0)"
        )
    )


def make_path_safe_id(*parts: object) -> str:
    """Hash ``parts`` into a path-safe identifier."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def resolve_load_id(df: DataFrame, load_id: str | None = None) -> str:
    """Derive a load's identifier from ``load_id`` if given, otherwise from its input file paths and content hash.

    Without ``load_id``, a file with a change in any column is a new load, as is a second file with identical rows.
    """
    return make_path_safe_id(
        load_id or (sorted(df.inputFiles()), df.agg(content_hash(df)).first()[0])
    )
