"""Replicas of the two stores in Redis and PostgreSQL, for services that need millisecond lookups.

Writes are idempotent across task retries and replayed batches: Redis receives fully merged entries, and each
PostgreSQL row records the last batch added to it. The ``redis`` or ``psycopg`` package must be installed on
all nodes, but only if the corresponding replica is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmetrics.entities import ID_FIELDS
from tripmetrics.functions.metrics import FLOAT_METRICS, METRICS
from tripmetrics.functions.times import as_instant
from tripmetrics.sources.tables import WriteId
from tripmetrics.stores.cache import MetricCache
from tripmetrics.stores.lifetime import LifetimeTables, table_name

# Per-server limits: concurrent connections, and rows per round trip or transaction.
MAX_CONNECTIONS = 16
ROWS_PER_REQUEST = 1000


@dataclass(frozen=True)
class MirrorTargets:
    """External stores to which the sink replicates each batch's changed rows."""

    redis_url: str | None = None
    postgres_url: str | None = None

    def update(
        self, cache: MetricCache, tables: LifetimeTables | None, write_id: WriteId
    ) -> None:
        """Replicate a write's changes, or the full table if they are already merged, as after the first write."""
        if self.redis_url:
            entries = cache.read()
            writes = cache.table.added_by(write_id)
            write_to_redis(
                (
                    entries
                    if writes is None
                    else entries.join(writes, "cache_key", "left_semi")
                ),
                self.redis_url,
            )
        if self.postgres_url and tables is not None:
            for entity_type, table in tables.tables.items():
                if (increments := table.added_by(write_id)) is None:
                    upsert_to_postgres(table.read(), entity_type, self.postgres_url)
                else:
                    upsert_to_postgres(
                        increments, entity_type, self.postgres_url, add_as=write_id
                    )


NO_MIRRORS = MirrorTargets()


def write_to_redis(entries: DataFrame, url: str) -> None:
    """Write each cache entry's payload to its Redis key, expiring at ``expires_at`` interpreted as UTC."""

    def write_partition(rows: Iterator[Row]) -> None:
        import redis

        with redis.from_url(url) as client:
            for batch in batched(rows, ROWS_PER_REQUEST):
                pipeline = client.pipeline(transaction=False)
                for key, payload, expiry in batch:
                    pipeline.set(key, payload, pxat=expiry)
                pipeline.execute()

    expiry_millis = F.unix_millis(as_instant(F.col("expires_at")))
    entries.select("cache_key", "payload", expiry_millis).coalesce(
        MAX_CONNECTIONS
    ).foreachPartition(write_partition)


def _additive_upsert_sql() -> str:
    """Build the SET clause that adds an incoming row to the existing one, unless their ``last_step`` matches."""

    def sum_of_products(*factors: str) -> str:
        products = (
            " * ".join(f"coalesce({alias}.{name}, 0)" for name in factors)
            for alias in ("present", "EXCLUDED")
        )
        return f"({' + '.join(products)})"

    weighted_avg = f"{sum_of_products('avg_duration', 'trip_count')} / nullif({sum_of_products('trip_count')}, 0)"
    assignments = ", ".join(
        f"{name} = {weighted_avg if name == 'avg_duration' else sum_of_products(name)}"
        for name in METRICS
    )
    return f"{assignments}, last_step = EXCLUDED.last_step WHERE present.last_step IS DISTINCT FROM EXCLUDED.last_step"


def upsert_to_postgres(
    totals: DataFrame, entity_type: str, url: str, add_as: WriteId | None = None
) -> None:
    """Upsert into an entity type's table, creating it if missing. With ``add_as``, increment instead of overwriting."""
    import psycopg

    table = table_name(entity_type)
    id_field = ID_FIELDS[entity_type]
    columns = [id_field, *METRICS, "last_step"]
    totals = totals.withColumn("last_step", F.lit(str(add_as or "")))
    metrics_ddl = ", ".join(
        ["trip_count BIGINT", *(f"{name} DOUBLE PRECISION" for name in FLOAT_METRICS)]
    )
    overwrite_sql = ", ".join(f"{name} = EXCLUDED.{name}" for name in METRICS)
    upsert_sql = (
        f"INSERT INTO {table} AS present ({', '.join(columns)}) VALUES ({', '.join('%s' for _ in columns)}) "
        f"ON CONFLICT ({id_field}) DO UPDATE SET {_additive_upsert_sql() if add_as else overwrite_sql}"
    )

    def write_partition(rows: Iterator[Row]) -> None:
        with psycopg.connect(url) as connection:
            for batch in batched(map(tuple, rows), ROWS_PER_REQUEST):
                connection.cursor().executemany(upsert_sql, batch)
                connection.commit()

    with psycopg.connect(url) as connection:
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {table} ({id_field} TEXT PRIMARY KEY, {metrics_ddl})"
        )
        connection.execute(
            f"ALTER TABLE {table} ADD COLUMN IF NOT EXISTS last_step TEXT"
        )
    totals.select(columns).coalesce(MAX_CONNECTIONS).foreachPartition(write_partition)
