"""Spark session setup and the shared checkpoint directory for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets Spark read files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Streaming jobs rebuild the same plans for every micro-batch. Reduce that overhead and clean up old checkpoints.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = threading.Lock()


def create_session(app_name: str) -> SparkSession:
    """Get or create a job's session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys, for queries that capture their config at creation."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone a session with config overrides that must not affect the original session's queries."""
    clone = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _get_local_temp_dir() -> str:
    """Create a fallback checkpoint directory for local mode, deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="tripmetrics-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(shared_dir or _get_local_temp_dir())
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new temporary path for callers that only need the returned DataFrame."""
    return output_dir or f"{get_checkpoint_root(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint that survives executor loss.

    Upstream shuffle files are cleaned up immediately. If left to the garbage collector, shuffle files from every
    step of a job would accumulate on the executors' disks.
    """
    get_checkpoint_root(rows.sparkSession)
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        with_shuffle_cleanup = rows.select("*")
    return with_shuffle_cleanup.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, and raise the first failure after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
