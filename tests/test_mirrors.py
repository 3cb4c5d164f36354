"""Test that the Redis and PostgreSQL mirrors match the stores, even if every request is sent twice."""

import shutil
import sys
from datetime import timedelta

import duckdb
import pytest

from tests import recording_client
from tests.awkward import generate_edge_case_datasets
from tests.helpers import add_file, assert_same_rows
from tripmetrics.entities import ENTITY_TYPES
from tripmetrics.functions.times import EPOCH
from tripmetrics.plans.stores import fill_store_copies
from tripmetrics.stores.cache import read_cache
from tripmetrics.stores.catalog import load
from tripmetrics.stores.mirrors import MirrorTargets
from tripmetrics.streaming.runner import StreamSettings
from tripmetrics.streaming.sink import metrics_sink_job


@pytest.fixture(scope="module")
def stand_in_packages(spark, tmp_path_factory):
    packages_dir = tmp_path_factory.mktemp("packages")
    for package in ("redis", "psycopg"):
        sys.modules.pop(package, None)
        spark.sparkContext.addPyFile(
            str(shutil.copy(recording_client.__file__, packages_dir / f"{package}.py"))
        )


@pytest.fixture
def mirrors(stand_in_packages, tmp_path) -> MirrorTargets:
    return MirrorTargets(
        str(tmp_path / "redis-requests"), str(tmp_path / "postgres-requests")
    )


def test_sink_keeps_mirrors_in_sync(spark, inbox, out, mirrors):
    messages = generate_edge_case_datasets()["aggregated_messages"]
    for batch in (messages[:250], messages[250:]):
        add_file(inbox, "aggregated_messages", batch)
    metrics_sink_job(spark, inbox, out, StreamSettings(batch_limit=1), mirrors)
    assert_mirrors_match_stores(spark, out, mirrors)


def test_backfills_new_mirrors(spark, awkward, out, mirrors):
    metrics_sink_job(spark, awkward, out)
    fill_store_copies(spark, out, mirrors)
    assert_mirrors_match_stores(spark, out, mirrors)


def assert_mirrors_match_stores(spark, output_dir: str, mirrors: MirrorTargets) -> None:
    redis_entries = {
        key: (payload, expiry)
        for key, payload, expiry in recording_client.get_recorded_requests(
            mirrors.redis_url
        )
    }
    cache_entries = read_cache(spark, output_dir).collect()
    assert cache_entries
    for key, payload, expires_at in cache_entries:
        assert redis_entries[key] == (
            payload,
            (expires_at - EPOCH) // timedelta(milliseconds=1),
        )

    connection = duckdb.connect()
    for statement, params in recording_client.get_recorded_requests(
        mirrors.postgres_url
    ):
        for _ in range(2):
            connection.execute(statement.replace("%s", "?"), params)
    for table in (f"{entity_type}_metrics" for entity_type in ENTITY_TYPES):
        stored_df = load(spark, output_dir, table).drop("total_duration")
        assert_same_rows(
            connection.execute(f"SELECT * EXCLUDE last_step FROM {table}").fetchall(),
            stored_df.collect(),
        )
