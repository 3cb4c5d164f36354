"""Check that checkpointing cleans up shuffle files and that session configuration is restored."""

from pathlib import Path

from tests.helpers import wait_until
from tripmetrics.session import materialize, session_defaults


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    counts_df = spark.range(100).selectExpr("id % 4 AS key").groupBy("key").count()
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    checkpointed_df = materialize(counts_df)
    wait_until(lambda: list_shuffle_files(spark) <= files_before, seconds=20)
    assert spark.conf.getAll == conf_before
    assert (
        sorted(checkpointed_df.collect())
        == sorted(counts_df.collect())
        == [(key, 25) for key in range(4)]
    )
    assert list_shuffle_files(spark) - files_before


def test_session_defaults_are_scoped_and_preserve_explicit_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.pollingDelay"
    with session_defaults(spark, {configured_key: "3", unset_key: "7ms"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "7ms",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
