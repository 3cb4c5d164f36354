"""Check that table writes are atomic and idempotent, and never delete data written by another run."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripmetrics.sources.files import Location
from tripmetrics.sources.tables import WriteId, Table, append, read_appended
from tripmetrics.stores.catalog import load
from tripmetrics.stores.folds import sum_by_key, upsert_by_key


def counts(spark, start: int, end: int, n: int = 1):
    return spark.range(start, end, numPartitions=1).withColumn(
        "n", F.lit(n).cast("bigint")
    )


def test_failed_write_preserves_existing_table(spark, out):
    table = Table(Location(spark, out))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).selectExpr("1 div (id - 5) AS id"))
    assert table.read().count() == spark.read.parquet(out).count() == 3


def test_append_is_idempotent_per_write_id(spark, out):
    for batch_id in (0, 1, 1):
        append(spark.range(2), Location(spark, out), WriteId("writer", batch_id))
    assert read_appended(Location(spark, out), "id bigint").count() == 4


def test_write_ids_are_tracked_per_writer_across_compaction(spark, out):
    table = Table(Location(spark, out), sum_by_key("id"), initial=counts(spark, 0, 2))
    for _ in range(2):
        for write_id in (WriteId("a", 0), WriteId("b-1", 0), WriteId("a", 0)):
            table.add(counts(spark, 1, 3), write_id)
        assert dict(table.read().collect()) == {0: 1, 1: 3, 2: 2}
        table.compact()


def test_compaction_writes_plain_parquet_and_retains_superseded_files(spark, out):
    table = Table(Location(spark, out), upsert_by_key("id"))
    for batch_id in range(4):
        table.add(
            counts(spark, batch_id, batch_id + 2, n=batch_id),
            WriteId("stream", batch_id),
        )
    assert table.added_by(WriteId("stream", 3)).count() == 2
    original_files = {file.name for file in Path(out).rglob("part-*")}

    assert [table.compact(), table.compact()] == [3, 0]
    assert dict(spark.read.parquet(out).select("id", "n").collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert spark.read.parquet(out).count() == 5
    assert {
        file.name for file in Path(out, "_superseded").rglob("part-*")
    } == original_files


def test_compaction_preserves_concurrent_write(spark, out):
    def merge_with_concurrent_write(df):
        writer.add(counts(spark, 0, 1), WriteId("stream", 2))
        return sum_by_key("id")(df)

    writer = Table(Location(spark, out), sum_by_key("id"))
    for batch_id in range(2):
        writer.add(counts(spark, 0, 1), WriteId("stream", batch_id))
    Table(Location(spark, out), merge_with_concurrent_write).compact()
    assert writer.read().collect() == [(0, 3)]


def test_replace_resets_committed_write_ids(spark, out):
    table = Table(Location(spark, out), sum_by_key("id"))
    for _ in range(2):
        table.replace(counts(spark, 0, 1))
        table.add(counts(spark, 0, 1), WriteId("load"))
        assert table.read().collect() == [(0, 2)]


@pytest.mark.parametrize("name", ["nothing", "cache"])
def test_loading_missing_table_raises_file_not_found(spark, out, name):
    with pytest.raises(FileNotFoundError, match="no table"):
        load(spark, out, name)
