"""A lossless JSON-lines archive of all three logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.names import folder_name
from tripmetrics.sources.logs import LOG_NAMES, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tripmetrics.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamJob,
    StreamSettings,
    await_termination,
)

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def read_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all archived messages, each with its ``layer``."""
    reader = spark.read.schema(
        f"{MESSAGE_SCHEMA}, layer string, topic_folder string"
    ).options(**_JSON_OPTIONS)
    return reader.json(f"{output_dir}/archive").select("layer", *MESSAGE_COLUMNS)


def archive_topics_json_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Append each message as a JSON line, partitioned by layer and topic, and return the archive.

    Payloads are stored as unvalidated text. Each line includes the exact topic, since folder names are sanitized.
    """
    job = StreamJob(spark, "archive", data_dir, output_dir, settings)
    layer_streams = [
        job.messages(layer).withColumn("layer", F.lit(layer)) for layer in LOG_NAMES
    ]
    writer = (
        reduce(DataFrame.unionByName, layer_streams)
        .withColumn("topic_folder", folder_name(F.col("topic")))
        .writeStream.format("json")
        .options(path=(job.output / "archive").path, **_JSON_OPTIONS)
        .partitionBy("layer", "topic_folder")
    )
    await_termination(job.launch(writer))
    return read_archive(spark, job.output.path)
