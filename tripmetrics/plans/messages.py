"""Batch jobs that decode, reject, repair, leniently parse or route individual messages."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.entities import RAW_TOPIC, cache_key, fill_missing_id, start_region
from tripmetrics.functions.metrics import MEASURES, or_zero
from tripmetrics.functions.payloads import (
    LENIENT_NUMBER,
    hash_payload,
    is_object,
    parse_fields,
)
from tripmetrics.operators.messages import (
    select_dead_letters,
    decode_aggregated,
    decode_raw,
    is_accepted,
)
from tripmetrics.session import materialize, resolve_output_dir
from tripmetrics.sources import datasets
from tripmetrics.sources.logs import MESSAGE_COLUMNS, open_log
from tripmetrics.sources.tables import WriteId, save

log = logging.getLogger(__name__)

# Matches a measure such as "12,50". A comma followed by three digits is skipped: it could be a thousands separator.
_DECIMAL_COMMA_PATTERN = rf'("(?:{"|".join(MEASURES)})"\s*:\s*)" *(-?\d+),(\d\d?) *"'


def typed_trip_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted raw messages as a table with default ids, 32-bit measures and parsed timestamps."""
    trips = (
        decode_raw(open_log(spark, data_dir, "raw").read())
        .filter(is_accepted())
        .select(
            "message_id",
            "trip_id",
            fill_missing_id("driver_id"),
            fill_missing_id("passenger_id"),
            start_region(),
            "start_time",
            *[F.col(name).cast("float") for name in MEASURES],
        )
    )
    return save(trips, output_dir, "typed_trips")


def rejected_trip_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw messages rejected by enrichment, for repair and replay, and log a count per reason."""
    rejected = select_dead_letters(decode_raw(open_log(spark, data_dir, "raw").read()))
    written = save(rejected, output_dir, "rejected_trip_messages")
    for reason, count in sorted(written.groupBy("reason").count().collect()):
        log.info("rejected %d messages as %s", count, reason)
    return written.select("message_id", "arrived_at", "reason", "payload")


def _normalize_decimal_commas(payload: Column) -> Column:
    """Replace decimal commas with points in a JSON object's top-level measures, leaving the rest unchanged."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        normalized = F.when(
            depth == 1,
            F.regexp_replace(token, rf"\A{_DECIMAL_COMMA_PATTERN}", '$1"$2.$3"'),
        ).otherwise(token)
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], normalized).alias("text")
        )

    tokens = F.regexp_extract_all(
        payload,
        F.lit(rf'(?s){_DECIMAL_COMMA_PATTERN}|"(?:[^"\\]++|\\.)*+"|[^"\[\]{{}}]++|.'),
        0,
    )
    return F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), append_token
    )["text"]


def replay_repaired_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair, republish and return the raw messages that were rejected only because of decimal commas.

    The ``replay_id`` is the original message id with its sign bit flipped. This keeps it unique even when repairs
    are published to the source log, and lets later runs skip messages that were already replayed.
    """
    rejected = select_dead_letters(decode_raw(open_log(spark, data_dir, "raw").read()))
    candidates = rejected.filter(
        F.col("reason").isin(*[f"bad_{name}" for name in MEASURES])
    ).select(
        "message_id",
        F.col("message_id").bitwiseXOR(-(2**63)).alias("replay_id"),
        "arrived_at",
        F.col("reason").alias("fault"),
        _normalize_decimal_commas(F.col("payload")).alias("payload"),
    )
    repaired = materialize(
        decode_raw(candidates).filter(is_accepted()).select(candidates.columns)
    )

    target_log = open_log(spark, resolve_output_dir(spark, output_dir), "raw")
    target_log.create_if_missing()
    replays = repaired.withColumns(
        {
            "message_id": F.col("replay_id"),
            "topic": F.lit(RAW_TOPIC),
            "digest": hash_payload(),
        }
    )
    published = target_log.read().select("message_id", hash_payload())
    unpublished = materialize(
        replays.join(published, published.columns, "left_anti").select(MESSAGE_COLUMNS)
    )
    count, content_hash = unpublished.agg(
        F.count("*"), datasets.content_hash(unpublished)
    ).first()
    if count:
        target_log.publish(
            unpublished, WriteId(f"repairs-{datasets.make_path_safe_id(content_hash)}")
        )
    log.info("replayed %d repaired messages", count)
    return repaired.withColumnRenamed("fault", "reason")


def lenient_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measures of each raw JSON object, defaulting unparseable values to 0 and counting them."""
    return (
        parse_fields(
            open_log(spark, data_dir, "raw").read(),
            dict.fromkeys(MEASURES, LENIENT_NUMBER),
        )
        .filter(is_object())
        .select("message_id", "fields.*")
        .select(
            "message_id",
            *[or_zero(name) for name in MEASURES],
            sum(F.col(name).isNull().cast("int") for name in MEASURES).alias(
                "defaulted"
            ),
        )
    )


def route_aggregated_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each window result's target table and cache key, or the reason the sink rejects it.

    Messages are written to one partition per target table, and invalid ones to a quarantine partition.
    ``incomplete`` results are routed to their table but not to the cache.
    """
    target_table = F.concat("entity_type", F.lit("_metrics"))
    routed = decode_aggregated(open_log(spark, data_dir, "aggregated").read()).select(
        *MESSAGE_COLUMNS,
        target_table.alias("target_table"),
        cache_key(),
        F.coalesce(
            "reason", F.when(F.col("complete"), "ok").otherwise("incomplete")
        ).alias("status"),
        F.when(is_accepted(), target_table)
        .otherwise("quarantine")
        .alias("destination"),
    )
    written = save(routed, output_dir, "routed_messages", partition_by=("destination",))
    return written.select("message_id", "target_table", "cache_key", "status")
