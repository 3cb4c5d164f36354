"""Decode, validate and encode raw, enriched and aggregated messages in batch or streaming DataFrames.

Decoders keep every message and add its typed fields. ``reason`` holds the rejection reason and is
null for valid messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.entities import (
    ENTITY_KEY,
    ID_FIELDS,
    topic_to_entity_type,
    build_id_field_expr,
)
from tripmetrics.functions.metrics import (
    FLOAT_METRICS,
    MEASURES,
    METRICS,
    derive_total_duration,
)
from tripmetrics.functions.payloads import (
    INTEGER,
    MEASURE,
    NUMBER,
    SCALAR_TEXT,
    TEXT,
    FieldType,
    is_object,
    is_unreadable,
    parse_fields,
    to_json_object,
)
from tripmetrics.functions.times import iso_text, parse_iso
from tripmetrics.sources.datasets import to_ddl
from tripmetrics.sources.logs import MESSAGE_COLUMNS

_RAW_ID_FIELDS = {
    "trip_id": INTEGER,
    "driver_id": SCALAR_TEXT,
    "passenger_id": TEXT,
    "start_location_id": TEXT,
}
_TRIP_FIELDS = {"start_time": TEXT} | dict.fromkeys(MEASURES, MEASURE)
RESULT_FIELDS = (
    {"trip_count": INTEGER}
    | dict.fromkeys(FLOAT_METRICS, NUMBER)
    | {"start_time": TEXT}
)


def is_accepted() -> Column:
    """Return whether a decoded message passed validation."""
    return F.isnull("reason")


def first_rejection_reason(checks: dict[str, Column]) -> Column:
    """Build the ``reason`` column: the name of the first check whose failure condition is true."""
    return F.coalesce(
        *[F.when(failed, reason) for reason, failed in checks.items()]
    ).alias("reason")


def _invalid_field_checks(*names: str) -> dict[str, Column]:
    return {f"bad_{name}": is_unreadable(name) for name in names}


def _zero_if_missing(names: tuple[str, ...]) -> list[Column]:
    return [F.expr(f"coalesce(fields.{name}, 0) AS {name}") for name in names]


def _trip_columns() -> list[Column]:
    start_text = F.col("fields.start_time")
    return [
        start_text.alias("start_text"),
        parse_iso(start_text).alias("start_time"),
        *_zero_if_missing(MEASURES),
    ]


def decode_raw(messages: DataFrame) -> DataFrame:
    """Decode raw trip messages into the columns of the trips dataset.

    ``start_text`` is the original start time string and ``start_time`` is the parsed timestamp. Trips are
    not rejected for an invalid timestamp or a missing id.
    """
    checks = {
        "not_object": ~is_object(),
        **_invalid_field_checks("driver_id", *MEASURES),
    }
    return parse_fields(messages, _RAW_ID_FIELDS | _TRIP_FIELDS).select(
        *messages.columns,
        *[f"fields.{name}" for name in _RAW_ID_FIELDS],
        *_trip_columns(),
        first_rejection_reason(checks),
    )


def _with_entity(parsed: DataFrame, layer: str) -> DataFrame:
    with_entity_type = parsed.withColumn("entity_type", topic_to_entity_type(layer))
    return with_entity_type.withColumn("entity_id", build_id_field_expr("fields.{}"))


def decode_entity(
    messages: DataFrame, layer: str, extra_fields: dict[str, FieldType] | None = None
) -> DataFrame:
    """Add ``entity_type`` from the topic, ``entity_id`` from that type's id field, and the parsed ``fields``."""
    return _with_entity(
        parse_fields(
            messages, dict.fromkeys(ID_FIELDS.values(), TEXT) | (extra_fields or {})
        ),
        layer,
    )


def decode_trusted(
    messages: DataFrame, layer: str, fields: dict[str, str]
) -> DataFrame:
    """Decode the id, entity and given fields of messages published by this pipeline, skipping validation."""
    schema = to_ddl(dict.fromkeys(ID_FIELDS.values(), "string") | fields)
    parsed = _with_entity(
        messages.withColumn("fields", F.from_json("payload", schema)), layer
    )
    return parsed.select(
        "message_id", *ENTITY_KEY, *[f"fields.{name}" for name in fields]
    )


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Decode the entity, start time and measures of enriched messages."""
    checks = {
        "unknown_topic": F.isnull("entity_type"),
        "not_object": ~is_object(),
        **_invalid_field_checks(*MEASURES),
    }
    return decode_entity(messages, "enriched", _TRIP_FIELDS).select(
        *messages.columns, *ENTITY_KEY, *_trip_columns(), first_rejection_reason(checks)
    )


def decode_aggregated(messages: DataFrame) -> DataFrame:
    """Decode the entity and metrics of window aggregate messages.

    A missing or null metric defaults to 0 and sets ``complete`` to false.
    """
    checks = {
        "unknown_topic": F.isnull("entity_type"),
        "not_object": ~is_object(),
        "no_id": F.isnull("entity_id"),
        "bad_metric": is_unreadable(*METRICS) | (F.col("fields.trip_count") < 0),
    }
    return (
        decode_entity(messages, "aggregated", RESULT_FIELDS)
        .select(
            *messages.columns,
            *ENTITY_KEY,
            *_zero_if_missing(METRICS),
            F.col("fields.start_time").alias("start_text"),
            F.expr(
                " AND ".join(f"fields.{name} IS NOT NULL" for name in METRICS)
            ).alias("complete"),
            first_rejection_reason(checks),
        )
        .select("*", derive_total_duration())
    )


def with_id_field(payload: Column) -> Column:
    """Prepend ``entity_id`` to a JSON object, using the entity type's id field as the key."""
    id_json = F.btrim(F.to_json(F.array("entity_id")), F.lit("[]"))
    return F.concat(
        F.lit('{"'),
        build_id_field_expr("'{}'"),
        F.lit('":'),
        id_json,
        F.lit(","),
        F.substr(payload, F.lit(2)),
    )


def shared_trip_payload() -> Column:
    """Encode the fields common to a trip's four ``enriched.*`` payloads: everything except the id field."""
    return to_json_object(
        [F.col("start_text").alias("start_time"), *MEASURES], floats=MEASURES
    )


def metrics_payload(*extra_columns: Column | str) -> Column:
    """Encode an entity's id field, its four metrics and any extra columns as a JSON object."""
    return with_id_field(
        to_json_object([*METRICS, *extra_columns], floats=FLOAT_METRICS)
    )


def aggregated_payload() -> Column:
    """Build the payload of an ``aggregated.*`` message, including the window bounds so consumers can deduplicate."""
    timestamps = [
        iso_text(F.col(name)).alias(name)
        for name in ("start_time", "window_start", "window_end")
    ]
    return metrics_payload(*timestamps)


def select_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, each with its rejection reason."""
    return decoded.filter(~is_accepted()).select(*MESSAGE_COLUMNS, "reason")


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set successfully decoded payloads to null, which makes a batch much smaller to cache."""
    return decoded.withColumn("payload", F.when(~is_accepted(), F.col("payload")))
