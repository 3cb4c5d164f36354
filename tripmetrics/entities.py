"""The four entity types that trips are aggregated by, with their id fields, topics and cache keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each entity type to its id field in messages and tables. An "h3" region is the trip's
# start location cast to a string, not an H3 grid cell.
ID_FIELDS = {
    "driver": "driver_id",
    "passenger": "passenger_id",
    "vehicle_type": "vehicle_type",
    "h3": "h3_region",
}
ENTITY_TYPES = tuple(ID_FIELDS)
ENTITY_KEY = ["entity_type", "entity_id"]
UNKNOWN = "unknown"

RAW_TOPIC = "trips_stream"


def get_topics(layer: str, entity_types: tuple[str, ...] = ENTITY_TYPES) -> list[str]:
    """Return the topic names of the ``enriched`` or ``aggregated`` layer."""
    return [f"{layer}.{entity_type}" for entity_type in entity_types]


def topic_to_entity_type(layer: str) -> Column:
    """Map a message's topic to its entity type, or to null for topics outside the layer."""
    cases = " ".join(
        f"WHEN '{layer}.{entity_type}' THEN '{entity_type}'"
        for entity_type in ENTITY_TYPES
    )
    return F.expr(f"CASE topic {cases} END")


def build_id_field_expr(template: str) -> Column:
    """Build an expression from a SQL template, replacing ``{}`` with the id field for each row's ``entity_type``."""
    cases = " ".join(
        f"WHEN '{entity_type}' THEN {template.format(field)}"
        for entity_type, field in ID_FIELDS.items()
    )
    return F.expr(f"CASE entity_type {cases} END")


def fill_missing_id(name: str) -> Column:
    """Cast an id column to string and replace nulls with ``unknown``."""
    return F.expr(f"coalesce(string({name}), '{UNKNOWN}') AS {name}")


def start_region() -> Column:
    """Return the trip's start location as ``h3_region``."""
    return fill_missing_id("start_location_id").alias("h3_region")


def cache_key(entity_type: str = "entity_type", entity_id: str = "entity_id") -> Column:
    """Build the key ``<entity type>:<entity id>`` from two columns. The key is null if either is null."""
    return F.concat(entity_type, F.lit(":"), entity_id).alias("cache_key")


def split_cache_key() -> list[Column]:
    """Split ``cache_key`` into ``entity_type`` and ``entity_id``. The id is null if the key has no colon."""
    parts = F.split("cache_key", ":", 2)
    return [F.get(parts, 0).alias("entity_type"), F.get(parts, 1).alias("entity_id")]
