"""Strict parsing and serialization of JSON message payloads using only built-in functions.

``from_json`` alone cannot validate a message. It ignores trailing content after the first value, parses ``[1]``
and ``"[1]"`` to the same string, and doesn't report which field failed. Payloads are therefore first parsed
directly into the target types, which handles nearly all of them. The few that fail or are ambiguous are
reparsed as variants, which preserve each field's JSON type.
"""

import re
import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class FieldType(NamedTuple):
    """Parsing rules for a field. In both SQL templates, ``{0}`` is a placeholder for the field's value.

    sql_type: the target type of the initial parse.
    may_mislead: a predicate that is true if the parsed value is ambiguous and must be reparsed as a variant.
    from_variant: an expression that converts the field's variant, returning null if it is invalid.
    """

    sql_type: str
    may_mislead: str
    from_variant: str


# Nested values, unquoted NaN and very large or small numbers are rendered as JSON or in Java's notation.
_MAYBE_NON_STRING_SQL = r"""left({0}, 1) IN ('[', '{{', '"') OR contains({0}, 'E') AND {0} RLIKE r'^-?\d\.\d+E'"""
# Casting a variant to string renders 6.0 as 6.
_AS_TEXT_SQL = r"string({0}) || if(schema_of_variant({0}) RLIKE r'^DECIMAL\((\d|1[0-8]),0', '.0', '')"
# The parser also accepts quoted NaN and infinities.
_NOT_FINITE_SQL = "abs({0}) >= double('inf')"
# A cast alone would also accept Java literals such as "1.5d" and "0x1p3".
_NUMBER_PATTERN = (
    r"(?i)\A\s*+([+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)|nan)\s*+\z"
)
_AS_LENIENT_NUMBER_SQL = f"""CASE WHEN schema_of_variant({{0}}) != 'STRING' OR string({{0}}) RLIKE r'{_NUMBER_PATTERN}'
    THEN try_cast({{0}} AS DOUBLE) END"""

# Any value as a string. Integers and floats stay distinct: 6 becomes '6' and 6.0 becomes '6.0'.
TEXT = FieldType("string", _MAYBE_NON_STRING_SQL, _AS_TEXT_SQL)
# Like TEXT, but arrays and objects are invalid.
SCALAR_TEXT = TEXT._replace(
    from_variant=f"if(contains(schema_of_variant({{0}}), '<'), NULL, {_AS_TEXT_SQL})"
)
# An unquoted 64-bit integer with no decimal point or exponent.
INTEGER = FieldType(
    "bigint", "false", "if(schema_of_variant({0}) = 'BIGINT', bigint({0}), NULL)"
)
# An unquoted number, including NaN.
NUMBER = FieldType(
    "double",
    _NOT_FINITE_SQL,
    "if(schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double({0}), NULL)",
)
# A meter reading: a number (optionally quoted and whitespace-padded), true (1) or false (0).
LENIENT_NUMBER = NUMBER._replace(from_variant=_AS_LENIENT_NUMBER_SQL)
# Like LENIENT_NUMBER, but the empty string is parsed as 0.
MEASURE = NUMBER._replace(
    from_variant=f"if(string({{0}}) = '', 0, {_AS_LENIENT_NUMBER_SQL})"
)

# The field name is random so that a payload cannot spoof the end-of-input sentinel to hide trailing content.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def _parse_payload_sql(object_type: str) -> str:
    """Build SQL that parses ``payload`` wrapped in an array, followed by a sentinel to detect trailing content."""
    return f"""from_json(
        '{{"items":[' || payload || ',{{"{_END_SENTINEL}":0}}]}}',
        'items array<{object_type}>, malformed string',
        map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'malformed'))"""


def _extract_single_object_sql(parsed: str) -> str:
    """Build SQL that unwraps a ``_parse_payload_sql`` result, giving null unless the payload is exactly one object."""
    return f"""CASE WHEN {parsed}.malformed IS NULL AND size({parsed}.items) = 2
        AND get({parsed}.items, 1)['{_END_SENTINEL}'] IS NOT NULL THEN get({parsed}.items, 0) END"""


def _build_struct_type(types: dict[str, str]) -> str:
    return (
        "struct<"
        + "".join(f"{name}: {sql_type}, " for name, sql_type in types.items())
        + f"{_END_SENTINEL}: string>"
    )


def _parse_variant_fields_sql(fields: dict[str, FieldType]) -> str:
    """Build SQL that parses the fields via variants. Each ``transform`` only binds a value to a name for reuse."""
    exprs = {
        name: field_type.from_variant.format(f"doc.{name}")
        for name, field_type in fields.items()
    }
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    unreadable_sql = ", ".join(
        f"if(string(doc.{name}) IS NOT NULL AND ({expr}) IS NULL, '{name}', NULL)"
        for name, expr in exprs.items()
    )
    parse_sql = _parse_payload_sql(_build_struct_type(dict.fromkeys(fields, "variant")))
    return f"""transform(
        transform(array({parse_sql}), parsed -> {_extract_single_object_sql("parsed")}),
        doc -> CASE WHEN doc IS NOT NULL THEN struct({fields_sql}, array({unreadable_sql}) AS unreadable) END)[0]"""


def _allow_duplicate_keys(messages: DataFrame) -> None:
    """Keep the last value of duplicate keys in nested objects, as at the top level. Variants reject them by default."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_fields(messages: DataFrame, fields: dict[str, FieldType]) -> DataFrame:
    """Parse the given top-level fields of ``payload`` into a ``fields`` struct column.

    A field is null if it is missing, null or invalid for its type; use ``is_unreadable`` to detect invalid values.
    """
    _allow_duplicate_keys(messages)
    parse_sql = _parse_payload_sql(
        _build_struct_type(
            {name: field_type.sql_type for name, field_type in fields.items()}
        )
    )
    ambiguous_sql = " OR ".join(
        field_type.may_mislead.format(f"_typed.{name}")
        for name, field_type in fields.items()
    )
    fields_sql = ", ".join(f"_typed.{name} AS {name}" for name in fields)
    fast_path_sql = f"struct({fields_sql}, CAST(NULL AS array<string>) AS unreadable)"
    return (
        messages.selectExpr("*", f"{parse_sql} AS _parsed")
        .selectExpr(
            "* EXCEPT (_parsed)", f"{_extract_single_object_sql('_parsed')} AS _typed"
        )
        .selectExpr(
            "* EXCEPT (_typed)",
            f"if(_typed IS NULL OR {ambiguous_sql}, {_parse_variant_fields_sql(fields)}, {fast_path_sql}) AS _read",
        )
        # The single-element explode blocks predicate pushdown, which would repeat the parsing in each filter.
        .selectExpr("* EXCEPT (_read)", "explode(array(_read)) AS fields")
    )


def is_object() -> Column:
    """Check whether a payload parsed by ``parse_fields`` is exactly one well-formed JSON object."""
    return F.isnotnull("fields")


def is_unreadable(*names: str) -> Column:
    """Return true if any of the fields has an invalid value for its type; otherwise false or null."""
    return F.expr(
        " OR ".join(f"array_contains(fields.unreadable, '{name}')" for name in names)
    )


def infer_field_types(messages: DataFrame) -> DataFrame:
    """Return one row per top-level field of each payload, with its ``field_name`` and ``json_type``.

    For duplicate keys, the last occurrence is used.
    """
    _allow_duplicate_keys(messages)
    deduped_entries_sql = """CASE WHEN size(array_distinct(map_keys(doc))) = size(doc) THEN map_entries(doc)
        ELSE filter(reverse(map_entries(doc)), (entry, i) -> array_position(reverse(map_keys(doc)), entry.key) = i + 1)
        END"""
    json_type_sql = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', 'VOI', 'null',
        'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')[left(schema_of_variant(_value), 3)]"""
    return (
        messages.selectExpr(
            "*", f"{_parse_payload_sql('map<string, variant>')} AS _parsed"
        )
        .selectExpr(
            "* EXCEPT (_parsed)", f"{_extract_single_object_sql('_parsed')} AS doc"
        )
        .selectExpr(
            "* EXCEPT (doc)", f"inline({deduped_entries_sql}) AS (field_name, _value)"
        )
        .selectExpr("* EXCEPT (_value)", f"{json_type_sql} AS json_type")
    )


def hash_payload() -> Column:
    """Return the 32-byte SHA-256 digest of ``payload``, used in its place in shuffles and streaming state."""
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def to_json_object(columns: Sequence[Column | str], floats: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object with explicit nulls.

    Spark quotes NaN and infinities. They are unquoted in the columns listed in ``floats``, because
    consumers rely on quoting to distinguish numbers from strings.
    """
    json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    has_non_finite = F.expr(
        " OR ".join(_NOT_FINITE_SQL.format(f"`{name}`") for name in floats) or "false"
    )
    names_pattern = "|".join(re.escape(name) for name in floats)
    unquoted = F.regexp_replace(
        json, f'([{{,]"(?:{names_pattern})":)"(NaN|-?Infinity)"', "$1$2"
    )
    return F.when(has_non_finite, unquoted).otherwise(json)
