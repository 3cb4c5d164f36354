"""Test strict JSON parsing and serialization against Python's json module. Malformed payloads are synthetic."""

import json
import math
import random

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tripmetrics.functions.payloads import (
    INTEGER,
    MEASURE,
    NUMBER,
    LENIENT_NUMBER,
    SCALAR_TEXT,
    TEXT,
    infer_field_types,
    is_object,
    is_unreadable,
    parse_fields,
    to_json_object,
)

UNREADABLE = "unreadable"
FIELD_TYPES = {
    "text": TEXT,
    "scalar": SCALAR_TEXT,
    "integer": INTEGER,
    "number": NUMBER,
    "reading": LENIENT_NUMBER,
}

# Maps each JSON value to its expected parsed value for each field type, in FIELD_TYPES order.
PARSING_CASES = {
    "null": (None, None, None, None, None),
    "6": ("6", "6", 6, 6.0, 6.0),
    "-6": ("-6", "-6", -6, -6.0, -6.0),
    "6.0": ("6.0", "6.0", UNREADABLE, 6.0, 6.0),
    "0.0": ("0.0", "0.0", UNREADABLE, 0.0, 0.0),
    "120.0": ("120.0", "120.0", UNREADABLE, 120.0, 120.0),
    "6.50": ("6.5", "6.5", UNREADABLE, 6.5, 6.5),
    "12345678.0": ("12345678.0", "12345678.0", UNREADABLE, 12345678.0, 12345678.0),
    "1e2": ("100.0", "100.0", UNREADABLE, 100.0, 100.0),
    str(2**63 - 1): (str(2**63 - 1), str(2**63 - 1), 2**63 - 1, 2.0**63, 2.0**63),
    str(2**63): (str(2**63), str(2**63), UNREADABLE, 2.0**63, 2.0**63),
    "NaN": ("NaN", "NaN", UNREADABLE, math.nan, math.nan),
    "true": ("true", "true", UNREADABLE, UNREADABLE, 1.0),
    "false": ("false", "false", UNREADABLE, UNREADABLE, 0.0),
    '"6"': ("6", "6", UNREADABLE, UNREADABLE, 6.0),
    '" 1.5e1 "': (" 1.5e1 ", " 1.5e1 ", UNREADABLE, UNREADABLE, 15.0),
    '"NaN"': ("NaN", "NaN", UNREADABLE, UNREADABLE, math.nan),
    '""': ("", "", UNREADABLE, UNREADABLE, UNREADABLE),
    '" "': (" ", " ", UNREADABLE, UNREADABLE, UNREADABLE),
    '"true"': ("true", "true", UNREADABLE, UNREADABLE, UNREADABLE),
    '"null"': ("null", "null", UNREADABLE, UNREADABLE, UNREADABLE),
    '"1.5d"': ("1.5d", "1.5d", UNREADABLE, UNREADABLE, UNREADABLE),
    '"0x1p3"': ("0x1p3", "0x1p3", UNREADABLE, UNREADABLE, UNREADABLE),
    '"12,50"': ("12,50", "12,50", UNREADABLE, UNREADABLE, UNREADABLE),
    '"[1]"': ("[1]", "[1]", UNREADABLE, UNREADABLE, UNREADABLE),
    r'"\"é\n"': ('"é\n', '"é\n', UNREADABLE, UNREADABLE, UNREADABLE),
    "[1]": ("[1]", UNREADABLE, UNREADABLE, UNREADABLE, UNREADABLE),
    "[]": ("[]", UNREADABLE, UNREADABLE, UNREADABLE, UNREADABLE),
    "{}": ("{}", UNREADABLE, UNREADABLE, UNREADABLE, UNREADABLE),
}


def create_payload_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


def test_each_field_type_parses_independently_of_other_fields(spark):
    expected = {}
    for json_value, expected_values in PARSING_CASES.items():
        for field_name, expected_value in zip(FIELD_TYPES, expected_values):
            for other_value in ("1", "[1]"):
                expected[
                    f'{{"other": {other_value}, "{field_name}": {json_value}}}'
                ] = (field_name, expected_value)
    parsed_df = parse_fields(
        create_payload_df(spark, expected), FIELD_TYPES | {"other": NUMBER}
    )
    for row in parsed_df.select(
        "payload", "fields", is_unreadable(*FIELD_TYPES).alias("bad")
    ).collect():
        field_name, expected_value = expected[row.payload]
        assert_same_rows(
            [(row.payload, UNREADABLE if row.bad else row.fields[field_name])],
            [(row.payload, expected_value)],
        )


def test_empty_measure_parses_as_zero(spark):
    parsed_df = parse_fields(
        create_payload_df(spark, ['{"price": ""}']), {"price": MEASURE}
    )
    assert parsed_df.select("fields.price").first()[0] == 0.0


def test_is_object_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    payloads = {
        "",
        " {} ",
        "{},{}",
        "{}]",
        '{"a": 1,}',
        '{"a": 01}',
        "{a: 1}",
        '{"a": "x\ny"}',
        '{"a": 1} // note',
    }
    payloads |= {
        '{"price":1},{"end_mark":0}]} junk',
        '{"zz":1,"quote":{"a":1,"a":2}}',
        '{"id":{"a":1,"a":2}}',
    }
    for _ in range(3000):
        characters = list(
            '{"id": "d\\"1", "quote": {"id": [1, null]}, "price": -1.5e2, "ok": true}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 0e.\n']
            )
        payloads.add("".join(characters))

    def parses_as_dict(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    parsed_df = parse_fields(
        create_payload_df(spark, payloads), {"id": TEXT, "price": MEASURE}
    )
    expected = [(payload, parses_as_dict(payload)) for payload in payloads]
    assert_same_rows(parsed_df.select("payload", is_object()).collect(), expected)


def test_parses_only_top_level_fields_and_keeps_last_duplicate_key(spark):
    expected_prices = {
        '{"quote": {"price": 1}}': None,
        '{"price": 1, "price": 2}': 2.0,
        '{"price": "x", "price": 3}': 3.0,
    }
    expected_prices |= {
        '{"PRICE": 4}': None,
        r'{"price": 5}': 5.0,
        '{"end_mark": "x", "price": 6}': 6.0,
    }
    parsed_df = parse_fields(
        create_payload_df(spark, expected_prices), {"price": MEASURE}
    )
    assert (
        dict(parsed_df.select("payload", "fields.price").collect()) == expected_prices
    )


def test_filtering_on_parsed_fields_does_not_reparse_json(spark):
    parsed_df = parse_fields(create_payload_df(spark, ["{}"]), {"price": MEASURE})
    assert get_physical_plan(parsed_df.filter("fields.price > 1")).count(
        "from_json"
    ) == get_physical_plan(parsed_df).count("from_json")


def test_infers_field_types_without_schema(spark):
    payload = '{"a": 1, "a": "x", "b": NaN, "": null, "c": [], "d": {"e": 1}, "f": false, "g": 1.5, "h": "NaN"}'
    result_df = infer_field_types(
        create_payload_df(spark, [payload, "[1]", None, "{}"])
    ).select("field_name", "json_type")
    assert dict(result_df.collect()) == {
        "a": "string",
        "b": "number",
        "": "null",
        "c": "array",
        "d": "object",
        "f": "boolean",
        "g": "number",
        "h": "string",
    }


def test_serialization_preserves_nulls_and_unquotes_only_float_nan(spark):
    rows = [
        ("NaN", math.nan),
        (',"price":"NaN"', -math.inf),
        (None, None),
        ("😀\n", 1e-300),
    ]
    serialized_df = spark.createDataFrame(rows, "note string, price double").select(
        to_json_object(["note", F.col("price")], floats=["price"])
    )
    assert_same_rows(
        [json.loads(payload).values() for (payload,) in serialized_df.collect()], rows
    )
