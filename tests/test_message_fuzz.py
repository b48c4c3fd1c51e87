"""Fuzz tests comparing message parsing with Python's JSON parser. The corrupted messages are synthetic."""

import json
import math
import re
from random import Random

import pytest

from luxfield.operators import live, messages
from tests.support import (
    NOON,
    add_seconds,
    make_topic_message,
    frame,
    sort_nulls_first,
    collect_tuples,
)

VALUES = [
    "a",
    "",
    "12",
    "true",
    '{"k": 1}',
    "[",
    "é\n",
    "2.5",
    7,
    -0.25,
    1e30,
    True,
    None,
    {"k": [1]},
    [],
]
MUTATION_TOKENS = [
    '"',
    ",",
    ":",
    "[",
    "]",
    "{",
    "}",
    " ",
    "\n",
    "\\",
    "0",
    "-",
    ".",
    "e",
    "'",
    "null",
    "],[",
    '"status":',
]


@pytest.fixture(scope="module")
def texts():
    """Generate payloads with values of every JSON type, applying one or two mutations to about half of them."""
    rng = Random(11)

    def generate_reading():
        defaults = {
            "sensor_id": "a",
            "timestamp": "2025-04-07T12:00:00Z",
            "light_intensity": 1.5,
        }
        fuzzed_keys = rng.sample(
            [*defaults, "sensor_set_id", "status", "wifi_dbm"], rng.randrange(3)
        )
        return defaults | {key: rng.choice(VALUES) for key in fuzzed_keys}

    def mutate_payload(payload):
        offset = rng.choice(
            [
                0,
                len(payload),
                *(match.end() for match in re.finditer(r"[\[{},]|: ", payload)),
            ]
        )
        return (
            payload[:offset]
            + rng.choice(["", *MUTATION_TOKENS])
            + payload[offset + rng.randrange(2) :]
        )

    def generate_payload():
        elements = [
            rng.choice([generate_reading(), generate_reading(), rng.choice(VALUES)])
            for _ in range(rng.randrange(4))
        ]
        payload = json.dumps(rng.choice([elements, elements, *elements]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            payload = mutate_payload(payload)
        return payload

    return [generate_payload() for _ in range(4000)]


def parse_valid_json(payloads):
    """Yield the index and parsed value of each payload that is valid JSON."""
    for message_index, payload in enumerate(payloads):
        try:
            yield message_index, json.loads(payload)
        except ValueError:
            continue


def test_validation_accepts_only_json_objects_and_non_empty_arrays(spark, texts):
    raw_df = frame(
        spark,
        "raw_messages",
        [
            (payload, add_seconds(message_index))
            for message_index, payload in enumerate(texts)
        ],
    )
    valid_df = messages.validate_payloads(raw_df).filter("reading_count > 0")
    assert collect_tuples(valid_df, "ingestion_time", "reading_count") == [
        (add_seconds(message_index), len(parsed) if isinstance(parsed, list) else 1)
        for message_index, parsed in parse_valid_json(texts)
        if isinstance(parsed, dict | list) and parsed != []
    ]


def test_live_values_are_extracted_only_when_json_type_matches(spark, texts):
    field_types = {
        "sensor_id": (str,),
        "status": (str,),
        "wifi_dbm": (int,),
        "light_intensity": (int, float),
    }

    def get_expected_value(element, key):
        value = element.get(key)
        return (
            value
            if type(value) in field_types[key] and value not in (math.inf, -math.inf)
            else None
        )

    expected = [
        (
            message_index,
            element_index,
            "status" in element,
            *(get_expected_value(element, key) for key in field_types),
        )
        for message_index, parsed in parse_valid_json(texts)
        for element_index, element in enumerate(
            parsed if isinstance(parsed, list) else [parsed]
        )
        if isinstance(element, dict)
    ]
    messages_df = frame(
        spark,
        "topic_messages",
        [
            make_topic_message(message_index, NOON, payload)
            for message_index, payload in enumerate(texts)
        ],
    )
    validated_df = live.validate_readings(
        live.explode_message_elements(live.decode_distinct_messages(messages_df))
    )
    objects_df = validated_df.filter("has_status IS NOT NULL")
    assert collect_tuples(
        objects_df, "message_id", "element_index", "has_status", *field_types
    ) == sort_nulls_first(expected)
