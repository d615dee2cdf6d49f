"""Fuzz tests comparing payload parsing with Python's JSON parser on corrupted synthetic data."""

import json
import random
import re
from collections import Counter

import pytest

from assayline.operators.parsing import parse_events, reparse_payloads
from assayline.reports.drift import profile_payload_fields
from assayline.schemas import MESSAGE_SCHEMA
from tests.rows import event, make_dataframe, make_message

_VALID_PAYLOAD = json.dumps(
    {
        "event_id": "a, b",
        "price": 12.5,
        "client": {"app": "ios", "build": "41"},
        "device": {"kind": ["tv", 1]},
        "quantity": 2,
        "coupon": 'say "hi"',
        "event_ts": 1700,
        "user_id": "u",
    }
)
_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(11)
    fragments = [
        *'{}[]",:\\ \t1.-ex',
        "",
        "",
        "null",
        '"x":1',
        "},",
        '"complete":true}',
    ]

    def corrupt_payload(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 1, 9]) :]
            )
        return text

    trailing_data_cases = [
        f'{_VALID_PAYLOAD},"x":1',
        f'{_VALID_PAYLOAD},"complete":true}}',
        f'{{}},"body":{_VALID_PAYLOAD}',
    ]
    return [
        _VALID_PAYLOAD,
        *trailing_data_cases,
        *(corrupt_payload(_VALID_PAYLOAD) for _ in range(20_000)),
    ]


def members(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_in_offset_order(spark, parse, texts):
    raw_df = make_dataframe(
        spark, [event(offset=n, event_raw=text) for n, text in enumerate(texts)]
    )
    return zip(texts, parse(raw_df).sort("kafka_offset").collect(), strict=True)


def test_ingest_extracts_correctly_typed_fields_from_valid_json_objects(spark, texts):
    for text, row in parse_in_offset_order(spark, parse_events, texts):
        payload = members(text) or {}
        for name, allowed_types in {
            "price": (int, float),
            "quantity": (int,),
            "event_ts": (int,),
        }.items():
            assert row[name] == (
                payload[name] if type(payload.get(name)) in allowed_types else None
            ), text
        for name in ("event_id", "device", "user_id"):
            is_string_or_null = payload.get(name) is None or isinstance(
                payload[name], str
            )
            assert (
                row[name] if is_string_or_null else json.loads(row[name])
            ) == payload.get(name), text


def test_reparsing_extracts_new_fields_from_valid_json_objects(spark, texts):
    for text, row in parse_in_offset_order(spark, reparse_payloads, texts):
        payload = members(text) or {}
        client = payload["client"] if isinstance(payload.get("client"), dict) else {}
        for actual, raw_value in [
            (row.coupon, payload.get("coupon")),
            (row.client_app, client.get("app")),
        ]:
            assert actual == (
                str(raw_value) if type(raw_value) in (str, int) else None
            ), text
        build_match = re.fullmatch("-?[0-9]+", str(client.get("build")))
        assert row.client_build == (int(build_match[0]) if build_match else None), text


def test_payload_profile_counts_fields_of_valid_json_objects(spark, texts):
    expected = Counter()
    for payload in map(members, texts):
        if payload is None:
            expected[None, "unreadable"] += 1
        else:
            expected.update(
                (name, _JSON_TYPES[type(value)]) for name, value in payload.items()
            )
    messages_df = make_dataframe(
        spark, [make_message(text, n) for n, text in enumerate(texts)], MESSAGE_SCHEMA
    )
    assert {
        row[:2]: row.message_count
        for row in profile_payload_fields(messages_df).collect()
    } == expected
