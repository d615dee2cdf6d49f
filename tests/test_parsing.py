"""Test JSON payload parsing. The malformed payloads here are synthetic."""

import json
import math

from pyspark.sql import functions as F

from assayline.operators.parsing import bronze_rows, parse_events, reparse_payloads
from assayline.reports.drift import profile_payload_fields
from assayline.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from assayline.sources.topic import from_kafka_records
from tests.rows import DAY_ONE, START, event, make_dataframe, make_message, values


def _get_non_null_fields(row, columns) -> dict:
    return {name: row[name] for name in columns if row[name] is not None}


def _parse_payloads(spark, payloads) -> list[dict]:
    df = make_dataframe(
        spark,
        [event(offset=n, event_raw=payload) for n, payload in enumerate(payloads)],
    )
    return [
        _get_non_null_fields(row, EVENT_SCHEMA.names)
        for row in parse_events(df).sort("kafka_offset").collect()
    ]


def test_fields_are_parsed_independently(spark):
    cases = {
        '{"event_id": "a", "price": 7, "other": [1]}': {"event_id": "a", "price": 7.0},
        '{"event_id": "a", "price": "7", "quantity": 2.0, "event_ts": "9"}': {
            "event_id": "a"
        },
        '{"quantity": 2147483648, "event_ts": 2147483648}': {"event_ts": 2147483648},
        '{"event_ts": 9223372036854775808, "quantity": -3}': {"quantity": -3},
        '{"price": {"x": 1}, "quantity": [1], "event_ts": true, "device": "tv"}': {
            "device": "tv"
        },
        '{"price": "-Infinity"}': {"price": -math.inf},
        '{"price": "+INF", "Event_Id": "a", "user_id": null}': {},
        '{"user_id": 5, "device": false}': {"user_id": "5", "device": "false"},
        '{"category": {"a":[1]}}': {"category": '{"a":[1]}'},
        ' {"event_id": ""}\n': {"event_id": ""},
    }
    assert _parse_payloads(spark, cases) == list(cases.values())
    assert math.isnan(_parse_payloads(spark, ['{"price": "NaN"}'])[0]["price"])


def test_duplicate_json_key_keeps_last_value(spark):
    payloads = ['{"quantity": 1, "quantity": 2}', '{"quantity": 1, "quantity": "2"}']
    payloads += [
        '{"price":1,"price":{"a":1,"a":2}}',
        '{"price": {"a": 1, "a": 2}, "price": 1e999}',
    ]
    assert _parse_payloads(spark, payloads) == [
        {"quantity": 2},
        {},
        {},
        {"price": math.inf},
    ]


def test_json_injection_into_parser_wrapper_is_treated_as_malformed(spark):
    valid_payload = '{"event_id":"x","user_id":"u","price":5}'
    suffixes = [
        '],"tags":["a"',
        '],"complete":true} junk',
        f'],"values":[{valid_payload}',
        ",{}]}",
        ",null",
    ]
    payloads = [valid_payload + suffix for suffix in suffixes]
    assert not any(_parse_payloads(spark, payloads))
    events_df = make_dataframe(
        spark, [event(event_raw=payload) for payload in payloads]
    )
    assert set(values(reparse_payloads(events_df), "price")) == {None}
    messages_df = make_dataframe(
        spark,
        [make_message(payload, n) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert values(
        profile_payload_fields(messages_df), "json_type", "message_count"
    ) == [("unreadable", 5)]


def test_malformed_or_non_object_json_yields_no_fields(spark):
    valid_payload = json.dumps(
        {"event_id": "a", "price": "x", "client": {"app": "b"}, "quantity": 12}
    )
    truncated = [valid_payload[:length] for length in range(len(valid_payload))]
    with_extra_content = [f"[{valid_payload}]", f"{valid_payload} x", valid_payload * 2]
    other_invalid = [None, "ping", "17", "null", "{'event_id': 'a'}"]
    assert not any(
        _parse_payloads(spark, truncated + with_extra_content + other_invalid)
    )


def test_kafka_record_with_invalid_utf8_or_null_value_yields_one_bronze_row(spark):
    kafka_df = make_dataframe(
        spark,
        [make_message(b'{"event_id": "\xff"}', 3, 1), make_message(None, 4)],
        MESSAGE_SCHEMA,
    )
    kafka_df = kafka_df.toDF(
        *"key value topic partition offset timestamp timestampType".split()
    )
    just_before_midnight = F.lit(START.replace(hour=23, minute=59))
    bronze_df = bronze_rows(from_kafka_records(kafka_df), just_before_midnight)
    assert values(
        bronze_df, "kafka_offset", "event_id", "event_raw", "ingest_date"
    ) == [
        (3, "�", '{"event_id": "�"}', DAY_ONE),
        (4, None, None, DAY_ONE),
    ]


def test_reparse_accepts_only_plain_numeric_strings(spark):
    long_digits = "7" * 45
    cases = {
        '{"price": "-12.50", "quantity": "007"}': {"price": -12.5, "quantity": 7},
        '{"price": 1e3, "event_ts": 1e3}': {"price": 1000.0},
        '{"price": "1e3", "quantity": "+1", "event_ts": "1\\n"}': {},
        '{"price": "NaN", "quantity": 2.0, "event_ts": "9223372036854775808"}': {},
        '{"price": "12.", "quantity": "٣"}': {},
        '{"coupon": 5, "client": {"app": "x", "build": "41"}}': {
            "coupon": "5",
            "client_app": "x",
            "client_build": 41,
        },
        '{"coupon": 5.0, "client": {"app": true}}': {},
        f'{{"coupon": {long_digits}}}': {"coupon": long_digits},
        '{"client": [{"app": "x"}], "coupon": "c"}': {"coupon": "c"},
    }
    rows = [
        event(offset=n, event_raw=payload, price=None)
        for n, payload in enumerate(cases)
    ]
    reparsed = (
        reparse_payloads(make_dataframe(spark, rows)).sort("kafka_offset").collect()
    )
    columns = ["price", "quantity", "event_ts", "coupon", "client_app", "client_build"]
    assert [_get_non_null_fields(row, columns) for row in reparsed] == list(
        cases.values()
    )
    assert [row.recovered for row in reparsed] == [
        "price" in expected for expected in cases.values()
    ]


def test_field_profile_counts_duplicate_keys_once_and_skips_empty_objects(spark):
    payloads = [
        '{"a": 1, "price": null, "a": [2]}',
        "{}",
        "[]",
        None,
        '{"": {"b": 1, "b": 2}}',
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(payload, n) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert values(
        profile_payload_fields(messages_df), "json_type", "field_name", "message_count"
    ) == [
        ("array", "a", 1),
        ("null", "price", 1),
        ("object", "", 1),
        ("unreadable", None, 2),
    ]


def test_field_profile_distinguishes_strings_from_other_types_despite_escapes(spark):
    payloads = [
        json.dumps({'say "hi" ': "1", "path": "\\", "n": 1}),
        '{" n": "[1]", "n": ""}',
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(payload, n) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert values(profile_payload_fields(messages_df), "field_name", "json_type") == [
        (" n", "string"),
        ("n", "number"),
        ("n", "string"),
        ("path", "string"),
        ('say "hi" ', "string"),
    ]
