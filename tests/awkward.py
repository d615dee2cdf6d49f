"""Generate a synthetic snapshot dense with edge cases. Its malformed payloads are intentional."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from assayline import schemas
from assayline.functions.clock import DAY_MS, MAX_EVENT_MS, MIN_EVENT_MS, MINUTE_MS
from tests.rows import START, START_MS, make_arrow_table, make_message

_VALID_TYPES = [*schemas.EVENT_TYPES * 6, None]
_INVALID_TYPES = ["", "Purchase", " page_view ", "\tpurchase", "refund"]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_TEXTS = ["", " ", "café", "café", "～", "\U0001f600"]
_EDGE_CASE_TEXTS_WITH_NULL = [None, *_EDGE_CASE_TEXTS]
_PRICES = [
    0.0,
    0.01,
    4.99,
    5.0,
    5.01,
    10.01,
    19.99,
    39.92,
    40.0,
    1234.56,
    100_000.0,
    100_000.01,
]
_INVALID_TIMESTAMPS = [
    None,
    2**63 - 1,
    -(2**63),
    MIN_EVENT_MS - 1,
    MAX_EVENT_MS + 1,
    START_MS * 1000,
]
_HISTORICAL_TIMESTAMPS = [
    0,
    -1,
    START_MS // 1000,
    MIN_EVENT_MS + DAY_MS,
    -12_219_724_800_000,
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 7) -> str:
    """Write every table of a snapshot to ``output_dir``."""
    rng = random.Random(seed)
    silver = [
        _generate_row(rng, index, days=40, valid=True) | {"event_id": f"e{index}"}
        for index in range(900)
    ]
    for row, name in zip(silver, _EDGE_CASE_TEXTS):
        row["event_id"] = name
    silver[-1] |= {"event_ts": MAX_EVENT_MS, "event_type": "purchase"}

    bronze = [
        _generate_row(rng, index, days=3, valid=rng.random() < 0.8)
        for index in range(700)
    ]
    bronze += rng.sample(bronze, 30) + [
        _make_reloaded_row(row) for row in rng.sample(bronze[:300], 30)
    ]

    quarantine = [
        _generate_row(rng, index, days=260, valid=False) for index in range(300)
    ]
    quarantine += rng.sample(quarantine, 20) + [
        _make_reloaded_row(row) for row in quarantine[::9]
    ]

    catalog = [
        {
            "product_id": f"p{n}",
            "title": rng.choice(["Hoe", None]),
            "category": _generate_category(rng),
        }
        for n in range(9)
    ]
    tables = {
        "silver_history": make_arrow_table(silver, schemas.SILVER_SCHEMA),
        "bronze_events": make_arrow_table(bronze, schemas.BRONZE_SCHEMA),
        "quarantine_history": make_arrow_table(quarantine, schemas.QUARANTINE),
        "topic_messages": make_arrow_table(
            _generate_messages(rng), schemas.MESSAGE_SCHEMA
        ),
        "product_catalog": make_arrow_table(catalog, schemas.CATALOG_SCHEMA),
        **_generate_order_tables(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        (output_dir / f"{name}.parquet").mkdir()
        for part, batch in enumerate(shuffled.to_batches(math.ceil(len(table) / 3))):
            pq.write_table(
                table.from_batches([batch]),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_category(rng: random.Random) -> str | None:
    return _maybe_inject_edge_case(
        rng,
        rng.choice(["garden", "toys"]),
        [None, None, "Toys", *_EDGE_CASE_TEXTS],
        0.2,
    )


def _generate_event_fields(rng: random.Random, now_ms: int, valid: bool) -> dict:
    """Generate one event. About a third share hot keys for event, user, session and product."""
    is_hot_key = rng.random() < 1 / 3
    # Timestamps fall within 1 ms of a half hour, to produce ties and hit window boundaries.
    event_ts = (
        now_ms
        - rng.choice([0, 0, 0, 1, 2, 3, 48]) * 30 * MINUTE_MS
        + rng.choice([0, 0, 1, -1])
    )
    fields = {
        "event_id": (
            "stuck"
            if is_hot_key
            else _maybe_inject_edge_case(
                rng, f"e{rng.randrange(850, 1200)}", _EDGE_CASE_TEXTS
            )
        ),
        "event_type": rng.choice(_VALID_TYPES),
        "user_id": (
            "guest"
            if is_hot_key
            else _maybe_inject_edge_case(
                rng, f"u{rng.randrange(150)}", _EDGE_CASE_TEXTS
            )
        ),
        "session_id": (
            "kiosk"
            if is_hot_key
            else _maybe_inject_edge_case(rng, f"s{rng.randrange(2500)}", [None, ""])
        ),
        "product_id": (
            "p0"
            if is_hot_key
            else _maybe_inject_edge_case(
                rng, f"p{rng.randrange(12)}", _EDGE_CASE_TEXTS_WITH_NULL
            )
        ),
        "category": _generate_category(rng),
        "price": _maybe_inject_edge_case(
            rng, rng.choice(_PRICES), [None, None, math.nan, math.inf], 0.05
        ),
        "quantity": _maybe_inject_edge_case(
            rng, rng.randint(1, 3), [None, 50, 51, 999]
        ),
        "country": rng.choice(["FR", "FR", "fr", None]),
        "device": rng.choice(["mobile", "desktop", "", None]),
        "event_ts": _maybe_inject_edge_case(
            rng, event_ts, _INVALID_TIMESTAMPS + _HISTORICAL_TIMESTAMPS
        ),
    }
    if rng.random() < 0.1:
        fields["session_id"] = rng.choice(["kiosk", "till"])
    invalid_values = {
        "event_id": None,
        "user_id": None,
        "event_type": rng.choice(_INVALID_TYPES),
        "price": rng.choice([-0.01, -math.inf]),
        "quantity": rng.choice([0, -1]),
    }
    invalid_fields = (
        [] if valid else rng.sample(list(invalid_values), rng.choice([1, 1, 1, 2, 5]))
    )
    return fields | {name: invalid_values[name] for name in invalid_fields}


def _generate_payload(rng: random.Random, fields: dict) -> str | None:
    payload = dict(fields)
    if fields["price"] is not None and not math.isfinite(fields["price"]):
        payload["price"] = json.dumps(fields["price"])
    schema_drift_cases = [
        {"price": "12,5"},
        {"price": "12.50", "quantity": "2"},
        {"quantity": 1.5, "coupon": 2025},
        {"quantity": 2**40, "coupon": "LEAF", "tags": []},
        {"coupon": 1.5, "client": {"app": 7, "build": "-12"}, "gift": True},
        {"client": "none", "User_ID": None},
    ]
    text = json.dumps(
        payload | _maybe_inject_edge_case(rng, {}, schema_drift_cases, 0.3)
    )
    malformed_payloads = [
        None,
        "",
        "ping",
        "17",
        "null",
        "{}",
        f"[{text}]",
        text[:-9],
        f"{text} and more",
    ]
    return _maybe_inject_edge_case(rng, text, malformed_payloads)


def _generate_row(rng: random.Random, index: int, days: int, valid: bool) -> dict:
    since_start = timedelta(minutes=30 * rng.randrange(days * 48))
    ingest_ts = START + since_start
    fields = _generate_event_fields(
        rng, START_MS + since_start // timedelta(milliseconds=1), valid
    )
    load_ts = ingest_ts + timedelta(microseconds=rng.choice([0, 0, 1, 1500, 10**7]))
    return fields | {
        "event_raw": _generate_payload(rng, fields),
        "kafka_ingest_ts": ingest_ts,
        "kafka_partition": index % 3,
        "kafka_offset": index // 3 + 40 * (index // 150) + index // 60,
        "bronze_load_ts": load_ts,
        "ingest_date": load_ts.date(),
        "silver_load_ts": load_ts,
        "_reject_reasons": rng.choice([["a"], ["a", "b"], ["b", "b", None], []]),
        "_is_valid": False,
        "quarantined_ts": load_ts,
    }


def _make_reloaded_row(row: dict) -> dict:
    reload_ts = row["bronze_load_ts"] + timedelta(hours=20)
    return row | {
        "bronze_load_ts": reload_ts,
        "ingest_date": reload_ts.date(),
        "quarantined_ts": reload_ts,
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate messages whose valid events pass the Silver suite, so that they reach Gold."""
    messages = []
    for index in range(400):
        fields = _generate_event_fields(
            rng, START_MS + index * 30 * MINUTE_MS, valid=rng.random() < 0.8
        )
        fields["product_id"] = fields["product_id"] or "p1"
        fields["event_ts"] = fields["event_ts"] or 0
        fields["quantity"] = min(fields["quantity"] or 0, 50)
        if fields["price"] is not None and fields["price"] > 100_000:
            fields["price"] = 7.25
        message = make_message(
            _generate_payload(rng, fields), 200 + index // 4, index % 4
        )
        messages.append(
            message | {"msg_timestamp": START + timedelta(minutes=9 * index)}
        )
    return [*messages, messages[-1] | {"msg_partition": 9}]


def _generate_order_tables(rng: random.Random) -> dict:
    line_items = [
        {
            "l_orderkey": _maybe_inject_edge_case(rng, rng.randrange(60), [0], 1 / 3),
            "l_linenumber": _maybe_inject_edge_case(rng, rng.randrange(7), [None]),
            "l_shipdate": _maybe_inject_edge_case(rng, START, [None]),
            "l_returnflag": _maybe_inject_edge_case(
                rng, rng.choice("ANR"), [None, "a", ""]
            ),
            "l_quantity": _maybe_inject_edge_case(rng, 50.0, [None, math.nan, 1.0]),
            "l_extendedprice": _maybe_inject_edge_case(
                rng, 0.0, [None, math.nan, math.inf, -1.0]
            ),
        }
        for _ in range(200)
    ]
    line_item_schema = schemas.build_schema(
        l_orderkey=schemas.LONG,
        l_linenumber=schemas.INT,
        l_shipdate=schemas.TIMESTAMP,
        l_returnflag=schemas.STRING,
        l_quantity=schemas.DOUBLE,
        l_extendedprice=schemas.DOUBLE,
    )
    orders = [{"o_orderkey": key} for key in range(55)]
    return {
        "lineitem": make_arrow_table(line_items, line_item_schema),
        "orders": make_arrow_table(
            orders, schemas.build_schema(o_orderkey=schemas.LONG)
        ),
    }
