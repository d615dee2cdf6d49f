"""Tests for row-level data quality rules."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.operators.gate import (
    STRICT_RULES,
    Rule,
    apply_quality_rules,
    filter_rejected_rows,
    filter_valid_rows,
)
from tests.rows import event, make_dataframe, values


@pytest.mark.parametrize(
    ("changes", "reasons"),
    [
        ({}, []),
        ({"event_id": None}, ["missing_event_id"]),
        ({"user_id": None}, ["missing_user_id"]),
        ({"event_type": "Purchase"}, ["invalid_event_type"]),
        ({"event_type": ""}, ["invalid_event_type"]),
        ({"price": -0.01}, ["negative_price"]),
        ({"quantity": 0}, ["non_positive_quantity"]),
        ({"event_id": "", "user_id": "", "price": 0.0}, []),
        ({"event_type": None, "price": None, "quantity": None, "event_ts": None}, []),
        ({"price": math.nan}, []),
    ],
)
def test_quality_rules_set_reject_reasons_and_validity(spark, changes, reasons):
    row = apply_quality_rules(make_dataframe(spark, [event() | changes])).first()
    assert (row["_reject_reasons"], row["_is_valid"]) == (reasons, not reasons)


def test_reject_reasons_list_all_violations_in_rule_order(spark):
    invalid_row = event(
        None, user_id=None, event_type="?", price=-1.0, quantity=-1, session_id=None
    )
    assert apply_quality_rules(
        make_dataframe(spark, [invalid_row]), STRICT_RULES
    ).first()["_reject_reasons"] == [
        "missing_event_id",
        "missing_user_id",
        "invalid_event_type",
        "negative_price",
        "non_positive_quantity",
        "missing_session_id",
    ]


def test_custom_rules_apply_to_any_schema(spark):
    rejected_df = filter_rejected_rows(
        spark.range(5), [Rule("odd", "id % 2 = 1"), Rule("large", "id > 2")]
    )
    assert values(rejected_df, "id", "_reject_reasons") == [
        (1, ["odd"]),
        (3, ["odd", "large"]),
        (4, ["large"]),
    ]


_FIELD_OVERRIDES = st.fixed_dictionaries(
    {
        "event_id": st.sampled_from([None, "", "e"]),
        "event_type": st.sampled_from([None, "purchase", "refund"]),
        "price": st.none() | st.floats(),
        "quantity": st.none() | st.integers(-2, 2),
    }
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(_FIELD_OVERRIDES, max_size=30))
def test_every_row_is_either_valid_or_rejected(spark, changes):
    df = make_dataframe(
        spark, [event(offset=n) | change for n, change in enumerate(changes)]
    )
    offsets = values(filter_valid_rows(df), "kafka_offset") + values(
        filter_rejected_rows(df), "kafka_offset"
    )
    assert sorted(offsets) == list(range(len(changes)))
