"""Test ingestion health reports against hand-computed results. All events are synthetic."""

from datetime import timedelta

from assayline.plans.models import unusual_session_scores
from assayline.reports.drift import count_parse_differences
from assayline.reports.lateness import count_timestamp_anomalies
from assayline.reports.loads import waiting_messages
from assayline.reports.rejects import summarize_lost_orders
from assayline.reports.resends import count_lookback_misses
from assayline.reports.sales import compute_order_completeness
from assayline.schemas import MESSAGE_SCHEMA, QUARANTINE, SILVER_SCHEMA
from tests.rows import (
    DAY_ONE,
    START,
    START_MS,
    epoch_ms_after_start,
    event,
    make_dataframe,
    make_message,
    values,
)


def make_ingest_date_override(days: int) -> dict:
    return {"ingest_date": DAY_ONE + timedelta(days=days)}


def test_lost_order_revenue_is_counted_once_despite_duplicates_or_malformed_type(spark):
    invalid_type_fields = {
        "event_type": " Purchase ",
        "_reject_reasons": ["invalid_event_type"],
    }
    rejected = [
        event("resent", 1, price=10.0),
        event("resent", 1, price=10.0),
        event("resent", 2, price=11.0, **make_ingest_date_override(1)),
        event("misspelt", 3, price=7.0, **invalid_type_fields),
        event(None, 4, price=1.0),
        event(None, 5, price=2.0),
        event("stored", 6, price=100.0),
        event("view", 7, event_type="page_view"),
    ]
    report = summarize_lost_orders(
        make_dataframe(spark, rejected, QUARANTINE),
        make_dataframe(spark, [event("stored")]),
    )
    assert values(report, "*") == [
        (DAY_ONE, "invalid_event_type", 1, 1, 7.0),
        (DAY_ONE, "missing_user_id", 4, 3, 13.0),
        (DAY_ONE + timedelta(days=1), "missing_user_id", 1, 1, 0.0),
    ]


def test_backlog_distinguishes_pending_and_skipped_messages(spark):
    messages = [
        make_message("{}", n) | {"msg_timestamp": START + timedelta(seconds=n)}
        for n in range(5)
    ]
    ingested_df = make_dataframe(spark, [event(offset=n) for n in (0, 2, 2)])
    report = waiting_messages(
        make_dataframe(spark, messages, MESSAGE_SCHEMA), ingested_df
    )
    metric_columns = (
        "topic_messages",
        "waiting_messages",
        "overtaken_messages",
        "wait_seconds",
    )
    assert values(report, *metric_columns) == [(5, 3, 1, 3.0)]


def test_lookback_gap_is_measured_to_latest_valid_duplicate(spark):
    incoming = [
        event("a", **make_ingest_date_override(1)),
        event("a", **make_ingest_date_override(4)),
        event("b", **make_ingest_date_override(1)),
    ]
    incoming += [
        event("b", quantity=0, **make_ingest_date_override(9)),
        event("new", **make_ingest_date_override(9)),
    ]
    existing_df = make_dataframe(spark, [event("a"), event("b")])
    report = count_lookback_misses(
        make_dataframe(spark, incoming), existing_df, [0, 1, 4]
    )
    assert values(report, "*") == [(0, 2, 2, 4), (1, 2, 1, 4), (4, 2, 0, 4)]


def test_daily_completeness_increases_as_late_orders_arrive(spark):
    rows = [
        event(),
        event(),
        event(price=None),
        event(**make_ingest_date_override(2)),
        event(event_ts=None),
    ]
    assert values(compute_order_completeness(make_dataframe(spark, rows)), "*") == [
        (DAY_ONE, 0, 3, 8.0, 0.75),
        (DAY_ONE, 2, 1, 4.0, 1.0),
    ]


def test_timestamp_anomalies_are_classified_by_type(spark):
    timestamps = [
        START_MS,
        None,
        START_MS // 1000,
        START_MS * 1000,
        2**63 - 1,
        epoch_ms_after_start(hours=2),
        0,
        -1,
    ]
    report = count_timestamp_anomalies(
        make_dataframe(spark, [event(event_ts=ts) for ts in timestamps])
    )
    assert dict(values(report, "fault", "row_count")) == {
        "missing": 1,
        "in_seconds": 1,
        "in_microseconds": 1,
        "out_of_range": 1,
        "ahead": 1,
        "long_past": 2,
    }


def test_parse_audit_distinguishes_gained_lost_and_changed_values(spark):
    rows = [
        event(price=price, event_raw='{"price": 4}') for price in (4.0, None, None, 5.0)
    ]
    report = count_parse_differences(make_dataframe(spark, [*rows, event()])).filter(
        "column_name = 'price'"
    )
    assert values(report, "*") == [(DAY_ONE, "price", 5, 2, 1, 1)]


def test_only_crawler_session_is_flagged_as_anomalous(spark, tmp_path):
    event_types = ("page_view", "add_to_cart", "purchase")
    rows = [
        event(session_id=f"s{n}", event_type=event_type)
        for n in range(50)
        for event_type in event_types
    ]
    rows += [event(session_id="crawler", event_type="page_view")] * 300
    make_dataframe(spark, rows, SILVER_SCHEMA).write.parquet(
        f"{tmp_path}/silver_history.parquet"
    )
    scores_df = unusual_session_scores(spark, str(tmp_path))
    assert scores_df.count() == 51 and values(
        scores_df.filter("is_unusual"), "session_id"
    ) == ["crawler"]
