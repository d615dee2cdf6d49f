"""Tests for batch job outputs and idempotency."""

import math
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayline.jobs import gold, medallion, quarantine, silver
from assayline.jobs.compaction import compact, get_partition_file_stats
from assayline.jobs.replay import replay
from assayline.jobs.silver import LoadCounts, MergeCounts
from assayline.jobs.validation import ValidationError
from assayline.reports.funnel import build_funnel_conversion
from assayline.reports.sales import build_sales_by_category
from assayline.schemas import QUARANTINE, SILVER_SCHEMA
from assayline.session import temporary_settings
from assayline.sources.table import Table
from tests.faults import SimulatedCrash, crash_in_publish, crash_in_write
from tests.rows import (
    DAY_ONE,
    START,
    epoch_ms_after_start,
    event,
    make_dataframe,
    values,
)

DAY_TWO = DAY_ONE + timedelta(days=1)

BRONZE_ROWS = [
    event("a", 1, price=-1.0),
    event("a", 2, price=2.0),
    event("a", 3, price=3.0),
    event("b", 4),
    event("c", 5, ingest_date=DAY_TWO),
]


def append_to_quarantine(lake, rows) -> None:
    lake.quarantine.append(
        quarantine.with_month(make_dataframe(lake.spark, rows, QUARANTINE))
    )


def test_load_reports_counts_and_rerun_leaves_silver_unchanged(spark, lake):
    bronze_df = make_dataframe(spark, BRONZE_ROWS)
    assert silver.load(bronze_df, lake.silver, lake.quarantine) == LoadCounts(3, 3, 1)
    initial_rows = values(lake.silver.read(), "event_id", "price", "silver_load_ts")
    assert [row[:2] for row in initial_rows] == [("a", 2.0), ("b", 4.0), ("c", 4.0)]
    assert lake.silver.partitions() == [str(DAY_ONE), str(DAY_TWO)]

    assert silver.load(bronze_df, lake.silver, lake.quarantine) == LoadCounts(3, 0, 1)
    load_counts = silver.load(
        bronze_df, lake.silver, lake.quarantine, quarantine_once=True
    )
    assert load_counts == LoadCounts(3, 0, 0)
    assert (
        values(lake.silver.read(), "event_id", "price", "silver_load_ts")
        == initial_rows
    )


def test_load_without_rejected_rows_does_not_create_quarantine(spark, lake):
    silver.load(make_dataframe(spark, [event()]), lake.silver, lake.quarantine)
    assert not lake.quarantine.exists()


def test_load_retry_completes_partial_write(spark, lake, at_any_size):
    bronze_df = make_dataframe(spark, BRONZE_ROWS)
    with crash_in_write(lake.silver, after_rows=1), pytest.raises(SimulatedCrash):
        silver.load(bronze_df, lake.silver, lake.quarantine)
    assert silver.load(bronze_df, lake.silver, lake.quarantine).inserted == 2
    assert values(lake.silver.read(), "event_id") == ["a", "b", "c"]


def test_multi_day_load_leaves_one_file_per_partition(spark, lake, monkeypatch):
    monkeypatch.setattr(silver, "MAX_SMALL_FILES_PER_DAY", 4)
    rows = [
        event(f"e{n}", n, ingest_date=DAY_ONE + timedelta(days=n % 3))
        for n in range(90)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_counts = [
            silver.load(make_dataframe(spark, rows), lake.silver, lake.quarantine)
            for _ in range(2)
        ]
    assert load_counts == [LoadCounts(90, 90, 0), LoadCounts(90, 0, 0)]
    assert values(get_partition_file_stats(lake.silver), "files") == [1, 1, 1]


def test_load_handles_empty_input(spark, lake):
    for _ in range(2):
        assert silver.load(
            lake.bronze.read(), lake.silver, lake.quarantine
        ) == LoadCounts(0, 0, 0)
    assert lake.silver.read().isEmpty() and not compact(lake.silver)


def test_load_inserts_nothing_when_all_rows_are_rejected(spark, lake):
    bronze_df = make_dataframe(spark, [event(None)])
    for _ in range(2):
        assert silver.load(bronze_df, lake.silver, lake.quarantine) == LoadCounts(
            0, 0, 1
        )
    assert lake.silver.read().isEmpty()


def test_merge_deduplicates_against_full_history(spark, lake):
    silver.merge(make_dataframe(spark, [event("a")]), lake.silver)
    duplicate_df = make_dataframe(
        spark, [event("a", ingest_date=DAY_ONE + timedelta(days=3000))]
    )
    assert silver.merge(duplicate_df, lake.silver).inserted == 0


def test_backfill_retry_recovers_missing_earlier_partition(spark, lake):
    bronze_df = make_dataframe(
        spark, [*BRONZE_ROWS, event("b", 0, ingest_date=DAY_TWO)]
    )
    first_partition = replace(
        lake.silver, path=f"{lake.silver.path}/ingest_date={DAY_ONE}"
    )
    with crash_in_write(first_partition, after_rows=0), pytest.raises(SimulatedCrash):
        silver.backfill(bronze_df, lake.silver, lake.quarantine, [DAY_ONE, DAY_TWO])
    assert values(lake.silver.read(), "kafka_offset") == [5]
    silver.backfill(bronze_df, lake.silver, lake.quarantine, [DAY_ONE, DAY_TWO])
    assert values(lake.silver.read(), "kafka_offset") == [2, 4, 5]


def test_backfill_prefers_earlier_ingest_date_over_lower_offset(spark, lake):
    bronze_df = make_dataframe(
        spark, [*BRONZE_ROWS, event("b", 0, ingest_date=DAY_TWO)]
    )
    merge_counts = silver.backfill(
        bronze_df, lake.silver, lake.quarantine, [DAY_TWO, DAY_ONE]
    )
    assert merge_counts == {DAY_ONE: MergeCounts(2, 2), DAY_TWO: MergeCounts(2, 1)}
    rerun_counts = silver.backfill(bronze_df, lake.silver, lake.quarantine, [DAY_ONE])
    assert rerun_counts == {DAY_ONE: MergeCounts(2, 0)}
    assert values(lake.silver.read(), "kafka_offset") == [2, 4, 5]
    assert values(lake.quarantine.read(), "kafka_offset") == [1]


def test_quarantine_replay_is_idempotent(spark, lake):
    lake.silver.append(
        make_dataframe(
            spark, [event("known", session_id="owned", user_id="ann")], SILVER_SCHEMA
        )
    )
    rejected_rows = [
        event("a", 1, user_id=None, session_id="owned"),
        event("b", 2, event_type=" Purchase ", session_id="new", user_id="bo"),
        event("c", 3, user_id=None, session_id="new"),
    ]
    quarantine_df = make_dataframe(spark, rejected_rows, QUARANTINE)
    first_outcomes = values(replay(quarantine_df, lake.silver), "event_id", "outcome")
    assert first_outcomes == [
        ("a", "inserted"),
        ("b", "inserted"),
        ("c", "still_invalid"),
    ]
    assert "inserted" not in values(replay(quarantine_df, lake.silver), "outcome")
    assert values(lake.silver.read(), "event_id", "user_id", "event_type") == [
        ("a", "ann", "purchase"),
        ("b", "bo", "purchase"),
        ("known", "ann", "purchase"),
    ]


def test_expiry_rewrites_only_affected_partition_and_preserves_audit(
    spark, lake, tmp_path
):
    now = START + timedelta(days=180)
    timestamps = [START - timedelta(microseconds=1), START, START, now]
    append_to_quarantine(
        lake, [event(offset=n, quarantined_ts=ts) for n, ts in enumerate(timestamps)]
    )
    recent_files = lake.quarantine.read([now.date().replace(day=1)]).inputFiles()
    audit = quarantine.expiry_audit_table(spark, str(tmp_path / "audit"))

    assert values(quarantine.expire(lake.quarantine, audit, now), "rows_removed") == [
        0,
        0,
        1,
    ]
    assert values(quarantine.expire(lake.quarantine, audit, now), "rows_removed") == [
        0,
        0,
    ]
    assert values(lake.quarantine.read(), "kafka_offset") == [1, 2, 3]
    assert recent_files and set(recent_files) < set(lake.quarantine.read().inputFiles())
    assert values(audit.read(), "quarantined_date", "rows_removed") == [
        (timestamps[0].date(), 1)
    ]


@pytest.mark.parametrize("resumed_after", [timedelta(0), timedelta(hours=1)])
def test_expiry_audit_matches_rows_removed_after_retry(
    spark, lake, tmp_path, resumed_after
):
    append_to_quarantine(
        lake, [event(quarantined_ts=START + timedelta(days=days)) for days in (0, 40)]
    )
    audit = quarantine.expiry_audit_table(spark, str(tmp_path / "audit"))
    now = START + timedelta(days=999)
    original_empty_partition = Table.empty_partition

    def empty_and_crash(table: Table, month) -> None:
        original_empty_partition(table, month)
        raise SimulatedCrash

    with patch.object(Table, "empty_partition", empty_and_crash), pytest.raises(
        SimulatedCrash
    ):
        quarantine.expire(lake.quarantine, audit, now)
    assert lake.quarantine.read().count() == 1
    quarantine.expire(lake.quarantine, audit, now + resumed_after)
    assert (
        lake.quarantine.read().isEmpty()
        and sum(values(audit.read(), "rows_removed")) == 2
    )


def test_expiry_can_empty_the_table(spark, lake, tmp_path):
    append_to_quarantine(lake, [event()])
    audit = quarantine.expiry_audit_table(spark, str(tmp_path / "audit"))
    quarantine.expire(lake.quarantine, audit, START + timedelta(days=999))
    assert lake.quarantine.read().isEmpty()


def test_compaction_retry_does_not_lose_or_duplicate_rows(spark, lake):
    for _ in range(3):
        lake.bronze.append(make_dataframe(spark, BRONZE_ROWS).coalesce(1))
    initial_rows = values(lake.bronze.read(), *lake.bronze.schema.names)
    partition_filter = F.col("ingest_date") == DAY_ONE
    with crash_in_publish(lake.bronze), pytest.raises(SimulatedCrash):
        compact(lake.bronze, partition_filter)
    compact(lake.bronze, partition_filter)
    assert values(lake.bronze.read(), *lake.bronze.schema.names) == initial_rows
    assert values(get_partition_file_stats(lake.bronze), "ingest_date", "files") == [
        (DAY_ONE, 1),
        (DAY_TWO, 3),
    ]


def test_compaction_can_sort_rows_within_files(spark, lake):
    for hour in (2, 0, 1):
        lake.silver.append(
            make_dataframe(
                spark,
                [event(str(hour), event_ts=epoch_ms_after_start(hours=hour))],
                SILVER_SCHEMA,
            )
        )
    compact(lake.silver, sort_by=["event_type", "event_ts"])
    assert [row.event_id for row in lake.silver.read().collect()] == ["0", "1", "2"]


def test_sales_count_only_purchases_and_distinct_buyers(spark):
    rows = [
        event(price=7.5, quantity=2, user_id="ann"),
        event(price=3.0, quantity=1, user_id="ann"),
        event(price=None, user_id="bo"),
        event(event_type="page_view", user_id="cy"),
    ]
    (row,) = build_sales_by_category(make_dataframe(spark, rows)).collect()
    assert row == (DAY_ONE, "garden", 18.0, 3, 2, 6.0)


def test_average_order_value_uses_decimal_half_up_rounding(spark):
    cases = {
        "tie": ([10.01, 0.0], 5.01),
        "tie below in binary": ([2351.79] + [0.0] * 13, 167.99),
        "refund": ([-10.01, 0.0], -5.01),
        "just below": ([0.009999, 0.0], 0.0),
        "huge": ([1e200, 1.0], 5e199),
        "infinite": ([math.inf, 1.0], math.inf),
        "unpriced": ([None], None),
    }
    rows = [
        event(category=name, price=price) for name in cases for price in cases[name][0]
    ]
    sales_df = build_sales_by_category(make_dataframe(spark, rows)).select(
        "category", "avg_order_value"
    )
    assert dict(sales_df.collect()) == {name: mean for name, (_, mean) in cases.items()}


def test_funnel_rates_are_null_when_denominator_is_zero(spark):
    event_types = ["page_view"] * 32 + ["add_to_cart"] * 8 + ["purchase"]
    rows = [event(event_type=event_type) for event_type in event_types] + [
        event(event_ts=2**63 - 1)
    ]
    assert build_funnel_conversion(make_dataframe(spark, rows)).collect() == [
        (None, 0, 0, 1, None, None, None),
        (DAY_ONE, 32, 8, 1, 0.25, 0.125, 0.0313),
    ]


def test_incremental_refresh_includes_late_commits_and_skips_unchanged_days(
    spark, lake
):
    initial_rows = [
        event("a"),
        event("b", event_ts=epoch_ms_after_start(days=1)),
        event("c", event_ts=None),
    ]
    lake.silver.append(make_dataframe(spark, initial_rows, SILVER_SCHEMA))
    gold.refresh_changed_days(lake.silver, lake.sales, lake.checkpoints)
    day_two_files = lake.sales.read([DAY_TWO]).inputFiles()

    # Simulate a slow merge: these rows commit after the refresh but have an earlier load timestamp.
    late_rows = [
        event("d"),
        event("e", event_ts=None),
        event("f", event_ts=epoch_ms_after_start(days=1), event_type=None),
    ]
    lake.silver.append(make_dataframe(spark, late_rows, SILVER_SCHEMA))
    assert gold.refresh_changed_days(lake.silver, lake.sales, lake.checkpoints) == {
        DAY_ONE,
        None,
    }
    assert not gold.refresh_changed_days(lake.silver, lake.sales, lake.checkpoints)
    assert lake.sales.read([DAY_TWO]).inputFiles() == day_two_files
    expected_df = build_sales_by_category(lake.silver.read())
    assert values(lake.sales.read(), "*") == values(expected_df, "*")


def test_write_failure_leaves_both_gold_tables_unchanged(spark, lake):
    def read_event_dates() -> list:
        return [
            values(table.read(), "event_date") for table in (lake.sales, lake.funnel)
        ]

    gold.refresh(make_dataframe(spark, [event("a")]), lake.sales, lake.funnel)
    day_two_df = make_dataframe(
        spark, [event("b", event_ts=epoch_ms_after_start(days=1))]
    )
    error_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error("full disk")
    ).otherwise(F.lit(1))
    failing_df = gold._sales_to_store(day_two_df).withColumn("orders", error_expr)
    with patch.object(gold, "_sales_to_store", lambda _: failing_df), pytest.raises(
        PySparkException
    ):
        gold.refresh(day_two_df, lake.sales, lake.funnel)
    assert read_event_dates() == [[DAY_ONE], [DAY_ONE]]
    gold.refresh(day_two_df, lake.sales, lake.funnel)
    assert read_event_dates() == [[DAY_TWO], [DAY_TWO]]


def test_failed_quality_gate_preserves_previous_gold_tables(spark, lake):
    lake.bronze.append(make_dataframe(spark, [event("a")]))
    assert medallion.run_batch(lake).passed
    initial_files = lake.sales.read().inputFiles() + lake.funnel.read().inputFiles()

    lake.bronze.append(make_dataframe(spark, [event("b", product_id=None)]))
    assert medallion.run_batch(lake).failed == ["product_id_not_null"]
    assert (
        lake.sales.read().inputFiles() + lake.funnel.read().inputFiles()
        == initial_files
    )


def test_run_batch_raises_on_duplicate_silver_event_ids(spark, lake):
    lake.silver.append(make_dataframe(spark, [event("a"), event("a")], SILVER_SCHEMA))
    with pytest.raises(ValidationError):
        medallion.run_batch(lake, gate=False)
    assert not lake.sales.exists()
