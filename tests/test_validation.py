"""Tests for table-level expectations and the validation report."""

import math

import pytest

from assayline.jobs.validation import ValidationError, sample_events, validate
from assayline.operators.expectations import Between, Unique
from tests.rows import event, make_dataframe, values


def counts(report) -> dict:
    return {
        row.check_name: (row.considered_count, row.unexpected_count)
        for row in report.checks
    }


def test_empty_table_passes_with_no_rows_evaluated(spark):
    report = validate(make_dataframe(spark, []))
    assert report.passed and report.rows == 0
    assert [row.unexpected_percent for row in report.checks] == [None] * 8


def test_only_not_null_checks_consider_missing_values(spark):
    rows = [
        event(None, event_type=None, price=math.nan, quantity=None),
        event(None, price=None),
    ]
    check_counts = counts(validate(make_dataframe(spark, rows)))
    assert check_counts["event_id_not_null"] == (2, 2)
    assert check_counts["event_id_unique"] == check_counts["price_between"] == (0, 0)
    assert (
        check_counts["event_type_in_set"] == check_counts["quantity_between"] == (1, 0)
    )


def test_all_rows_with_duplicate_key_are_unexpected(spark):
    events_df = make_dataframe(
        spark, [event("a", 1), event("a", 1), event("a", 2), event("b", 1)]
    )
    report = validate(
        events_df,
        [Unique("event_id"), Unique(("event_id", "kafka_offset"), name="pair")],
    )
    assert counts(report) == {"event_id_unique": (4, 3), "pair": (4, 2)}


def test_mostly_threshold_is_inclusive(spark):
    suite = [
        Between("id", 0, 296, mostly=0.99, name="three_of_300"),
        Between("id", 0, 295, mostly=0.99, name="four_of_300"),
    ]
    assert validate(spark.range(300), suite).failed == ["four_of_300"]


def test_validation_error_is_raised_only_after_all_checks_run(spark):
    events_df = make_dataframe(
        spark, [event("a", user_id=None), event("b", quantity=51)]
    )
    with pytest.raises(ValidationError) as exc_info:
        validate(events_df, fail_on_error=True)
    lines = str(exc_info.value).splitlines()
    assert exc_info.value.report.failed == ["user_id_not_null", "quantity_between"]
    assert lines[0] == "Validation FAILED" and len(lines) == 9
    assert "  failed  quantity_between: 1 of 2 rows (50%)" in lines


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    events_df = make_dataframe(spark, [event(f"e{n}", n) for n in range(2000)])
    sampled_ids = values(sample_events(events_df, 0.2), "event_id")
    assert 340 < len(sampled_ids) < 460
    assert (
        values(sample_events(events_df.repartition(7), 0.2), "event_id") == sampled_ids
    )
    assert values(sample_events(events_df, 0.2, seed=1), "event_id") != sampled_ids
    with pytest.raises(ValueError):
        sample_events(events_df, 0)
