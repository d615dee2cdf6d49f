"""Tests for the determinism, schema and distribution of synthetic traffic."""

import pytest
from pyspark.sql import functions as F

from assayline.jobs import medallion
from assayline.operators.parsing import bronze_rows
from assayline.reports.funnel import compute_average_rates
from assayline.reports.loads import find_offset_gaps, find_duplicate_events
from assayline.sources.synthetic import generate_messages, generate_stream
from tests.rows import START, values


def test_same_seed_generates_same_messages(spark):
    baseline, same_seed, different_seed = (
        values(generate_messages(spark, 50, START, "t", seed=seed), "msg_value")
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_stream_schema_matches_batch_schema(spark):
    stream_df = generate_stream(spark, START, "t")
    assert (
        stream_df.isStreaming
        and stream_df.dtypes == generate_messages(spark, 1, START, "t").dtypes
    )


def test_pipeline_detects_injected_faults_in_synthetic_traffic(spark, lake):
    lake.bronze.append(
        bronze_rows(generate_messages(spark, 20_000, START, "t"), F.lit(START))
    )
    report = medallion.run_batch(lake)
    summary = medallion.summarize(lake, report).first()
    assert report.passed and summary.sales_rows == 6
    assert summary.quarantine_rate_pct == pytest.approx(3, abs=0.4)
    duplicate_count = (
        summary.bronze_rows - summary.quarantined_rows - summary.silver_rows
    )
    assert duplicate_count / summary.bronze_rows == pytest.approx(0.02, abs=0.004)

    rates = compute_average_rates(lake.funnel.read()).first()
    assert rates.avg_view_to_cart_rate == pytest.approx(22 / 70, abs=0.02)
    assert rates.avg_cart_to_purchase_rate == pytest.approx(8 / 22, abs=0.03)
    duplicates_df = find_duplicate_events(lake.bronze.read())
    assert set(
        values(duplicates_df, "message_count", "partition_count", "payload_count")
    ) == {(2, 1, 1)}
    assert find_offset_gaps(lake.bronze.read()).isEmpty()
