"""Test each predefined query against an independent reference implementation."""

import json
import math

import pytest
from pyspark.sql import functions as F

from assayline.plans import (
    analytics,
    analytics_sql,
    bronze,
    bronze_sql,
    gold,
    gold_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    quarantine,
    quarantine_sql,
    silver,
    silver_sql,
)
from assayline.plans.common_sql import EVENT_COLUMNS
from tests.compare import assert_matches_sql, connect_duckdb, normalize_rows

EXPECTED_SQL = {
    bronze.bronze_ingest_stream: bronze_sql.PARSED_MESSAGES,
    bronze.bronze_backfill_once: bronze_sql.ROWS_PER_INGEST_RUN,
    bronze.bronze_lost_checkpoint_recovery: bronze_sql.RECOVERED_PARTITIONS,
    bronze.bronze_reparse_raw: bronze_sql.REPARSED_PAYLOADS,
    silver.silver_batch_initial_load: silver_sql.DEDUPLICATED_EVENTS,
    silver.silver_batch_merge: silver_sql.MERGED_EVENTS,
    silver.silver_daily_backfill: silver_sql.BACKFILLED_EVENTS,
    silver.silver_stream_restarts: silver_sql.STREAMED_ROWS_PER_DAY,
    silver.silver_backfill_then_stream: silver_sql.STORED_ROWS_AFTER_HANDOVER,
    silver.silver_merge_lookback: silver_sql.MERGE_OUTCOMES,
    silver.silver_event_time_upgrade: silver_sql.EVENTS_WITH_TIMES,
    quarantine.quarantine_batch_append: quarantine_sql.STORED_AND_REJECTED_ROWS,
    quarantine.quarantine_stream_append: quarantine_sql.STORED_AND_STREAMED_REJECTS,
    quarantine.stream_late_event_routing: quarantine_sql.LATE_ROWS,
    quarantine.quarantine_preview: quarantine_sql.LATEST_REJECTS_PER_REASON,
    quarantine.quarantine_lost_orders: quarantine_sql.LOST_ORDERS,
    quarantine.quarantine_rerun_safe_append: quarantine_sql.DEDUPLICATED_MESSAGES,
    quarantine.quarantine_replay: quarantine_sql.REPLAY_OUTCOMES,
    quarantine.quarantine_retention: quarantine_sql.EXPIRED_ROWS_PER_DAY,
    quality.quality_gate_flags: quality_sql.ROW_FLAGS,
    quality.quality_gate_required_columns: quality_sql.STRICT_REJECTS,
    quality.reject_reason_counts: quality_sql.REASONS_PER_DAY,
    quality.reject_rate_alerts: quality_sql.HOURLY_REJECT_RATES,
    quality.silver_validation_gate: quality_sql.SILVER_VALIDATION_RESULTS,
    quality.validation_by_ingest_date: quality_sql.SILVER_VALIDATION_RESULTS_PER_DAY,
    quality.validation_failure_examples: quality_sql.TOP_UNEXPECTED_VALUES,
    quality.validation_any_table: quality_sql.ORDER_LINE_VALIDATION_RESULTS,
    quality.stream_validation_running: quality_sql.BRONZE_VALIDATION_RESULTS,
    gold.gold_sales_by_category_daily: gold_sql.DAILY_SALES,
    gold.gold_funnel_conversion_daily: gold_sql.DAILY_FUNNEL,
    gold.gold_gated_refresh: gold_sql.QUALITY_GATE_ATTEMPTS,
    gold.gold_incremental_refresh: gold_sql.SALES_AFTER_MERGE,
    gold.gate_failure_report: gold_sql.BLOCKING_ROWS,
    gold.silver_restate_from_raw: gold_sql.RESTATED_DAYS,
    gold.lake_format_migration: gold_sql.MIGRATED_TABLE_STATS,
    gold.medallion_batch_run: gold_sql.BATCH_RUN_SUMMARY,
    gold.medallion_stream_run: gold_sql.VALIDATED_SALES_FROM_TOPIC,
    monitoring.load_reconciliation_daily: monitoring_sql.DAILY_RECONCILIATION,
    monitoring.duplicate_event_report: monitoring_sql.DUPLICATE_EVENTS,
    monitoring.offset_gap_audit: monitoring_sql.OFFSET_GAPS,
    monitoring.ingest_backlog: monitoring_sql.PENDING_MESSAGES,
    monitoring.merge_lookback_sizing: monitoring_sql.LOOKBACK_MISSES,
    monitoring.sales_settlement: monitoring_sql.ORDERS_BY_LOAD_DELAY,
    monitoring.clock_fault_report: monitoring_sql.TIMESTAMP_ANOMALIES,
    monitoring.bronze_parse_audit: monitoring_sql.PARSE_DIFFERENCES,
    monitoring.watermark_sizing: monitoring_sql.WATERMARK_LOSSES,
    monitoring.payload_schema_drift: monitoring_sql.PAYLOAD_FIELDS,
    monitoring.column_profile: monitoring_sql.COLUMN_PROFILES,
    monitoring.value_mix_drift: monitoring_sql.CATEGORICAL_DRIFT,
    monitoring.price_distribution_drift: monitoring_sql.PRICE_DRIFT,
    monitoring.product_reference_check: monitoring_sql.CATALOG_MISMATCHES,
    monitoring.price_outliers: monitoring_sql.PRICE_OUTLIERS,
    analytics.funnel_rate_averages: analytics_sql.AVERAGE_RATES,
    analytics.funnel_by_segment: analytics_sql.SEGMENTED_FUNNEL,
    analytics.session_ordered_funnel: analytics_sql.SESSION_FUNNEL,
    analytics.sales_rolling_week: analytics_sql.ROLLING_REVENUE,
    analytics.top_products_by_category: analytics_sql.BEST_SELLERS,
    analytics.abandoned_carts: analytics_sql.ABANDONED_CARTS,
    analytics.purchase_last_view: analytics_sql.ATTRIBUTED_PURCHASES,
    analytics.active_users_rolling: analytics_sql.ACTIVE_USERS,
    analytics.user_retention_weekly: analytics_sql.WEEKLY_RETENTION,
    analytics.identity_stitching: analytics_sql.IDENTITY_GROUPS,
    analytics.products_bought_together: analytics_sql.BOUGHT_TOGETHER,
    live.stream_sales_hourly: live_sql.HOURLY_SALES,
    live.stream_funnel_sliding: live_sql.SLIDING_FUNNEL,
    live.stream_user_profile: live_sql.USER_PROFILES,
    live.stream_user_visits: live_sql.USER_VISITS,
    live.stream_cart_to_purchase: live_sql.CHECKOUTS,
}

RUN_TIME_COLUMNS = {
    bronze.bronze_ingest_stream: ["bronze_load_ts", "ingest_date"],
    silver.silver_batch_initial_load: ["silver_load_ts"],
    silver.silver_batch_merge: ["silver_load_ts"],
    quarantine.quarantine_batch_append: ["quarantined_ts"],
    quarantine.quarantine_stream_append: ["quarantined_ts"],
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, snapshot_dir, query):
    result = query(spark, snapshot_dir)
    run_time_columns = RUN_TIME_COLUMNS.get(query, [])
    assert_matches_sql(result, EXPECTED_SQL[query], snapshot_dir, run_time_columns)
    for name in run_time_columns:
        assert result.filter(F.col(name).isNull()).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        bronze.bronze_compaction,
        silver.silver_daily_backfill,
        silver.silver_stream_restarts,
        quarantine.quarantine_rerun_safe_append,
        quarantine.quarantine_stream_append,
        gold.medallion_stream_run,
        monitoring.heavy_hitter_keys,
        analytics.product_navigation_rank,
        live.stream_user_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_stream_upsert_returns_only_existing_or_intact_valid_incoming_rows(
    spark, snapshot_dir
):
    result = silver.silver_stream_upsert(spark, snapshot_dir)
    assert_matches_sql(
        result.select("event_id", "is_new"), silver_sql.STORED_AND_NEW_IDS, snapshot_dir
    )
    candidates = connect_duckdb(snapshot_dir).sql(
        silver_sql.STORED_AND_VALID_INCOMING_ROWS
    )
    allowed_rows = set(
        map(repr, normalize_rows(candidates.to_arrow_table(), result.columns))
    )
    assert (
        set(map(repr, normalize_rows(result.toArrow(), result.columns))) <= allowed_rows
    )


def test_stream_dedup_emits_each_id_at_first_on_time_arrival(spark, snapshot_dir):
    result = live.stream_dedup_bounded_state(spark, snapshot_dir)
    emitted = {row.event_id: row for row in result.collect()}
    expected = connect_duckdb(snapshot_dir).sql(live_sql.FIRST_EMISSIONS).fetchall()
    assert len(emitted) == len(expected)
    for event_id, first_date, max_emissions in expected:
        assert emitted[event_id].first_date == first_date
        assert 1 <= emitted[event_id].times_emitted <= max_emissions


def test_compaction_writes_one_file_per_partition_and_preserves_data(
    spark, snapshot_dir
):
    result = bronze.bronze_compaction(spark, snapshot_dir)
    file_count_columns = ["files_before", "files_after"]
    assert_matches_sql(
        result, bronze_sql.STATS_PER_LOAD_DAY, snapshot_dir, file_count_columns
    )
    expected = connect_duckdb(snapshot_dir).sql(bronze_sql.FILES_PER_LOAD_DAY)
    assert sorted(
        result.select("ingest_date", *file_count_columns).collect()
    ) == sorted(expected.fetchall())


def test_exported_messages_round_trip_to_source_events(spark, snapshot_dir):
    result = silver.event_payload_export(spark, snapshot_dir)
    assert_matches_sql(
        result, silver_sql.MESSAGE_KEYS_AND_SIZES, snapshot_dir, ["msg_value"]
    )
    payloads = dict(result.select("event_id", "msg_value").collect())
    source_events = connect_duckdb(snapshot_dir).sql(
        f"SELECT {EVENT_COLUMNS} FROM silver_history"
    )
    for row in source_events.to_arrow_table().to_pylist():
        fields = {name: value for name, value in row.items() if value is not None}
        if not math.isfinite(fields.get("price", 0)):
            fields["price"] = json.dumps(fields["price"])
        assert "\n" not in payloads[row["event_id"]]
        assert list(json.loads(payloads[row["event_id"]]).items()) == list(
            fields.items()
        )


def test_sampled_validation_counts_scale_with_sample_fraction(spark, snapshot_dir):
    results = quality.silver_validation_sampled(spark, snapshot_dir).collect()
    sampled_counts = {row[:2]: row[2:5] for row in results}
    full_results = (
        connect_duckdb(snapshot_dir)
        .sql(quality_sql.SILVER_VALIDATION_RESULTS)
        .fetchall()
    )
    assert len(sampled_counts) == len(full_results)
    for row in results:
        max_unexpected = (
            row.considered_count // 100 if row.expectation == "between" else 0
        )
        assert row.success == (row.unexpected_count <= max_unexpected)
    for row in full_results:
        for sampled_count, total in zip(sampled_counts[row[:2]], row[2:5]):
            assert sampled_count <= total
            assert abs(sampled_count - 0.2 * total) <= 2 * math.sqrt(total) + 3


@pytest.mark.parametrize(
    ("query", "sql", "key_size"),
    [
        (analytics.sales_approx_buyers, analytics_sql.EXACT_SALES_WITH_SUBTOTALS, 3),
        (analytics.user_reach_summaries, analytics_sql.EXACT_WEEKLY_REACH, 2),
    ],
    ids=["buyers", "reach"],
)
def test_approx_distinct_user_counts_are_within_tolerance(
    spark, snapshot_dir, query, sql, key_size
):
    result = query(spark, snapshot_dir)
    approx_columns = [name for name in result.columns if name.startswith("approx_")]
    assert_matches_sql(result, sql, snapshot_dir, approx_columns)
    expected = {
        row[:key_size]: row for row in connect_duckdb(snapshot_dir).sql(sql).fetchall()
    }
    for row in result.collect():
        for name in approx_columns:
            exact_count = expected[row[:key_size]][result.columns.index(name)]
            assert abs(row[name] - exact_count) <= max(1, 0.03 * exact_count)


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "awkward"])
def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(
    spark, data_dir, awkward_dir, odd
):
    input_dir = awkward_dir if odd else f"{data_dir}/sf0.1"
    heavy_hitters = monitoring.heavy_hitter_keys(spark, input_dir).collect()
    conn = connect_duckdb(input_dir)
    [(total,)] = conn.sql("SELECT count(*) FROM bronze_events").fetchall()
    counts = conn.sql(monitoring_sql.ROWS_PER_ID)
    exact_counts = {row[:2]: row[2] for row in counts.fetchall()}
    assert {key for key in exact_counts if exact_counts[key] >= 0.002 * total} <= {
        row[:2] for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total
        assert exact_counts[row[:2]] >= 0.001 * total
        assert abs(row.estimated_rows - exact_counts[row[:2]]) <= 0.001 * total


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, snapshot_dir):
    daily_lags = connect_duckdb(snapshot_dir).sql(monitoring_sql.LAGS_PER_DAY)
    exact_lags = {row[:2]: row[2] for row in daily_lags.fetchall()}
    results = monitoring.ingest_lag_percentiles(spark, snapshot_dir).collect()
    assert len(results) == len(exact_lags)
    for row in results:
        lags = exact_lags[row[:2]]
        assert (row.row_count, row.max_ms) == (len(lags), max(lags))
        for quantile, value in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert value in lags
            assert sum(lag < value for lag in lags) <= (quantile + 0.002) * len(lags)
            assert sum(lag <= value for lag in lags) >= (quantile - 0.002) * len(lags)
