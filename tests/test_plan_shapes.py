"""Test the physical plan properties that keep jobs fast on large, skewed tables."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import event_date, event_date_filter
from assayline.jobs.silver import merge
from assayline.operators import skew
from assayline.operators.dedup import prefilter_by_batch_keys
from assayline.operators.expectations import SILVER_SUITE, evaluate_suite
from assayline.operators.gate import filter_rejected_rows
from assayline.operators.parsing import bronze_rows
from assayline.operators.skew import lookup_join
from assayline.reports.funnel import build_funnel_conversion
from assayline.reports.sales import build_sales_by_category
from assayline.session import temporary_settings
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table
from assayline.streaming import state
from assayline.streaming.checkouts import match_new_checkouts
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import start_silver
from tests.rows import DAY_ONE, values


@pytest.fixture
def snapshot(spark, data_dir):
    """Yield the smallest sample snapshot with automatic broadcast joins disabled."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Snapshot(spark, f"{data_dir}/sf0.001")


@pytest.fixture
def silver_writes(lake, monkeypatch) -> list[str]:
    """Capture the query plan of each DataFrame appended to the Silver table during the test."""
    plans, original_append = [], Table.append

    def record_and_append(table: Table, df: DataFrame) -> int:
        if table.path == lake.silver.path:
            plans.append(get_query_plan(df))
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", record_and_append)
    return plans


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def find_operators(plan: str, name: str) -> list[str]:
    """Return the descriptions of plan operators with the given name, from the scans upwards."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_parsing_avoids_shuffles_and_python_udfs(snapshot):
    plan = get_query_plan(bronze_rows(snapshot.topic.read(), F.current_timestamp()))
    assert not find_operators(plan, "Exchange") and "Python" not in plan
    assert plan.count("from_json(") == 3


def test_validation_predicates_are_pushed_down(snapshot):
    (scan,) = find_operators(
        get_query_plan(filter_rejected_rows(snapshot.bronze.read())), "Scan"
    )
    assert "IsNull(event_id)" in scan.partition("PushedFilters")[2]


def test_large_merge_shuffles_new_rows_once_after_partial_dedup(
    snapshot, lake, as_if_huge, silver_writes
):
    lake.silver.append(snapshot.silver.read())
    merge(snapshot.bronze.read(), lake.silver)
    plan = silver_writes[-1]
    source_exchange, target_exchange = find_operators(plan, "Exchange")
    partial_dedup = find_operators(plan, "WindowGroupLimit")[0]
    assert "Partial" in partial_dedup and plan.index(partial_dedup) < plan.index(
        source_exchange
    )
    assert "Input [1]: [event_id" in target_exchange
    assert get_scanned_columns(find_operators(plan, "Scan")[1]) == {"event_id"}


def test_streaming_merge_reuses_upstream_shuffle(snapshot, lake, silver_writes):
    bronze_df = snapshot.bronze.stream()
    supervise(
        *start_silver(
            bronze_df, lake.silver, lake.quarantine, lake.checkpoints, AVAILABLE_NOW
        )
    )
    (plan,) = silver_writes
    assert find_operators(plan, "Window") and not find_operators(plan, "Exchange")


def test_gold_scans_use_column_pruning_and_predicate_pushdown(snapshot):
    (sales_scan,) = find_operators(
        get_query_plan(build_sales_by_category(snapshot.silver.read())), "Scan"
    )
    (funnel_scan,) = find_operators(
        get_query_plan(build_funnel_conversion(snapshot.silver.read())), "Scan"
    )
    assert "EqualTo(event_type,purchase)" in sales_scan
    assert get_scanned_columns(funnel_scan) == {"event_type", "event_ts"}
    sales_columns = {"user_id", "category", "price", "quantity"}
    assert (
        get_scanned_columns(sales_scan)
        == get_scanned_columns(funnel_scan) | sales_columns
    )


@pytest.mark.parametrize(("step", "pushed"), [(1, True), (2, False)])
@pytest.mark.parametrize(
    "odd_days", [[], [None], [date.min, date(1969, 12, 31), date.max]]
)
def test_contiguous_event_date_ranges_are_pushed_down(
    spark, awkward_dir, step, pushed, odd_days
):
    days = [DAY_ONE + timedelta(days=5 + n * step) for n in range(40)] + odd_days
    events_df = Snapshot(spark, awkward_dir).silver.read()
    filtered_df = events_df.filter(event_date_filter(days))
    expected = [
        event_id
        for event_id, day in values(events_df, "event_id", event_date())
        if day in days
    ]
    assert values(filtered_df, "event_id") == expected
    assert ("PushedFilters" in get_query_plan(filtered_df)) == pushed


def test_state_store_uses_rocksdb(spark):
    assert all(
        "RocksDB" in str(state.get_rocksdb_state_config(spark, long_running))
        for long_running in (False, True)
    )


def test_validation_suite_scans_once_for_row_checks_and_once_for_ids(snapshot):
    row_checks_scan, id_scan = find_operators(
        get_query_plan(evaluate_suite(snapshot.silver.read(), SILVER_SUITE)), "Scan"
    )
    assert "event_raw" not in get_scanned_columns(row_checks_scan)
    assert get_scanned_columns(id_scan) == {"event_id"}


def test_broadcasts_only_tables_below_size_threshold(snapshot, request):
    events_df = snapshot.silver.read()
    catalog_df = snapshot.catalog.read()
    join_keys = ["product_id"]

    def count_broadcasts() -> list[int]:
        joins = [
            lookup_join(events_df, catalog_df, join_keys),
            prefilter_by_batch_keys(
                events_df, catalog_df, join_keys, catalog_df.count()
            ),
        ]
        return [
            len(find_operators(get_query_plan(join), "BroadcastExchange"))
            for join in joins
        ]

    assert count_broadcasts() == [1, 1]
    request.getfixturevalue("as_if_huge")
    assert count_broadcasts() == [0, 0]


@pytest.mark.parametrize("other_columns", [["id"], []], ids=["distinct", "identical"])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_huge, other_columns
):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(30_000, numPartitions=64).select(*other_columns, join_key)
    lookup_df = spark.range(30_000).toDF("key")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"]).select(
            F.spark_partition_id().alias("task")
        )
        partition_sizes = [
            row["count"] for row in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


def test_checkout_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 25)
    events_df = spark.range(400).selectExpr(
        "'' AS session_id",
        "'p' AS product_id",
        "0L AS hour",
        "string(id) AS event_id",
        "IF(id < 200, 'add_to_cart', 'purchase') AS event_type",
        "id AS event_ts",
    )
    matched_df = match_new_checkouts(events_df, events_df.limit(0))
    pairs = matched_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({pair[:2] for pair in pairs}) == len(pairs) == 40_000
    assert max(Counter(pair.task for pair in pairs).values()) < 40_000 / 3
