"""Monitoring reports on pipeline health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from assayline.reports import drift, lateness, loads, products, resends, sales
from assayline.sources.snapshot import Snapshot


def load_reconciliation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined, duplicate, already stored and inserted Bronze rows per ingest date.

    The four counts sum to the day's row count, which confirms that the Silver merge loses no rows.
    """
    snapshot = Snapshot(spark, folder)
    return loads.reconcile(snapshot.bronze.read(), snapshot.silver.read())


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events in Bronze, whether resent, reloaded or conflicting.

    More rows than messages indicates repeated ingestion, multiple messages indicate producer
    retries, and multiple payloads indicate an ID reused for different events.
    """
    return loads.find_duplicate_events(Snapshot(spark, folder).bronze.read())


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the Kafka offset ranges that ingestion skipped.

    Ingestion continues when messages expire before being consumed. The arrival times around each
    gap identify the incomplete period.
    """
    return loads.find_offset_gaps(Snapshot(spark, folder).bronze.read())


def ingest_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and wait time of messages not yet in Bronze, per topic partition.

    This shows whether ingestion consumes messages within the broker's retention period.
    """
    snapshot = Snapshot(spark, folder)
    return loads.waiting_messages(snapshot.topic.read(), snapshot.bronze.read())


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in Bronze, such as IDs from stuck producers and shared accounts.

    These keys distort per-user metrics and cause join skew. Counts are approximate, with an error
    below 0.1% of the total row count.
    """
    return loads.find_frequent_ids(Snapshot(spark, folder).bronze.read())


def ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event-to-broker and broker-to-Bronze latency per ingest date.

    The p50, p95 and p99 of each stage distinguish slow producers from slow ingestion.
    Percentiles are approximate; the maximum is exact.
    """
    return lateness.compute_lag_percentiles(Snapshot(spark, folder).bronze.read())


def clock_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and users by timestamp anomaly type and ingest date.

    These rows pass the row-level rules but are assigned to the wrong date in Gold. A single
    far-future timestamp advances the watermark so that all subsequent events are dropped.
    """
    return lateness.count_timestamp_anomalies(Snapshot(spark, folder).bronze.read())


def watermark_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and events that each candidate watermark delay would drop.

    A longer delay drops less data but retains more state. An event is lost only if all its copies
    are late.
    """
    return lateness.simulate_watermark_losses(Snapshot(spark, folder).bronze.read())


def merge_lookback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored events that are resent after more than a day, a week or a month.

    The Silver merge searches the full history. For a consumer that deduplicates within a bounded
    lookback window, this shows how many duplicates each window size would miss.
    """
    snapshot = Snapshot(spark, folder)
    return resends.count_lookback_misses(snapshot.bronze.read(), snapshot.silver.read())


def sales_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Track each day's order completeness across later loads to show when Gold sales are final.

    Events can arrive days late, so recent sales figures keep rising for a while.
    """
    return sales.compute_order_completeness(Snapshot(spark, folder).silver.read())


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and types in the topic's payloads with the declared schema.

    Parsing silently ignores unknown fields and sets mistyped ones to null. This report lists those
    fields and when they first appeared.
    """
    return drift.profile_payload_fields(Snapshot(spark, folder).topic.read())


def bronze_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reparse Bronze's raw payloads and count the differences from the stored fields.

    Run this after a parser or Spark change to find the ingest dates that need a replay.
    """
    return drift.count_parse_differences(Snapshot(spark, folder).bronze.read())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each event column's nulls, distinct values, ranges and lengths per ingest date.

    Comparing dates reveals a column that suddenly becomes null or changes units. All counts are
    exact.
    """
    return drift.profile_columns(Snapshot(spark, folder).bronze.read())


def value_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily drift in event type, category, country and device against the Silver baseline.

    A distribution can shift even when every row is valid. An ingest date is flagged as drifted if
    more than 10% of its rows would have to change value to match the baseline.
    """
    snapshot = Snapshot(spark, folder)
    return drift.compute_categorical_drift(
        snapshot.bronze.read(), snapshot.silver.read()
    )


def price_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each category's incoming prices against the Silver baseline.

    The metric is the exact Kolmogorov-Smirnov distance, from 0 to 1. The baseline and current
    medians show the direction of the shift.
    """
    snapshot = Snapshot(spark, folder)
    return drift.compute_price_drift(snapshot.bronze.read(), snapshot.silver.read())


def product_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchases that fail referential integrity checks against the product catalog.

    The product is missing, unknown or in a different category. Each row's amount is the revenue
    that Gold may misattribute.
    """
    snapshot = Snapshot(spark, folder)
    return products.find_catalog_mismatches(
        snapshot.silver.read(), snapshot.catalog.read()
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that pass the row-level rules but are far from their product's median.

    A price off by more than a factor of eight in either direction usually has the wrong unit, and
    one such row can distort a day's revenue.
    """
    return products.find_price_outliers(Snapshot(spark, folder).silver.read())
