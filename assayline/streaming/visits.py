"""Sessionize each user's events into visits with a 30-minute inactivity timeout.

Events in the same 30-minute bucket always belong to one visit, so they are pre-aggregated into a
span before sorting. This bounds a task's rows per user by elapsed time rather than event volume,
even for a hot key such as a shared guest account. Stored visits are split at midnight so that an
event updates only the row for its user and day; ``read_visits`` merges the daily segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from assayline.functions.clock import DAY_MS, MINUTE_MS, event_date, has_event_time
from assayline.functions.integers import floor_div
from assayline.functions.measures import is_purchase
from assayline.schemas import DATE, LONG, STRING, build_schema
from assayline.sources.table import Table
from assayline.streaming.batches import batch_table, current_rows, upsert_batch
from assayline.streaming.journal import Journal
from assayline.streaming.runner import start

VISIT_GAP_MS = 30 * MINUTE_MS

_USER_DAY_KEYS = ("event_date", "user_id")
_VISIT_SCHEMA = build_schema(
    start_ts=LONG, end_ts=LONG, event_count=LONG, purchases=LONG
)


def visits_table(spark: SparkSession, path: str) -> Table:
    """Return the batch-versioned table of visits per user and day. Read it with ``read_visits``."""
    schema = build_schema(
        event_date=DATE, user_id=STRING, visits=ArrayType(_VISIT_SCHEMA)
    )
    return batch_table(spark, path, schema)


def start_visits(
    silver: DataFrame, visits: Table, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a streaming query that upserts into ``visits`` after each micro-batch.

    Open visits are included, and a late event may merge two existing visits.
    """
    journal = Journal(
        visits.spark, f"{checkpoint}/spans", _USER_DAY_KEYS, _build_daily_visits
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_visits(changed_df: DataFrame) -> None:
            by_user_day = changed_df.groupBy(*_USER_DAY_KEYS)
            visits_col = F.collect_list(F.struct(*_VISIT_SCHEMA.names)).alias("visits")
            upsert_batch(visits, by_user_day.agg(visits_col), _USER_DAY_KEYS, batch_id)

        journal.update(_aggregate_event_spans(batch_df), batch_id, upsert_visits)

    events_df = silver.filter(has_event_time()).select(
        "user_id", "event_ts", "event_type"
    )
    return start(events_df, process_batch, checkpoint, trigger_seconds)


def read_visits(visits: Table) -> DataFrame:
    """Return full visits, merging only the daily segments within ``VISIT_GAP_MS`` of midnight."""
    segments_df = current_rows(visits, _USER_DAY_KEYS).select(
        "user_id", F.inline("visits")
    )
    near_midnight = (F.pmod("start_ts", F.lit(DAY_MS)) <= VISIT_GAP_MS) | (
        F.pmod("end_ts", F.lit(DAY_MS)) >= DAY_MS - VISIT_GAP_MS
    )
    merged_df = _merge_spans(segments_df.filter(near_midnight), ["user_id"])
    return segments_df.filter(~near_midnight).unionByName(merged_df)


def _aggregate_event_spans(events: DataFrame) -> DataFrame:
    time_bucket = floor_div(F.col("event_ts"), VISIT_GAP_MS).alias("slot")
    return (
        events.groupBy(event_date().alias("event_date"), "user_id", time_bucket)
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_purchase()).alias("purchases"),
        )
        .drop("slot")
    )


def _build_daily_visits(spans: DataFrame) -> DataFrame:
    return _merge_spans(spans, _USER_DAY_KEYS)


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans with the same keys that overlap or are at most ``VISIT_GAP_MS`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("start_ts") - prev_max_end_ts > VISIT_GAP_MS
    return (
        spans.withColumn("after_pause", is_new_visit)
        .withColumn("visit", F.count_if("after_pause").over(window))
        .groupBy(*keys, "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit")
    )
