"""Streaming aggregations: the sliding-window funnel and user profiles.

There is no watermark, so late events are never dropped. Rows are pre-aggregated before the shuffle.
Batches write totals instead of increments, which makes retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.clock import (
    MIN_EVENT_MS,
    epoch_ms_to_date,
    event_ms,
    event_time,
    has_event_time,
)
from assayline.functions.measures import (
    conversion_rate,
    finite_amount,
    is_purchase,
    funnel_step_counts,
)
from assayline.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from assayline.sources.table import Table
from assayline.streaming.batches import batch_table, current_rows, upsert_batch
from assayline.streaming.journal import Journal
from assayline.streaming.runner import start

_WINDOW_KEYS = ("window_day", "window_start", "device")


def sliding_funnel_table(spark: SparkSession, path: str) -> Table:
    """Return the funnel table: a row per device and one-hour window, partitioned by start date."""
    schema = build_schema(
        window_start=TIMESTAMP,
        device=STRING,
        page_views=LONG,
        add_to_carts=LONG,
        purchases=LONG,
        overall_conversion_rate=DOUBLE,
        window_day=DATE,
    )
    return Table(spark, path, schema, ("window_day",), rebalance=True)


def _count_steps_by_window(events: DataFrame) -> DataFrame:
    """Count funnel steps per device in one-hour windows that slide every 15 minutes."""
    window_start = F.col("window.start")
    # Clamp the date: the earliest windows start before year 1, which is not a valid partition date.
    window_day = epoch_ms_to_date(
        F.greatest(F.unix_millis(window_start), F.lit(MIN_EVENT_MS))
    )
    return (
        events.select(event_time().alias("event_time"), "device", "event_type")
        .groupBy(F.window("event_time", "60 minutes", "15 minutes"), "device")
        .agg(*funnel_step_counts())
        .withColumns({"window_start": window_start, "window_day": window_day})
        .drop("window")
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    step_columns = counts.drop(*_WINDOW_KEYS).columns
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in step_columns)
    )


def start_sliding_funnel(
    silver: DataFrame, funnel: Table, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a query that keeps ``funnel`` up to date, including windows that are still open.

    Each batch overwrites the affected date partitions once. Each has at most 96 rows per device.
    """
    journal = Journal(
        funnel.spark, f"{checkpoint}/windows", ["window_day"], _sum_window_counts
    )

    def write_funnel(window_counts: DataFrame) -> None:
        rate = conversion_rate("purchases", "page_views")
        funnel.replace_partitions(
            window_counts.withColumn("overall_conversion_rate", rate)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        journal.update(_count_steps_by_window(batch), batch_id, write_funnel)

    events = silver.filter(has_event_time()).select("event_ts", "device", "event_type")
    return start(events, process_batch, checkpoint, trigger_seconds)


def profiles_table(spark: SparkSession, path: str) -> Table:
    """Return the user profile table, partitioned by batch ID. Read it with ``read_profiles``."""
    schema = build_schema(
        user_id=STRING,
        event_count=LONG,
        orders=LONG,
        revenue=DOUBLE,
        first_ts=LONG,
        last_ts=LONG,
        last_device=STRING,
        last_country=STRING,
    )
    return batch_table(spark, path, schema)


def read_profiles(profiles: Table) -> DataFrame:
    """Return the latest profile for each user."""
    return current_rows(profiles, ["user_id"])


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate activity and revenue per user, with the latest event's device and country."""
    timestamped_event = F.when(
        has_event_time(), F.struct("event_ts", "event_id", "device", "country")
    )
    return (
        events.groupBy("user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_purchase()).alias("orders"),
            F.sum(F.when(is_purchase(), finite_amount()).otherwise(0.0)).alias(
                "revenue"
            ),
            F.min(event_ms()).alias("first_ts"),
            F.max(timestamped_event).alias("latest"),
        )
        .withColumns(
            {
                "last_ts": F.col("latest.event_ts"),
                "last_device": F.col("latest.device"),
                "last_country": F.col("latest.country"),
            }
        )
        .drop("latest")
    )


def start_profiles(
    silver: DataFrame, profiles: Table, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a query that upserts ``profiles``, ordering events by event time, not arrival time."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_batch(profiles, updates, ["user_id"], batch_id)

    return start(
        build_user_profiles(silver),
        process_batch,
        checkpoint,
        trigger_seconds,
        output_mode="update",
    )
