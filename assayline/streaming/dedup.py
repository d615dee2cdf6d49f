"""Streaming event deduplication, with state bounded by a watermark.

Spark's streaming deduplication shuffles all rows with the same ID to one task, so a producer stuck
in a retry loop would stall the stream. Rows are therefore first deduplicated on a salted key. The
salt is a range of consecutive offsets in one topic partition, which bounds the rows per key. Since
messages are keyed by user, an event and its immediate retry usually share a salt.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.clock import WATERMARK_DELAY_MINUTES, watermark_time
from assayline.functions.integers import floor_div
from assayline.schemas import BRONZE_SCHEMA
from assayline.sources.table import Table
from assayline.streaming.batches import batch_table, write_batch
from assayline.streaming.runner import start

LANE_OFFSETS = 65_536


def _deduplicate_by_salted_id(events: DataFrame, watermark_minutes: int) -> DataFrame:
    offset_bucket = floor_div(F.col("kafka_offset"), LANE_OFFSETS)
    return (
        events.withColumns({"_clock": watermark_time(), "_lane": offset_bucket})
        .withWatermark("_clock", f"{watermark_minutes} minutes")
        .dropDuplicatesWithinWatermark(["event_id", "kafka_partition", "_lane"])
    )


def drop_duplicates_within_salt(
    events: DataFrame, watermark_minutes: int = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Drop late rows and duplicate IDs within each salt. Sufficient if the sink deduplicates."""
    return _deduplicate_by_salted_id(events, watermark_minutes).select(*events.columns)


def drop_duplicates_within_watermark(
    events: DataFrame, watermark_minutes: int = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Drop late rows and all duplicate event IDs within the watermark."""
    partially_deduplicated = _deduplicate_by_salted_id(events, watermark_minutes)
    return partially_deduplicated.dropDuplicatesWithinWatermark(["event_id"]).select(
        *events.columns
    )


def deduplicated_table(spark: SparkSession, path: str) -> Table:
    """Return the table of Bronze rows deduplicated by ``start_dedup``, partitioned by batch ID."""
    return batch_table(spark, path, BRONZE_SCHEMA)


def start_dedup(
    bronze: DataFrame,
    output: Table,
    checkpoint: str,
    trigger_seconds: float | None,
    watermark_minutes: int = WATERMARK_DELAY_MINUTES,
) -> StreamingQuery:
    """Start a query that appends the first row per event ID to ``output``, which it never reads."""
    deduplicated = drop_duplicates_within_watermark(
        bronze.filter(F.col("event_id").isNotNull()), watermark_minutes
    )
    return start(
        deduplicated, partial(write_batch, output), checkpoint, trigger_seconds
    )
