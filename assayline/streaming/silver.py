"""Stream Bronze into the same Silver and Quarantine tables that batch loads write."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.clock import (
    MAX_EVENT_MS,
    MIN_EVENT_MS,
    MINUTE_MS,
    WATERMARK_DELAY_MINUTES,
    event_time,
)
from assayline.functions.integers import floor_div
from assayline.jobs.quarantine import append_new, get_rejected_rows
from assayline.jobs.silver import merge
from assayline.operators.gate import (
    ROW_RULES,
    Rule,
    any_violation_sql,
    filter_valid_rows,
)
from assayline.sources.scratch import cached
from assayline.sources.table import Table
from assayline.streaming.appends import IdempotentAppender
from assayline.streaming.dedup import drop_duplicates_within_salt
from assayline.streaming.runner import start
from assayline.streaming.stored_ids import StoredIdJournal

log = logging.getLogger(__name__)

SILVER_TRIGGER_SECONDS = 15
LATE_REASON = "late_event"


class LateEventPolicy(StrEnum):
    """How to handle valid events that arrive late. A checkpoint is tied to one policy.

    ``DROP`` discards events behind the watermark, which bounds the deduplication state.
    ``QUARANTINE`` compares each event with its own load time and rejects late ones with a reason.
    ``KEEP`` treats nothing as late. The last two are stateless and deduplicate in the merge.
    """

    DROP = "drop"
    QUARANTINE = "quarantine"
    KEEP = "keep"


class SilverStreams(NamedTuple):
    """The job's two queries. Pass both to ``supervise`` so that the job stops if either fails."""

    silver: StreamingQuery
    quarantine: StreamingQuery


def lateness_rule(rules: Sequence[Rule], minutes: int) -> Rule:
    """Build a rule rejecting rows that pass ``rules`` but load over ``minutes`` after event time."""
    in_range = f"event_ts BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS}"
    deadline = (
        f"timestamp_millis(IF({in_range}, event_ts, NULL) + {minutes * MINUTE_MS})"
    )
    return Rule(
        LATE_REASON,
        f"({any_violation_sql(rules)}) IS NOT TRUE AND bronze_load_ts > {deadline}",
    )


def minutes_late() -> Column:
    """Return the whole minutes between a row's event time and its Bronze load time."""
    return floor_div(
        F.unix_millis("bronze_load_ts") - F.unix_millis(event_time()), MINUTE_MS
    )


def start_silver(
    bronze: DataFrame,
    silver: Table,
    quarantine: Table,
    checkpoints: str,
    trigger_seconds: float | None = SILVER_TRIGGER_SECONDS,
    *,
    watermark_minutes: int = WATERMARK_DELAY_MINUTES,
    late_events: LateEventPolicy = LateEventPolicy.DROP,
    rules: Sequence[Rule] = ROW_RULES,
    quarantine_once: bool = False,
) -> SilverStreams:
    """Merge a Bronze stream's valid rows into Silver and append the others to Quarantine.

    Each micro-batch uses the same merge as a batch load. This catches duplicates whose state has
    expired, and makes batch retries and replays with a new checkpoint idempotent. The first batch
    creates Silver if it does not exist, and later empty batches are skipped. Each batch looks up
    its ids in a journal of Silver's ids, reading only the matching buckets.
    """
    if late_events == LateEventPolicy.QUARANTINE:
        rules = (*rules, lateness_rule(rules, watermark_minutes))
    stored_ids = StoredIdJournal(silver, f"{checkpoints}/silver/stored_ids")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = merge(batch_df, silver, rules, stored_ids.among)
        log.info("Silver batch %d finished: %s", batch_id, counts)

    def merge_from_shuffle(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df.withColumnRenamed("_id", "event_id"), batch_id)

    def merge_from_source(batch_df: DataFrame, batch_id: int) -> None:
        # Cache only when merging into an existing table, which reads the batch more than once.
        with cached(batch_df) if silver.exists() else nullcontext():
            merge_batch(batch_df, batch_id)

    if late_events == LateEventPolicy.DROP:
        deduplicated_df = drop_duplicates_within_salt(
            filter_valid_rows(bronze, rules), watermark_minutes
        )
        events_df = _shuffle_by_event_id(deduplicated_df)
        process_batch = merge_from_shuffle
    else:
        events_df = bronze
        process_batch = merge_from_source

    silver_query = start(
        events_df, process_batch, f"{checkpoints}/silver", trigger_seconds
    )
    try:
        quarantine_query = start_quarantine(
            bronze,
            quarantine,
            f"{checkpoints}/quarantine",
            trigger_seconds,
            rules,
            quarantine_once,
        )
    except Exception:
        silver_query.stop()
        raise
    return SilverStreams(silver_query, quarantine_query)


def start_quarantine(
    bronze: DataFrame,
    quarantine: Table,
    checkpoint: str,
    trigger_seconds: float | None = SILVER_TRIGGER_SECONDS,
    rules: Sequence[Rule] = ROW_RULES,
    once_per_message: bool = False,
) -> StreamingQuery:
    """Append a Bronze stream's rejected rows to Quarantine, with ``event_time`` as a new column.

    Every rejected row is written once. With ``once_per_message``, messages already in Quarantine
    are skipped, even when Bronze files are reprocessed after a compaction.
    """

    def append_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        append_new(batch_df, quarantine)

    appender = IdempotentAppender(quarantine, "quarantined_ts", checkpoint)
    process_batch = append_new_messages if once_per_message else appender
    rejected_df = get_rejected_rows(bronze, rules).withColumn(
        "event_time", event_time()
    )
    return start(rejected_df, process_batch, checkpoint, trigger_seconds)


def _shuffle_by_event_id(events_df: DataFrame) -> DataFrame:
    """Repartition a stateful stream for the merge by event id, renamed to ``_id``.

    The merge reads its batch more than once. Those reads reuse the shuffle files, so the state
    is updated only once. A micro-batch preserves its partitioning only on a renamed column.
    """
    return events_df.withColumnRenamed("event_id", "_id").repartition("_id")
