"""Batch load from Bronze into Silver and Quarantine.

Merges into Silver are insert-only: the first stored version of an event is never overwritten.
Any load is therefore safe to rerun, even after a partial write.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from assayline.functions.clock import event_time
from assayline.jobs.quarantine import append_new, get_rejected_rows
from assayline.operators.dedup import (
    anti_join,
    deduplicate_events,
    prefilter_by_batch_keys,
)
from assayline.operators.gate import ROW_RULES, Rule, is_valid, filter_valid_rows
from assayline.operators.skew import never_broadcast
from assayline.session import run_concurrently, get_shuffle_partitions
from assayline.sources.scratch import materialize
from assayline.sources.table import Table

log = logging.getLogger(__name__)

EVENT_KEY = ["event_id"]
BACKFILL_DAYS_AT_ONCE = 4
MAX_SMALL_FILES_PER_DAY = 256


@dataclass(frozen=True)
class MergeCounts:
    """Counts of distinct valid events (``clean``) and new events (``inserted``) in a merge."""

    clean: int
    inserted: int


@dataclass(frozen=True)
class LoadCounts(MergeCounts):
    """Merge counts plus the number of rows the load appended to Quarantine."""

    quarantined: int


def with_load_time(events: DataFrame) -> DataFrame:
    """Convert Bronze rows to Silver rows by adding the load and event timestamps."""
    return events.withColumns(
        {"silver_load_ts": F.current_timestamp(), "event_time": event_time()}
    )


def merge(
    bronze: DataFrame,
    silver: Table,
    rules: Sequence[Rule] = ROW_RULES,
    lookup_existing_ids: Callable[[DataFrame], DataFrame] | None = None,
    size: int | None = None,
) -> MergeCounts:
    """Insert the earliest valid record of each new event, creating Silver if it does not exist.

    Deduplication and the anti-join against Silver share one shuffle of the incoming rows. Only
    event IDs are read from Silver, across all partitions. Callers that merge frequently can pass
    ``lookup_existing_ids`` as a cheaper way to find which of a batch's IDs are already stored.
    Pass ``size`` if the row count of ``bronze`` is already known.
    """
    existing_df = None
    if silver.exists():
        size = bronze.count() if size is None else size
        if size == 0:
            return MergeCounts(0, 0)
        if lookup_existing_ids:
            existing_df = lookup_existing_ids(bronze)
        else:
            existing_df = prefilter_by_batch_keys(
                silver.read(), bronze, EVENT_KEY, size
            )
    return _insert_new_events(
        filter_valid_rows(bronze, rules), existing_df, silver.append
    )


def load(
    bronze: DataFrame,
    silver: Table,
    quarantine: Table,
    rules: Sequence[Rule] = ROW_RULES,
    *,
    quarantine_once: bool = False,
) -> LoadCounts:
    """Merge valid ``bronze`` rows into Silver and append rejected rows to Quarantine.

    Quarantine records every rejection, so a rerun appends the same rejected rows again. Set
    ``quarantine_once`` to skip messages that are already quarantined.
    """
    size, rejected_count, days = bronze.agg(
        F.count("*"), F.count_if(~is_valid(rules)), F.count_distinct("ingest_date")
    ).first()
    append = (
        partial(append_new, quarantine=quarantine)
        if quarantine_once
        else quarantine.append
    )
    merge_counts, quarantined_count = run_concurrently(
        silver.spark,
        [
            lambda: merge(
                bronze, _configure_write_partitioning(silver, days), rules, size=size
            ),
            lambda: append(get_rejected_rows(bronze, rules)) if rejected_count else 0,
        ],
    )
    counts = LoadCounts(merge_counts.clean, merge_counts.inserted, quarantined_count)
    log.info("Silver load finished: %s", counts)
    return counts


def backfill(
    bronze: DataFrame,
    silver: Table,
    quarantine: Table,
    days: Iterable[date],
    rules: Sequence[Rule] = ROW_RULES,
    max_concurrency: int = BACKFILL_DAYS_AT_ONCE,
) -> dict[date, MergeCounts]:
    """Merge each given ingest date independently. Previously loaded dates are safe to include.

    A new event is assigned to the earliest date with a valid record. Conflicts are resolved up
    front using only IDs, so Silver is scanned once and the dates can be merged concurrently.
    """
    days = sorted(set(days))
    backfill_df = bronze.filter(F.col("ingest_date").isin(days))
    valid = filter_valid_rows(backfill_df, rules)
    existing_df = prefilter_by_batch_keys(
        silver.read(), backfill_df, EVENT_KEY, backfill_df.count()
    )
    conflicting_ids = materialize(_get_conflicting_ids(valid, existing_df))

    def merge_day(day: date) -> MergeCounts:
        counts = _insert_new_events(
            valid.filter(F.col("ingest_date") == day),
            conflicting_ids.filter(
                F.lit(day).between(F.col("taken_from"), F.col("last_day"))
            ),
            partial(silver.append_to_partition, day),
        )
        log.info("Backfill of %s inserted %d events", day, counts.inserted)
        return counts

    quarantine_task = partial(
        append_new, get_rejected_rows(backfill_df, rules), quarantine
    )
    merge_tasks = [partial(merge_day, day) for day in days]
    _, *counts = run_concurrently(
        silver.spark, [quarantine_task, *merge_tasks], max_concurrency
    )
    return dict(zip(days, counts))


def _insert_new_events(
    valid: DataFrame, existing_df: DataFrame | None, append: Callable[[DataFrame], int]
) -> MergeCounts:
    observation = Observation()
    events = deduplicate_events(valid).observe(observation, F.count("*").alias("rows"))
    if existing_df is not None:
        events = anti_join(events, existing_df, EVENT_KEY)
    inserted_count = append(with_load_time(events))
    if inserted_count == 0:
        # Spark may prune the observation along with an empty plan, so count directly.
        return MergeCounts(valid.select(EVENT_KEY).distinct().count(), 0)
    return MergeCounts(observation.get["rows"], inserted_count)


def _configure_write_partitioning(silver: Table, days: int) -> Table:
    """Return ``silver``, set to rebalance by ingest date if needed to avoid many small files.

    After the shuffle by event ID, every task writes one file per date partition. With many tasks
    and more than the two dates of a batch spanning midnight, a second shuffle is cheaper than
    the resulting small files.
    """
    if get_shuffle_partitions(silver.spark) <= MAX_SMALL_FILES_PER_DAY:
        return silver
    return replace(silver, rebalance=days > 2)


def _get_conflicting_ids(valid: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return event IDs to skip as duplicates on dates ``taken_from`` through ``last_day``."""
    existing_ids = existing_df.select("event_id", F.lit(True).alias("stored"))
    first_conflict_date = F.when(F.col("stored"), F.col("first_day")).otherwise(
        F.date_add("first_day", 1)
    )
    return (
        valid.groupBy("event_id")
        .agg(
            F.min("ingest_date").alias("first_day"),
            F.max("ingest_date").alias("last_day"),
        )
        .join(never_broadcast(existing_ids), "event_id", "left")
        .select("event_id", first_conflict_date.alias("taken_from"), "last_day")
        .filter(F.col("taken_from") <= F.col("last_day"))
    )
