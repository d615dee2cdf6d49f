"""Batch and streaming loads into Silver."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.clock import event_time
from assayline.jobs.payloads import export
from assayline.jobs.restatement import backfill_event_time
from assayline.jobs.silver import EVENT_KEY, backfill, load
from assayline.operators.dedup import anti_join
from assayline.plans.rehearsal import (
    list_ingest_dates,
    count_rows_by,
    create_scratch_lake,
    allocate_scratch_paths,
    flag_new_rows,
)
from assayline.reports.lateness import reconcile_stream
from assayline.reports.resends import classify_merge_outcomes
from assayline.schemas import (
    EVENT_SCHEMA,
    KAFKA_POSITION_COLUMNS,
    SILVER_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from assayline.sources.lake import Lake
from assayline.sources.scratch import materialize
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table
from assayline.streaming.catchup import backfill_by_day
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import SilverStreams, start_silver

log = logging.getLogger(__name__)

RECENT_DAYS = 2

_EVENT_AND_LINEAGE_COLUMNS = (
    *EVENT_SCHEMA.names,
    *KAFKA_POSITION_COLUMNS,
    "ingest_date",
)


def silver_batch_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create Silver and Quarantine from Bronze, and return Silver.

    Row-level rules run before deduplication, which keeps the earliest valid row per event ID, so an
    invalid duplicate never displaces a valid row.
    """
    lake = create_scratch_lake(spark)
    load(Snapshot(spark, folder).bronze.read(), lake.silver, lake.quarantine)
    return lake.silver.read()


def silver_batch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge Bronze into the existing Silver table and return the table.

    Only new event IDs are inserted and existing rows are never updated, so the load is
    idempotent.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, silver=snapshot.silver)
    load(snapshot.bronze.read(), lake.silver, lake.quarantine)
    return lake.silver.read()


def silver_merge_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Merge Bronze into Silver and report whether each event was already stored, and how long ago.

    The merge always searches the full history. Events marked ``stored_older`` would have been
    duplicated with a lookback window of only the last two ingest dates.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, silver=snapshot.silver)
    outcomes = materialize(
        classify_merge_outcomes(snapshot.bronze.read(), lake.silver.read(), RECENT_DAYS)
    )
    load(snapshot.bronze.read(), lake.silver, lake.quarantine)
    log.info("Merge outcomes: %s", dict(outcomes.groupBy("outcome").count().collect()))
    return outcomes


def silver_event_time_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ``event_time`` in a Silver table written without it and return the table.

    Loads already write the column for new rows. This migration populates it for existing rows.
    """
    silver = create_scratch_lake(spark, silver=Snapshot(spark, folder).silver).silver
    backfill_event_time(silver)
    return replace(
        silver, schema=build_schema(SILVER_SCHEMA, event_time=TIMESTAMP)
    ).read()


def silver_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Merge Bronze one ingest date at a time, replay the first date and return the new events.

    Each date can fail and be retried independently. An event ID is stored under its earliest ingest
    date, and the replay demonstrates that the merge is idempotent.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, silver=snapshot.silver)
    bronze = snapshot.bronze.read()
    ingest_dates = list_ingest_dates(bronze)
    for dates_to_merge in (ingest_dates, ingest_dates[:1]):
        backfill(bronze, lake.silver, lake.quarantine, dates_to_merge)
    events = lake.silver.read(ingest_dates).select(*_EVENT_AND_LINEAGE_COLUMNS)
    return anti_join(events, snapshot.silver.read(), EVENT_KEY)


def silver_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze into the existing Silver table and return the table with new rows flagged.

    Deduplication state is bounded by a 60-minute watermark. Each micro-batch is then merged on
    event ID, which also catches duplicates that arrive after their state is evicted.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, silver=snapshot.silver)
    _process_available(snapshot.bronze, lake)
    events = lake.silver.read().select(
        *_EVENT_AND_LINEAGE_COLUMNS, event_time().alias("event_time")
    )
    return flag_new_rows(events, snapshot.silver.read(), EVENT_KEY)


def silver_stream_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze one ingest date at a time, stopping after each, and reconcile row counts.

    A watermark drops late rows silently. To expose that loss, each day's input is broken down into
    quarantined, late, inserted and duplicate rows.
    """
    lake = create_scratch_lake(spark, bronze=Snapshot(spark, folder).bronze)
    watermarks = backfill_by_day(lake.bronze, partial(_start_available_now, lake))
    return reconcile_stream(
        lake.bronze.read(), lake.silver.read(), lake.quarantine.read(), watermarks
    )


def silver_backfill_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load history, stream the latest ingest date and return daily row counts per table.

    This mirrors a production cutover: a bulk backfill, followed by a stream that writes to the same
    Silver and Quarantine tables.
    """
    bronze = Snapshot(spark, folder).bronze.read()
    lake = create_scratch_lake(spark)
    is_latest = F.col("ingest_date").isin(list_ingest_dates(bronze)[-1:])
    load(bronze.filter(~is_latest), lake.silver, lake.quarantine)
    lake.bronze.append(bronze.filter(is_latest))
    _process_available(lake.bronze, lake)
    return (
        bronze.select("ingest_date")
        .distinct()
        .join(
            count_rows_by(lake.silver.read(), "ingest_date", "silver_rows"),
            "ingest_date",
            "left",
        )
        .join(
            count_rows_by(lake.quarantine.read(), "ingest_date", "quarantine_rows"),
            "ingest_date",
            "left",
        )
        .fillna(0)
    )


def event_payload_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export Silver events to a folder as keyed JSON messages and return the messages.

    Payloads are serialized from the cleaned columns and round-trip to the same values, so they can
    feed a downstream system or repopulate a topic.
    """
    return export(
        Snapshot(spark, folder).silver.read(),
        *allocate_scratch_paths(spark, "messages")
    ).read()


def _start_available_now(lake: Lake, bronze: DataFrame) -> SilverStreams:
    return start_silver(
        bronze, lake.silver, lake.quarantine, lake.checkpoints, AVAILABLE_NOW
    )


def _process_available(bronze: Table, lake: Lake) -> None:
    supervise(*_start_available_now(lake, bronze.stream()))
