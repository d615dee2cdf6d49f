"""Load, query and maintain the Quarantine table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.clock import event_time
from assayline.jobs.quarantine import (
    append_all,
    append_new,
    deduplicate_quarantine,
    expire,
    expiry_audit_table,
    get_rejected_rows,
)
from assayline.jobs.replay import replay
from assayline.plans.rehearsal import (
    create_scratch_lake,
    allocate_scratch_paths,
    flag_new_rows,
)
from assayline.reports.rejects import (
    summarize_lost_orders,
    get_latest_rejects_per_reason,
)
from assayline.schemas import (
    KAFKA_POSITION_COLUMNS,
    QUARANTINE,
    TIMESTAMP,
    build_schema,
)
from assayline.sources.snapshot import Snapshot
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import (
    LATE_REASON,
    LateEventPolicy,
    minutes_late,
    start_quarantine,
    start_silver,
)


def quarantine_batch_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append rejected Bronze rows to the existing Quarantine table and return the table.

    Quarantine is an audit trail: every rejection is kept with all its reasons and the raw payload,
    even if it duplicates an earlier one.
    """
    snapshot = Snapshot(spark, folder)
    quarantine = create_scratch_lake(spark, quarantine=snapshot.quarantine).quarantine
    append_all(get_rejected_rows(snapshot.bronze.read()), quarantine)
    return quarantine.read().select(QUARANTINE.names)


def quarantine_stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rejected Bronze rows into Quarantine and return the table with its evolved schema.

    Streamed rows add ``event_time``, which is null in existing batch-written rows. Both can be read
    together, and a restart does not append duplicates.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, quarantine=snapshot.quarantine)
    supervise(
        start_quarantine(
            snapshot.bronze.stream(), lake.quarantine, lake.checkpoints, AVAILABLE_NOW
        )
    )
    return lake.quarantine.read_evolved().to(
        build_schema(QUARANTINE, event_time=TIMESTAMP)
    )


def stream_late_event_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze into Silver, routing late events to Quarantine, and return the late rows.

    An event is late if it was loaded more than an hour after its event time. Unlike a watermark,
    this check is independent of other rows and leaves an audit record.
    """
    lake = create_scratch_lake(spark)
    streams = start_silver(
        Snapshot(spark, folder).bronze.stream(),
        lake.silver,
        lake.quarantine,
        lake.checkpoints,
        AVAILABLE_NOW,
        late_events=LateEventPolicy.QUARANTINE,
    )
    supervise(*streams)
    late_df = lake.quarantine.read().filter(
        F.array_contains("_reject_reasons", LATE_REASON)
    )
    return late_df.select(
        "event_id",
        *KAFKA_POSITION_COLUMNS,
        event_time().alias("event_time"),
        minutes_late().alias("minutes_late"),
        "_reject_reasons",
    )


def quarantine_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight latest quarantined messages for each reject reason.

    Use this for initial triage. A message that was quarantined multiple times is shown only
    once per reason.
    """
    return get_latest_rejects_per_reason(Snapshot(spark, folder).quarantine.read())


def quarantine_lost_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejected purchases with no valid copy in Silver, per ingest date and reason.

    This is the revenue missing from Gold, which shows which issue to fix first.
    """
    snapshot = Snapshot(spark, folder)
    return summarize_lost_orders(snapshot.quarantine.read(), snapshot.silver.read())


def quarantine_rerun_safe_append(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Quarantine, load rejected Bronze rows twice and return one row per message.

    Rerunning a plain append inflates Quarantine and every count derived from it. This append is
    idempotent, keyed on Kafka partition and offset, so the second load adds no rows.
    """
    snapshot = Snapshot(spark, folder)
    quarantine = create_scratch_lake(spark, quarantine=snapshot.quarantine).quarantine
    deduplicate_quarantine(quarantine)
    for _ in range(2):
        append_new(get_rejected_rows(snapshot.bronze.read()), quarantine)
    messages = quarantine.read().select(
        *KAFKA_POSITION_COLUMNS, "event_id", "bronze_load_ts", "_reject_reasons"
    )
    return flag_new_rows(messages, snapshot.quarantine.read(), KAFKA_POSITION_COLUMNS)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined messages, merge the valid ones into Silver and return each outcome.

    Event types are trimmed and lowercased, and a missing user ID is inferred from the session if it
    has exactly one user. Quarantine is left unchanged to preserve the audit trail.
    """
    snapshot = Snapshot(spark, folder)
    return replay(
        snapshot.quarantine.read(),
        create_scratch_lake(spark, silver=snapshot.silver).silver,
    )


def quarantine_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Apply 180-day retention to Quarantine and return daily counts of deleted and retained rows.

    Age is measured from the latest ``quarantined_ts``. Rejected rows contain raw payloads and should
    not be kept indefinitely. The counts are written to an audit table before any row is deleted.
    """
    quarantine = create_scratch_lake(
        spark, quarantine=Snapshot(spark, folder).quarantine
    ).quarantine
    latest_ts_micros = (
        quarantine.read().select(F.unix_micros(F.max("quarantined_ts"))).first()[0]
    )
    as_of = datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=latest_ts_micros or 0
    )
    return expire(
        quarantine,
        expiry_audit_table(spark, *allocate_scratch_paths(spark, "audit")),
        as_of,
    )
