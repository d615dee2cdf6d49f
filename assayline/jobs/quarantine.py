"""Write and maintain the Quarantine table, the audit trail of all rejected rows."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.clock import utc_date
from assayline.operators.dedup import (
    anti_join,
    deduplicate_messages,
    prefilter_by_batch_keys,
)
from assayline.operators.gate import ROW_RULES, Rule, filter_rejected_rows
from assayline.schemas import DATE, LONG, KAFKA_POSITION_COLUMNS, STRING, build_schema
from assayline.sources import storage
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.scratch import cached, materialize
from assayline.sources.table import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 180
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``quarantined_month`` partition column, derived from ``quarantined_ts``."""
    return df.withColumn(
        "quarantined_month", F.trunc(utc_date("quarantined_ts"), "month")
    )


def get_rejected_rows(
    bronze: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return rows that violate a rule, in the Quarantine schema. Supports batch and streaming."""
    rejected = filter_rejected_rows(bronze, rules)
    return with_month(rejected.withColumn("quarantined_ts", F.current_timestamp()))


def append_all(rejected: DataFrame, quarantine: Table) -> int:
    """Append all rejected rows, including duplicates. Skip the write if the input is empty."""
    return 0 if rejected.isEmpty() else quarantine.append(rejected)


def append_new(rejected: DataFrame, quarantine: Table) -> int:
    """Idempotently append one row per rejected message that is not already in Quarantine."""
    inserted_count = 0
    with cached(rejected):
        rejected_count = rejected.count()
        if rejected_count:
            existing_df = prefilter_by_batch_keys(
                quarantine.read(), rejected, KAFKA_POSITION_COLUMNS, rejected_count
            )
            existing_keys = existing_df.select(*KAFKA_POSITION_COLUMNS).distinct()
            inserted_count = quarantine.append(
                anti_join(
                    deduplicate_messages(rejected),
                    existing_keys,
                    KAFKA_POSITION_COLUMNS,
                )
            )
    log.info("Quarantine gained %d of %d rejected rows", inserted_count, rejected_count)
    return inserted_count


def deduplicate_quarantine(quarantine: Table) -> int:
    """Rewrite Quarantine with one row per message and return the resulting row count."""
    finish_pending_rewrites(quarantine)
    return rewrite_partitions(
        quarantine, deduplicate_messages(quarantine.read_evolved()), whole=True
    )


def expiry_audit_table(spark: SparkSession, path: str) -> Table:
    """Return the audit table of expired row counts per day, partitioned by retention cutoff."""
    schema = build_schema(
        quarantined_date=DATE, rows_before=LONG, rows_removed=LONG, cutoff=STRING
    )
    return Table(spark, path, schema, ("cutoff",), rebalance=True)


def expire(
    quarantine: Table,
    audit: Table,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete rows quarantined more than ``retention_days`` before ``as_of``.

    The audit table is written first so that every deletion is recorded. Rows already audited by
    an interrupted run are not counted again, so audit totals match the rows deleted. Only the
    monthly partition containing the cutoff is rewritten. Returns, per quarantine date, the
    initial row count, the number of rows deleted, and the count read back after deletion.
    """
    finish_pending_rewrites(quarantine)
    cutoff = as_of.astimezone(UTC) - timedelta(days=retention_days)
    is_expired = F.col("quarantined_ts") < F.lit(cutoff)
    quarantined_date = utc_date("quarantined_ts").alias("quarantined_date")
    cutoff_key = cutoff.strftime(_CUTOFF_FORMAT)
    unfinished_cutoffs = _list_unfinished_cutoffs(audit)
    is_audited = F.lit(False)
    if unfinished_cutoffs:
        latest_cutoff = datetime.strptime(
            max(unfinished_cutoffs), _CUTOFF_FORMAT
        ).replace(tzinfo=UTC)
        is_audited = F.col("quarantined_ts") < F.lit(latest_cutoff)

    counts = materialize(
        quarantine.read()
        .groupBy("quarantined_month", quarantined_date)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_expired).alias("rows_removed"),
            F.count_if(is_expired & ~is_audited).alias("unrecorded"),
        )
    )
    audit_df = counts.select(
        "quarantined_date", "rows_before", "unrecorded", F.lit(cutoff_key)
    )
    audit.append(audit_df.filter(F.col("unrecorded") > 0).toDF(*audit.schema.names))

    affected_months = (
        counts.groupBy("quarantined_month")
        .agg(
            F.sum("rows_before").alias("before"), F.sum("rows_removed").alias("removed")
        )
        .filter(F.col("removed") > 0)
        .collect()
    )
    for month in affected_months:
        if month.removed == month.before:
            quarantine.empty_partition(month.quarantined_month)
        else:
            rewrite_partitions(
                quarantine,
                quarantine.read_evolved([month.quarantined_month]).filter(~is_expired),
            )
    for pending_cutoff in _list_unfinished_cutoffs(audit):
        if pending_cutoff <= cutoff_key:
            storage.touch(audit.spark, _finished_marker_path(audit, pending_cutoff))
    log.info(
        "Quarantine lost %d expired rows",
        sum(month.removed for month in affected_months),
    )

    retained_counts = (
        quarantine.read().groupBy(quarantined_date).agg(F.count("*").alias("rows_kept"))
    )
    daily_counts = counts.drop("quarantined_month", "unrecorded")
    return daily_counts.join(retained_counts, "quarantined_date", "left").fillna(0)


def _list_unfinished_cutoffs(audit: Table) -> list[str]:
    cutoffs = audit.partitions()
    return [
        cutoff
        for cutoff in cutoffs
        if not storage.exists(audit.spark, _finished_marker_path(audit, cutoff))
    ]


def _finished_marker_path(audit: Table, cutoff: str) -> str:
    return f"{audit.path}/cutoff={cutoff}/_FINISHED"
