"""Repair Silver to unblock the Gold refresh after a write bypassed the row-level rules."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.jobs import gold
from assayline.jobs.quarantine import with_month
from assayline.jobs.silver import EVENT_KEY
from assayline.jobs.validation import ValidationReport
from assayline.operators.dedup import deduplicate_by_key, prefilter_by_batch_keys
from assayline.operators.gate import ROW_RULES, Rule, is_valid, reject_reasons
from assayline.operators.skew import lookup_join
from assayline.schemas import (
    KAFKA_POSITION_COLUMNS,
    SILVER_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from assayline.sources.lake import Lake
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.scratch import materialize
from assayline.sources.table import Table

log = logging.getLogger(__name__)

DUPLICATE = "duplicate"
# Not-null checks that validation enforces in addition to the row-level rules.
_REQUIRED_FIELD_RULES = (
    Rule("missing_event_ts", "event_ts IS NULL"),
    Rule("missing_product_id", "product_id IS NULL"),
)
_RULES = (*ROW_RULES, *_REQUIRED_FIELD_RULES)
_DEDUP_ORDER_COLUMNS = [
    "silver_load_ts",
    "kafka_offset",
    "kafka_partition",
    "bronze_load_ts",
]


@dataclass(frozen=True)
class RepairResult:
    """The quarantined rows, each with its first ``cause``, and a validation report for the rest."""

    moved: DataFrame
    report: ValidationReport


def repair_silver(lake: Lake) -> RepairResult:
    """Move invalid and duplicate Silver rows to Quarantine, and refresh Gold if the rest is valid.

    The earliest stored valid row is kept for each event ID. Quarantine is written before Silver,
    skipping rows already written by an interrupted repair, so no rows are lost or duplicated.
    """
    finish_pending_rewrites(lake.silver)
    silver_df = lake.silver.read_evolved()
    valid_df = silver_df.filter(is_valid(_RULES))
    duplicate_keys_df = materialize(
        valid_df.groupBy(EVENT_KEY).count().filter("count > 1").drop("count")
    )
    candidates_df = lookup_join(
        valid_df, duplicate_keys_df, EVENT_KEY, "left_semi"
    ).select(silver_df.columns)
    deduplicated_df = materialize(
        deduplicate_by_key(candidates_df, EVENT_KEY, _DEDUP_ORDER_COLUMNS)
    )
    invalid_df = silver_df.filter(~is_valid(_RULES)).withColumn(
        "_reject_reasons", reject_reasons(_RULES)
    )
    duplicates_df = candidates_df.exceptAll(deduplicated_df).withColumn(
        "_reject_reasons", F.lit([DUPLICATE])
    )
    rejected_df = materialize(invalid_df.unionByName(duplicates_df))

    if rejected_counts := dict(rejected_df.groupBy("ingest_date").count().collect()):
        _append_idempotent(rejected_df, sum(rejected_counts.values()), lake.quarantine)
        retained_df = lookup_join(
            valid_df, duplicate_keys_df, EVENT_KEY, "left_anti"
        ).unionByName(deduplicated_df)
        partition_filter = F.col("ingest_date").isin(list(rejected_counts))
        total_counts = dict(
            silver_df.filter(partition_filter).groupBy("ingest_date").count().collect()
        )
        # Dropping a partition that has no rows left requires a full table rewrite.
        needs_full_rewrite = any(
            rejected_counts[day] == total_counts[day] for day in rejected_counts
        )
        rewrite_partitions(
            lake.silver,
            retained_df if needs_full_rewrite else retained_df.filter(partition_filter),
            whole=needs_full_rewrite,
        )
    log.info("Moved %d rows from Silver to Quarantine", sum(rejected_counts.values()))
    report = gold.refresh_if_valid(lake.silver.read(), lake.sales, lake.funnel)
    return RepairResult(rejected_df.withColumn("cause", _quarantine_cause()), report)


def _quarantine_cause() -> Column:
    return F.when(is_valid(), F.col("_reject_reasons")[0]).otherwise("row_rule")


def _append_idempotent(
    rejected_df: DataFrame, row_count: int, quarantine: Table
) -> None:
    """Append the rejected rows that are not already in Quarantine.

    Rows moved from Silver keep ``silver_load_ts``, which distinguishes them from load-time rejects.
    """
    columns = [*SILVER_SCHEMA.names, "_reject_reasons"]
    existing_df = replace(
        quarantine, schema=build_schema(quarantine.schema, silver_load_ts=TIMESTAMP)
    ).read()
    existing_df = prefilter_by_batch_keys(
        existing_df.filter(F.col("silver_load_ts").isNotNull()),
        rejected_df,
        KAFKA_POSITION_COLUMNS,
        row_count,
    )
    audit_columns = {"_is_valid": F.lit(False), "quarantined_ts": F.current_timestamp()}
    new_df = rejected_df.select(columns).exceptAll(existing_df.select(columns))
    quarantine.append(with_month(new_df.withColumns(audit_columns)))
