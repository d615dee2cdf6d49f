"""End-to-end medallion pipeline job: Bronze, Silver, validation and Gold."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import percentage
from assayline.jobs import gold, silver
from assayline.jobs.validation import ValidationError, ValidationReport, validate
from assayline.operators.expectations import SILVER_SUITE, Between
from assayline.sources.lake import Lake
from assayline.streaming.bronze import start_ingest
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import LateEventPolicy, start_silver

log = logging.getLogger(__name__)

_NON_NEGATIVE_PRICE_CHECK = Between("price", 0, float("inf"), name="price_not_negative")

# Invariants enforced by the load. A failure means another writer has modified Silver.
_GUARANTEED_CHECKS = {
    "event_id_unique",
    "event_type_in_set",
    _NON_NEGATIVE_PRICE_CHECK.check_name,
}


def run_batch(
    lake: Lake, *, gate: bool = True, quarantine_once: bool = False
) -> ValidationReport:
    """Load Bronze into Silver, validate the Silver table, and rebuild Gold from it.

    A failed check skips the Gold refresh unless ``gate`` is false. Duplicate event IDs, unknown
    event types or negative prices in Silver always raise ``ValidationError``.
    """
    silver.load(
        lake.bronze.read(),
        lake.silver,
        lake.quarantine,
        quarantine_once=quarantine_once,
    )
    return _validate_and_refresh(lake, gate)


def run_streams(
    messages: DataFrame, lake: Lake, *, gate: bool = True, quarantine_once: bool = False
) -> ValidationReport:
    """Stream all available messages into Bronze and Silver, then validate and refresh Gold.

    Each stage resumes from its own checkpoint. Data received since the last run is processed as
    a single backlog: no events are treated as late, and deduplication keeps the earliest message
    per event. Validation and the Gold refresh behave as in ``run_batch``.
    """
    supervise(
        start_ingest(messages, lake.bronze, f"{lake.checkpoints}/bronze", AVAILABLE_NOW)
    )
    queries = start_silver(
        lake.bronze.stream(),
        lake.silver,
        lake.quarantine,
        lake.checkpoints,
        AVAILABLE_NOW,
        late_events=LateEventPolicy.KEEP,
        quarantine_once=quarantine_once,
    )
    supervise(*queries)
    return _validate_and_refresh(lake, gate)


def _validate_and_refresh(lake: Lake, gate: bool) -> ValidationReport:
    silver_df = lake.silver.read()
    report = validate(
        silver_df, (*SILVER_SUITE, _NON_NEGATIVE_PRICE_CHECK), with_offenders=True
    )
    if _GUARANTEED_CHECKS.intersection(report.failed):
        raise ValidationError(report)
    if report.passed or not gate:
        gold.refresh(silver_df, lake.sales, lake.funnel)
    else:
        log.warning(
            "Gold was left as it is; Silver failed %s", ", ".join(report.failed)
        )
    return report


def summarize(lake: Lake, report: ValidationReport) -> DataFrame:
    """Return a single row of post-run metrics computed from the lake's tables."""
    tables = {
        "bronze_rows": lake.bronze,
        "quarantined_rows": lake.quarantine,
        "silver_rows": lake.silver,
    }
    row_counts = {
        name: table.read().select(F.count("*")).scalar()
        for name, table in tables.items()
    }
    gold_summary = gold.summarize_gold(lake.sales, lake.funnel)
    return gold_summary.withColumns(row_counts).select(
        *row_counts,
        F.round(percentage("quarantined_rows", "bronze_rows"), 2).alias(
            "quarantine_rate_pct"
        ),
        F.lit(len(report.failed)).alias("failed_checks"),
        *gold_summary.columns,
    )
