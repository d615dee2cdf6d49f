"""Restate existing Silver rows by backfilling ``event_time`` or missing numeric values.

Both jobs rewrite only the affected ``ingest_date`` partitions, in small batches. An interrupted
run keeps its progress, and rerunning a completed job changes nothing.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import event_time
from assayline.functions.payload import evaluate_once
from assayline.jobs import gold
from assayline.operators.parsing import reparse_numeric_fields
from assayline.schemas import SILVER_SCHEMA, TIMESTAMP, build_schema
from assayline.sources.lake import Lake
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.table import Table

log = logging.getLogger(__name__)

DAYS_PER_REWRITE = 16

_NUMERIC_COLUMNS = ("price", "quantity", "event_ts")


def backfill_event_time(silver: Table) -> list[date]:
    """Backfill ``event_time`` with the same logic as the load, and return the rewritten dates."""
    finish_pending_rewrites(silver)
    silver_df = replace(
        silver, schema=build_schema(SILVER_SCHEMA, event_time=TIMESTAMP)
    ).read()
    by_file = silver_df.groupBy("ingest_date", "_metadata.file_path")
    # A file with only null event times may be missing the column, so rewrite it to be safe.
    outdated_df = by_file.agg(F.count("event_time").alias("times")).filter(
        F.col("times") == 0
    )
    return _rewrite_days(silver, outdated_df, lambda df: df)


def restate(lake: Lake) -> list[date]:
    """Fill null numeric fields from raw payloads, rebuild Gold, and return the rewritten dates."""
    finish_pending_rewrites(lake.silver)
    outdated_df = get_corrected_rows(lake.silver.read())
    rewritten_dates = _rewrite_days(
        lake.silver, outdated_df, lambda df: _fill_missing_numbers(df).drop("_gains")
    )
    gold.refresh(lake.silver.read(), lake.sales, lake.funnel)
    return rewritten_dates


def get_corrected_rows(silver: DataFrame) -> DataFrame:
    """Return only the corrected rows, with price, quantity or timestamp filled from the payload.

    A row is skipped entirely if any recovered value would violate the row rules.
    """
    return (
        _fill_missing_numbers(silver).filter(F.col("_gains").isNotNull()).drop("_gains")
    )


def _fill_missing_numbers(silver: DataFrame) -> DataFrame:
    """Fill null numeric fields and add the recovered values as ``_gains`` (null if unchanged)."""

    def recover_values(parsed: Column) -> Column:
        price, quantity, event_ts = (
            F.when(
                F.col(name).isNull(),
                parsed[name].try_cast(SILVER_SCHEMA[name].dataType),
            )
            for name in _NUMERIC_COLUMNS
        )
        any_recovered = price.isNotNull() | quantity.isNotNull() | event_ts.isNotNull()
        is_valid = ~((price < 0) | (quantity < 1)).eqNullSafe(True)
        values = map(Column.alias, (price, quantity, event_ts), _NUMERIC_COLUMNS)
        return F.when(any_recovered & is_valid, F.struct(*values))

    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in _NUMERIC_COLUMNS))
    recovered = F.when(
        has_nulls,
        evaluate_once(reparse_numeric_fields(F.col("event_raw")), recover_values),
    )
    filled_columns = {
        name: F.coalesce(name, f"_gains.{name}") for name in _NUMERIC_COLUMNS
    }
    return silver.withColumn("_gains", recovered).withColumns(filled_columns)


def _rewrite_days(
    silver: Table, outdated_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> list[date]:
    """Rewrite the partitions in ``outdated_df`` with ``transform``, recomputing ``event_time``."""
    ingest_dates = sorted(
        row[0] for row in outdated_df.select("ingest_date").distinct().collect()
    )
    for date_batch in batched(ingest_dates, DAYS_PER_REWRITE):
        rewrite_partitions(
            silver,
            transform(silver.read_evolved(date_batch)).withColumn(
                "event_time", event_time()
            ),
        )
    log.info("Rewrote %d load days of %s", len(ingest_dates), silver.path)
    return ingest_dates
