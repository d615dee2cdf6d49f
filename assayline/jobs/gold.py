"""Full, validation-gated and incremental refreshes of the Gold tables from Silver."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import event_date, event_date_filter
from assayline.functions.measures import is_purchase
from assayline.jobs.validation import ValidationReport, validate
from assayline.reports.funnel import build_funnel_conversion
from assayline.reports.sales import build_sales_by_category
from assayline.sources.rewrites import finish_pending_rewrites, overwrite_tables
from assayline.sources.table import Table
from assayline.streaming.runner import AVAILABLE_NOW, start, supervise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldCounts:
    """Number of rows written to each Gold table."""

    sales_rows: int
    funnel_rows: int


def refresh_sales(silver: DataFrame, sales: Table) -> int:
    """Overwrite the entire sales table and return the number of rows written."""
    (rows_written,) = overwrite_tables([(sales, _sales_to_store(silver))])
    log.info("Gold sales rebuilt with %d rows", rows_written)
    return rows_written


def refresh_funnel(silver: DataFrame, funnel: Table) -> int:
    """Overwrite the entire funnel table and return the number of rows written."""
    (rows_written,) = overwrite_tables([(funnel, build_funnel_conversion(silver))])
    log.info("Gold funnel rebuilt with %d rows", rows_written)
    return rows_written


def refresh(silver: DataFrame, sales: Table, funnel: Table) -> GoldCounts:
    """Rebuild both Gold tables. If either cannot be computed or written, neither is changed."""
    table_writes = [
        (sales, _sales_to_store(silver)),
        (funnel, build_funnel_conversion(silver)),
    ]
    counts = GoldCounts(*overwrite_tables(table_writes))
    log.info("Gold rebuilt: %s", counts)
    return counts


def refresh_if_valid(
    silver: DataFrame, sales: Table, funnel: Table
) -> ValidationReport:
    """Rebuild Gold if Silver passes validation; otherwise keep the existing tables.

    ``silver`` has a fixed file listing, so Gold is built from exactly the rows that were validated.
    """
    report = validate(silver, with_offenders=True)
    if report.passed:
        refresh(silver, sales, funnel)
    else:
        log.warning(
            "Gold was left as it is; Silver failed %s", ", ".join(report.failed)
        )
    return report


def summarize_gold(sales: Table, funnel: Table) -> DataFrame:
    """Return a one-row summary of Gold: each table's row count, total orders and total revenue."""
    return sales.read().agg(
        funnel.read().select(F.count("*")).scalar().alias("funnel_rows"),
        F.count("*").alias("sales_rows"),
        F.zeroifnull(F.sum("orders")).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def refresh_changed_days(
    silver: Table, sales: Table, checkpoint: str
) -> set[date | None]:
    """Recompute the sales partitions with new purchases since the last run, and return their dates.

    Changes are detected from Silver files not yet recorded in ``checkpoint``, not from timestamps,
    so a merge that commits during one run is picked up by the next. The first run builds all dates.
    Each date is recomputed from all its purchases, because distinct buyer counts are not additive.
    """
    finish_pending_rewrites(sales)
    refreshed_dates = set()

    def refresh_partitions(batch_df: DataFrame, batch_id: int) -> None:
        if dates := [row[0] for row in batch_df.distinct().collect()]:
            sales.replace_partitions(
                _sales_to_store(silver.read().filter(event_date_filter(dates)))
            )
            refreshed_dates.update(dates)

    purchase_dates_df = silver.stream().filter(is_purchase()).select(event_date())
    supervise(start(purchase_dates_df, refresh_partitions, checkpoint, AVAILABLE_NOW))
    log.info("Gold sales rewritten for %d days", len(refreshed_dates))
    return refreshed_dates


def _sales_to_store(silver: DataFrame) -> DataFrame:
    """Build the sales aggregate, repartitioned so that each date is written by a single task.

    The partition count is explicit, as size-based coalescing would put all dates in the same task.
    """
    num_partitions = silver.sparkSession.sparkContext.defaultParallelism
    return build_sales_by_category(silver).repartition(num_partitions, "event_date")
