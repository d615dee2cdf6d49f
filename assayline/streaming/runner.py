"""Start and monitor streaming queries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from assayline.session import temporary_settings
from assayline.streaming import state

log = logging.getLogger(__name__)

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

_POLL_SECONDS = 0.25


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, resuming from ``checkpoint``.

    An interrupted batch is replayed on restart, so the handler must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if trigger_seconds is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with temporary_settings(
        spark,
        state.get_rocksdb_state_config(spark, trigger_seconds is not AVAILABLE_NOW),
    ):
        return writer.start(checkpointLocation=checkpoint)


def supervise(
    *queries: StreamingQuery,
    on_batches: Callable[
        [StreamingQuery, list[StreamingQueryProgress]], object
    ] = lambda *_: None,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Progress reports for completed batches are passed to ``on_batches``. A warning is logged when
    a batch drops late rows, since those rows are not recorded anywhere else.
    """
    last_reported_ids = dict.fromkeys(queries, -1)
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for query in queries:
                if reports := _get_progress_after(query, last_reported_ids[query]):
                    last_reported_ids[query] = reports[-1].batchId
                    _warn_of_late_rows(reports)
                    on_batches(query, reports)
    finally:
        for query in queries:
            query.stop()


def _get_progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress reports after ``batch_id``, fetching the history only if one was missed."""
    latest_report = query.lastProgress
    if latest_report is None:
        return []
    reports = (
        query.recentProgress
        if latest_report.batchId > batch_id + 1
        else [latest_report]
    )
    # An idle stream also reports progress, even though it has not run a batch.
    return [
        report
        for report in reports
        if report.batchId > batch_id and "addBatch" in report.durationMs
    ]


def _warn_of_late_rows(reports: list[StreamingQueryProgress]) -> None:
    for report in reports:
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in report.stateOperators
        ):
            batch_id = report.batchId
            watermark = report.eventTime.get("watermark")
            log.warning(
                "Batch %d dropped %d rows as late for %s",
                batch_id,
                dropped_count,
                watermark,
            )
