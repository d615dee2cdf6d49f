"""Backfill a streaming job from historical data, one load date at a time.

Processing a large backlog as a single batch would load all its IDs into state at once. Batching by
file age would drop every row that is behind an earlier batch's watermark. Load dates follow the
original arrival order, so state stays small and only rows that really arrived late count as late.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayline.sources.table import Table
from assayline.streaming.runner import supervise

log = logging.getLogger(__name__)


def backfill_by_day(
    bronze: Table,
    start_queries: Callable[[DataFrame], Sequence[StreamingQuery]],
    load_dates: Iterable[date] | None = None,
) -> dict[date, str | None]:
    """Run a job to completion for each of ``load_dates`` (all by default), oldest first.

    ``start_queries`` starts the job's queries on a stream, always with the same checkpoints,
    which can later be reused to stream the whole table. Returns the first query's initial
    watermark for each date, as an ISO 8601 string.
    """
    watermarks = {}
    for load_date in sorted(
        map(date.fromisoformat, bronze.partitions())
        if load_dates is None
        else load_dates
    ):
        queries = start_queries(bronze.stream_partition(load_date))
        supervise(*queries)
        reports = queries[0].recentProgress
        watermarks[load_date] = (
            reports[0].eventTime.get("watermark") if reports else None
        )
        log.info("Streamed %s under the watermark %s", load_date, watermarks[load_date])
    return watermarks
