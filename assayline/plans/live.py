"""Queries that run streaming jobs to completion on a snapshot table and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.plans.rehearsal import create_scratch_lake, allocate_scratch_paths
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table
from assayline.sources.topic import read_folder_stream
from assayline.streaming import aggregates, checkouts, dedup, progress, sales, visits
from assayline.streaming.bronze import INGEST_TRIGGER_SECONDS, start_ingest
from assayline.streaming.catchup import backfill_by_day
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import SILVER_TRIGGER_SECONDS, start_silver


def stream_dedup_bounded_state(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Bronze one load day at a time; return each ID's first emission date and count.

    This is for consumers with no table to look up IDs in. State is evicted as the watermark
    advances, so a duplicate that arrives much later is emitted again.
    """
    lake = create_scratch_lake(spark, bronze=Snapshot(spark, folder).bronze)
    output_table = dedup.deduplicated_table(
        spark, *allocate_scratch_paths(spark, "emitted")
    )
    backfill_by_day(
        lake.bronze,
        lambda day_stream: [
            dedup.start_dedup(day_stream, output_table, lake.checkpoints, AVAILABLE_NOW)
        ],
    )
    by_id = output_table.read().groupBy("event_id")
    return by_id.agg(
        F.min("ingest_date").alias("first_date"), F.count("*").alias("times_emitted")
    )


def stream_sales_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly sales table, updated incrementally from the Silver stream.

    A late-arriving purchase updates its event-time hour, however old, and distinct buyer counts
    are exact across micro-batches.
    """
    table = _run_stream_from_silver(
        spark, folder, sales.hourly_sales_table, sales.start_hourly_sales
    )
    return table.read().drop(*table.partition_by)


def stream_funnel_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel per device over one-hour windows that slide every 15 minutes.

    A checkout failure on one device type shows up here within minutes rather than in the next
    day's Gold tables.
    """
    table = _run_stream_from_silver(
        spark, folder, aggregates.sliding_funnel_table, aggregates.start_sliding_funnel
    )
    return table.read().drop(*table.partition_by)


def stream_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current profile: activity, spending and latest device.

    The latest event is determined by event time, so an older, late-arriving event never overwrites
    a newer device or country.
    """
    table = _run_stream_from_silver(
        spark, folder, aggregates.profiles_table, aggregates.start_profiles
    )
    return aggregates.read_profiles(table)


def stream_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes.

    Producer session IDs can last for weeks, so they are a poor proxy for visits. A late-arriving
    event may merge two visits.
    """
    table = _run_stream_from_silver(
        spark, folder, visits.visits_table, visits.start_visits
    )
    return visits.read_visits(table)


def stream_cart_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Join add-to-cart events to the purchases that follow within an hour.

    The join keys are session and product, and the events may arrive in either order. The lag
    measures how long checkout takes.
    """
    table = _run_stream_from_silver(
        spark, folder, checkouts.checkouts_table, checkouts.start_checkouts
    )
    return table.read().drop(*table.partition_by)


def stream_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing Bronze into Silver, ingest the topic, then resume; log every micro-batch.

    Batch durations above the trigger interval, growing state and dropped late rows are early signs
    of an unhealthy stream.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark)
    progress_log = progress.progress_table(
        spark, *allocate_scratch_paths(spark, "progress")
    )

    def run_silver_streams() -> None:
        bronze = snapshot.bronze.stream().unionByName(lake.bronze.stream())
        streams = start_silver(
            bronze, lake.silver, lake.quarantine, lake.checkpoints, AVAILABLE_NOW
        )
        progress.supervise_and_log(
            streams._asdict(), progress_log, SILVER_TRIGGER_SECONDS
        )

    run_silver_streams()
    messages = read_folder_stream(spark, snapshot.topic.path)
    ingest_query = start_ingest(
        messages, lake.bronze, f"{lake.checkpoints}/bronze", AVAILABLE_NOW
    )
    progress.supervise_and_log(
        {"bronze": ingest_query}, progress_log, INGEST_TRIGGER_SECONDS
    )
    run_silver_streams()
    return progress_log.read()


def _run_stream_from_silver(
    spark: SparkSession,
    folder: str,
    define_table: Callable[[SparkSession, str], Table],
    start_job: Callable[..., StreamingQuery],
) -> Table:
    path, checkpoint = allocate_scratch_paths(spark, "table", "checkpoint")
    table = define_table(spark, path)
    supervise(
        start_job(
            Snapshot(spark, folder).silver.stream(), table, checkpoint, AVAILABLE_NOW
        )
    )
    return table
