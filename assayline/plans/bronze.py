"""Bronze ingestion and maintenance queries."""

from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.clock import DAY_MS, HOUR_MS
from assayline.functions.integers import floor_div
from assayline.jobs.compaction import compact, get_partition_file_stats
from assayline.jobs.payloads import reparse
from assayline.plans.rehearsal import (
    count_rows_by,
    create_scratch_lake,
    allocate_scratch_paths,
)
from assayline.schemas import KAFKA_POSITION_COLUMNS
from assayline.sources.lake import Lake
from assayline.sources.scratch import materialize
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table
from assayline.sources.topic import read_folder_stream, message_table
from assayline.streaming.bronze import start_ingest
from assayline.streaming.runner import AVAILABLE_NOW, supervise

_ROWS_PER_HOURLY_FILE = 250_000


def bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into an empty Bronze table, and return that table.

    Every message, even a malformed one, produces one row with its raw payload, Kafka partition and
    offset. Bad input therefore cannot stop ingestion, and payloads can be reparsed later.
    """
    lake = create_scratch_lake(spark)
    _ingest_available(Snapshot(spark, folder).topic, lake)
    return lake.bronze.read()


def bronze_backfill_once(spark: SparkSession, folder: str) -> DataFrame:
    """Run available-now ingestion three times on one checkpoint and count the rows each run adds.

    Scheduled ingestion needs no cluster between runs. The latest day's messages arrive after the
    first run, and no messages arrive after the second.
    """
    messages = Snapshot(spark, folder).topic.read()
    latest_ms = messages.select(F.unix_millis(F.max("msg_timestamp"))).first()[0] or 0
    is_before_latest_day = F.col("msg_timestamp") < F.timestamp_millis(
        F.lit(latest_ms - latest_ms % DAY_MS)
    )
    lake = create_scratch_lake(spark)
    topic = message_table(spark, *allocate_scratch_paths(spark, "topic"))

    stats_by_run = [_get_partition_stats(lake.bronze)]
    for arrival_filter in (is_before_latest_day, ~is_before_latest_day, None):
        if arrival_filter is not None:
            topic.append(messages.filter(arrival_filter))
        _ingest_available(topic, lake)
        stats_by_run.append(materialize(_get_partition_stats(lake.bronze)))

    def summarize_run(run_number: int) -> DataFrame:
        previous_counts = stats_by_run[run_number - 1].select(
            "kafka_partition", F.col("total_rows").alias("before")
        )
        return (
            stats_by_run[-1]
            .select("kafka_partition")
            .join(stats_by_run[run_number], "kafka_partition", "left")
            .join(previous_counts, "kafka_partition", "left")
            .fillna(0, ["total_rows", "before"])
            .select(
                F.lit(run_number).alias("run_number"),
                "kafka_partition",
                (F.col("total_rows") - F.col("before")).alias("appended_rows"),
                "total_rows",
                "last_offset",
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_run, (1, 2, 3)))


def bronze_lost_checkpoint_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into existing Bronze without a checkpoint and count skipped and appended messages.

    Without its checkpoint, ingestion restarts from the earliest offsets. Offsets already in Bronze
    are skipped, so no message is loaded twice and earlier gaps are backfilled.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, bronze=snapshot.bronze)
    stored_counts = count_rows_by(lake.bronze.read(), "kafka_partition", "stored_rows")
    _ingest_available(snapshot.topic, lake)

    topic_counts = count_rows_by(snapshot.topic.read(), "msg_partition", "messages")
    appended_count = F.col("total_rows") - F.col("stored_rows")
    return (
        _get_partition_stats(lake.bronze)
        .join(stored_counts, "kafka_partition", "left")
        .join(
            topic_counts.toDF("kafka_partition", "messages"), "kafka_partition", "left"
        )
        .fillna(0)
        .select(
            "kafka_partition",
            "stored_rows",
            (F.col("messages") - appended_count).alias("skipped_messages"),
            appended_count.alias("appended_messages"),
            "total_rows",
            "last_offset",
        )
    )


def bronze_reparse_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Reparse Bronze's raw payloads with the evolved schema into a new table, and return it.

    This recovers previously undeclared fields, such as the coupon and client app, and numbers
    that producers sent as strings. The Bronze table is not modified.
    """
    table = reparse(
        Snapshot(spark, folder).bronze.read(),
        *allocate_scratch_paths(spark, "reparsed"),
    )
    return table.read().drop("ingest_date")


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write Bronze as hourly files, compact it, and return daily row statistics and file counts.

    Streaming writes a few files per micro-batch, which slows later scans. Each daily partition is
    compacted into files of about 128 MB, and its statistics show that the rows are unchanged.
    """
    bronze = create_scratch_lake(spark).bronze
    bronze.append(_repartition_by_load_hour(Snapshot(spark, folder).bronze.read()))
    file_stats_before = materialize(get_partition_file_stats(bronze))
    compact(bronze)

    by_day = bronze.read().groupBy("ingest_date")
    return (
        by_day.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*KAFKA_POSITION_COLUMNS).alias("message_count"),
            F.sum(F.zeroifnull(F.octet_length("event_raw"))).alias("raw_bytes"),
        )
        .join(
            file_stats_before.selectExpr("ingest_date", "files AS files_before"),
            "ingest_date",
        )
        .join(
            get_partition_file_stats(bronze).selectExpr(
                "ingest_date", "files AS files_after"
            ),
            "ingest_date",
        )
    )


def _ingest_available(topic: Table, lake: Lake) -> None:
    messages = read_folder_stream(topic.spark, topic.path)
    supervise(
        start_ingest(messages, lake.bronze, f"{lake.checkpoints}/bronze", AVAILABLE_NOW)
    )


def _get_partition_stats(bronze: Table) -> DataFrame:
    by_partition = bronze.read().groupBy("kafka_partition")
    return by_partition.agg(
        F.count("*").alias("total_rows"), F.max("kafka_offset").alias("last_offset")
    )


def _repartition_by_load_hour(bronze: DataFrame) -> DataFrame:
    """Repartition by load hour, splitting large hours, to simulate the ingestion file layout."""
    load_hour = floor_div(F.unix_millis("bronze_load_ts"), HOUR_MS)
    rows_per_hour = dict(bronze.groupBy(load_hour).count().collect())
    if not rows_per_hour:
        return bronze
    files_per_hour = [
        ceil(row_count / _ROWS_PER_HOURLY_FILE) for row_count in rows_per_hour.values()
    ]
    hour_index = F.array_position(F.lit(list(rows_per_hour)), load_hour).cast("int") - 1
    first_partition_id = F.lit([0, *accumulate(files_per_hour)])[hour_index]
    partition_id = first_partition_id + F.pmod(
        F.hash(*KAFKA_POSITION_COLUMNS), F.lit(files_per_hour)[hour_index]
    )
    return bronze.repartitionById(sum(files_per_hour), partition_id)
