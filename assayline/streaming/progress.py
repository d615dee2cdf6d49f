"""A progress table with one row per micro-batch, for monitoring stream lag and dropped rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from assayline.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from assayline.sources.table import Table
from assayline.streaming.runner import supervise

# The subset of Spark's progress report that is logged.
_PROGRESS_REPORT_SCHEMA = """
    runId STRING, batchId LONG, timestamp TIMESTAMP, numInputRows LONG, batchDuration LONG,
    eventTime STRUCT<watermark: TIMESTAMP>,
    stateOperators ARRAY<STRUCT<
        numRowsTotal: LONG, memoryUsedBytes: LONG, numRowsDroppedByWatermark: LONG>>
"""


def progress_table(spark: SparkSession, path: str) -> Table:
    """Return the progress table. Use one per application, as concurrent writers are unsupported."""
    schema = build_schema(
        stream=STRING,
        run_id=STRING,
        batch_id=LONG,
        started_at=TIMESTAMP,
        input_rows=LONG,
        duration_ms=LONG,
        trigger_interval_ms=LONG,
        overran_trigger=BOOLEAN,
        watermark=TIMESTAMP,
        state_rows=LONG,
        state_bytes=LONG,
        late_rows_dropped=LONG,
    )
    return Table(spark, path, schema)


def supervise_and_log(
    queries: Mapping[str, StreamingQuery], progress: Table, trigger_seconds: float
) -> None:
    """Run ``supervise`` on the named queries and log each completed batch to ``progress``.

    A batch that takes longer than ``trigger_seconds`` is flagged: the stream is falling behind.
    """
    query_names = {query: name for name, query in queries.items()}

    def log_batches(
        query: StreamingQuery, reports: list[StreamingQueryProgress]
    ) -> None:
        json_reports = [report.json for report in reports]
        progress.append(
            _build_progress_rows(
                progress.spark, query_names[query], json_reports, trigger_seconds
            )
        )

    supervise(*queries.values(), on_batches=log_batches)


def _build_progress_rows(
    spark: SparkSession,
    stream_name: str,
    json_reports: list[str],
    trigger_seconds: float,
) -> DataFrame:
    def sum_state_metric(metric: str) -> Column:
        total = F.aggregate(
            f"stateOperators.{metric}", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.when(F.size("stateOperators") > 0, total)

    interval_ms = F.lit(int(trigger_seconds * 1000)).cast("long")
    watermark = F.col("eventTime.watermark")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(json_reports)).alias("json"))
        .select(F.from_json("json", _PROGRESS_REPORT_SCHEMA).alias("report"))
        .select("report.*")
        .select(
            F.lit(stream_name).alias("stream"),
            F.col("runId").alias("run_id"),
            F.col("batchId").alias("batch_id"),
            F.col("timestamp").alias("started_at"),
            F.col("numInputRows").alias("input_rows"),
            F.col("batchDuration").alias("duration_ms"),
            interval_ms.alias("trigger_interval_ms"),
            (F.col("batchDuration") > interval_ms).alias("overran_trigger"),
            F.when(F.unix_millis(watermark) > 0, watermark).alias("watermark"),
            sum_state_metric("numRowsTotal").alias("state_rows"),
            sum_state_metric("memoryUsedBytes").alias("state_bytes"),
            sum_state_metric("numRowsDroppedByWatermark").alias("late_rows_dropped"),
        )
    )
