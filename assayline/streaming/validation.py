"""Cumulative validation results for a stream, updated after each micro-batch."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.operators import expectations
from assayline.operators.expectations import (
    SILVER_SUITE,
    Expectation,
    RowExpectation,
    Unique,
)
from assayline.operators.skew import never_broadcast
from assayline.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from assayline.sources.scratch import cached
from assayline.sources.table import Table
from assayline.streaming import batches
from assayline.streaming.journal import Journal
from assayline.streaming.runner import start


def verdicts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of cumulative results per check and micro-batch."""
    schema = build_schema(
        check_name=STRING,
        expectation=STRING,
        column_name=STRING,
        element_count=LONG,
        considered_count=LONG,
        unexpected_count=LONG,
        unexpected_percent=DOUBLE,
        success=BOOLEAN,
        suite_passed=BOOLEAN,
    )
    return batches.batch_table(spark, path, schema)


def start_validation(
    stream: DataFrame,
    verdicts: Table,
    checkpoint: str,
    trigger_seconds: float | None,
    suite: Sequence[Expectation] = SILVER_SUITE,
) -> StreamingQuery:
    """Write the suite's cumulative results after each batch.

    Each batch's counts are added to the totals stored for the previous batch, so retries are
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            caches.enter_context(cached(batch_df))
            metric_dfs = _compute_batch_counts(
                batch_df, suite, checkpoint, batch_id, caches
            )
            totals_schema = build_schema(
                **{name: LONG for df in metric_dfs for name in df.columns}
            )
            totals = batches.batch_table(
                batch_df.sparkSession, f"{checkpoint}/totals", totals_schema
            )
            previous_df = totals.read([batch_id - 1]).drop("batch_id")
            batches.write_batch(
                totals, expectations.sum_metrics([previous_df, *metric_dfs]), batch_id
            )
        results_df = expectations.build_validation_results(
            totals.read([batch_id]), suite
        )
        batches.write_batch(verdicts, results_df, batch_id)

    checked_columns = dict.fromkeys(name for check in suite for name in check.columns)
    return start(
        stream.select(*checked_columns), process_batch, checkpoint, trigger_seconds
    )


def get_latest_validation_results(verdicts: Table) -> DataFrame:
    """Return the validation results as of the most recent batch."""
    return verdicts.read(batches.list_batch_ids(verdicts)[-1:])


def _compute_batch_counts(
    batch_df: DataFrame,
    suite: Sequence[Expectation],
    checkpoint: str,
    batch_id: int,
    caches: ExitStack,
) -> list[DataFrame]:
    """Compute one batch's contribution to the counts of each check."""
    metric_dfs = [expectations.compute_row_metrics(batch_df, suite)]
    for index, check in enumerate(suite):
        if isinstance(check, RowExpectation):
            continue
        if isinstance(check, Unique):
            key_counts_df = (
                batch_df.filter(check.present(batch_df)).groupBy(*check.columns).count()
            )
            caches.enter_context(cached(key_counts_df))
            unexpected_df = _count_new_duplicates(
                key_counts_df, check, f"{checkpoint}/keys_{index}", batch_id
            )
        else:
            unexpected_df = check.offenders(batch_df).select("count")
        metric_dfs.append(
            unexpected_df.toDF(expectations.unexpected_count_column(index))
        )
    return metric_dfs


def _count_new_duplicates(
    key_counts_df: DataFrame, check: Unique, path: str, batch_id: int
) -> DataFrame:
    """Count the rows per key that become duplicates in this batch, including any previously unique row."""

    def sum_by_key(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*check.columns).agg(F.sum("count").alias("count"))

    def count_duplicates(row_count: Column) -> Column:
        return F.when(row_count > 1, row_count).otherwise(0)

    journal = Journal(key_counts_df.sparkSession, path, check.columns, sum_by_key)
    journal.file(key_counts_df, batch_id)
    previous_df = sum_by_key(journal.find(key_counts_df, batch_id)).withColumnRenamed(
        "count", "before"
    )
    previous_count = F.zeroifnull("before")
    new_duplicates = count_duplicates(
        previous_count + F.col("count")
    ) - count_duplicates(previous_count)
    return key_counts_df.join(
        never_broadcast(previous_df), check.columns, "left"
    ).select(new_duplicates)
