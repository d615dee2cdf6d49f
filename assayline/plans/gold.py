"""Gold refresh queries, run standalone or as the final stage of the medallion pipeline."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.clock import event_date, is_in_dates
from assayline.functions.measures import is_purchase
from assayline.jobs import gold, medallion, silver
from assayline.jobs.migration import migrate
from assayline.jobs.quarantine import with_month
from assayline.jobs.restatement import get_corrected_rows, restate
from assayline.jobs.validation import get_failing_rows
from assayline.plans.rehearsal import create_scratch_lake, allocate_scratch_paths
from assayline.schemas import KAFKA_POSITION_COLUMNS
from assayline.sources.lake import Lake
from assayline.sources.scratch import materialize
from assayline.sources.snapshot import Snapshot
from assayline.sources.topic import read_folder_stream


def gold_sales_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the Gold table of daily sales by category.

    Dashboards read revenue, orders, distinct buyers and average order value from this table
    instead of scanning Silver.
    """
    sales = create_scratch_lake(spark).sales
    gold.refresh_sales(Snapshot(spark, folder).silver.read(), sales)
    return sales.read()


def gold_funnel_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the Gold daily funnel table.

    It holds view, add-to-cart and purchase counts, and the conversion rates between them. A rate
    is null on days when its denominator is zero.
    """
    funnel = create_scratch_lake(spark).funnel
    gold.refresh_funnel(Snapshot(spark, folder).silver.read(), funnel)
    return funnel.read()


def gold_gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise Gold after a quality-gated refresh from complete Silver rows, then from all rows.

    Rows with a null timestamp or product ID fail validation. If Silver has any, the second attempt
    must leave the tables written by the first unchanged.
    """
    events = Snapshot(spark, folder).silver.read()
    lake = create_scratch_lake(spark)

    def attempt_refresh(attempt_number: int, source_events: DataFrame) -> DataFrame:
        report = gold.refresh_if_valid(source_events, lake.sales, lake.funnel)
        gold_summary = gold.summarize_gold(lake.sales, lake.funnel)
        return materialize(
            gold_summary.select(
                F.lit(attempt_number).alias("attempt"),
                F.lit(report.rows).cast("long").alias("silver_rows"),
                F.lit(len(report.failed)).alias("failed_checks"),
                F.lit(report.passed).alias("refreshed"),
                "funnel_rows",
                "sales_rows",
                "orders",
            )
        )

    complete_events = events.dropna(subset=["event_ts", "product_id"])
    return attempt_refresh(1, complete_events).unionByName(attempt_refresh(2, events))


def gate_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a quality-gated refresh from Bronze instead of Silver and return the blocking rows.

    Bronze simulates a Silver load with no validation rules. Each row includes the failed check
    and the offending value, so the cause can be fixed without querying the table again.
    """
    events = Snapshot(spark, folder).bronze.read()
    lake = create_scratch_lake(spark)
    report = gold.refresh_if_valid(events, lake.sales, lake.funnel)
    return get_failing_rows(events, report, ["event_id", *KAFKA_POSITION_COLUMNS]).drop(
        "check_name"
    )


def silver_restate_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver's null numerics from raw payloads and compare daily Gold before and after.

    Numbers that producers sent as strings were stored as nulls. After restatement, the affected
    purchases contribute revenue, and events with a recovered timestamp move to the correct date.
    """
    lake = create_scratch_lake(spark, silver=Snapshot(spark, folder).silver)
    gold.refresh(lake.silver.read(), lake.sales, lake.funnel)

    def read_gold_metrics(suffix: str) -> list[DataFrame]:
        event_count = F.col("page_views") + F.col("add_to_carts") + F.col("purchases")
        return [
            lake.funnel.read().select(
                "event_date", event_count.alias(f"events_{suffix}")
            ),
            lake.sales.read().select(
                "event_date", F.col("revenue").alias(f"revenue_{suffix}")
            ),
        ]

    by_day = get_corrected_rows(lake.silver.read()).groupBy(
        event_date().alias("event_date")
    )
    correction_counts = by_day.agg(F.count("*").alias("corrected_rows"))
    metrics_before = materialize(
        _union_all([correction_counts, *read_gold_metrics("before")])
    )
    restate(lake)
    count_columns = ["corrected_rows", "events_before", "events_after"]
    sum_exprs = (
        F.sum(name).alias(name)
        for name in [*count_columns, "revenue_before", "revenue_after"]
    )
    return (
        _union_all([metrics_before, *read_gold_metrics("after")])
        .groupBy("event_date")
        .agg(*sum_exprs)
        .fillna(0, count_columns)
    )


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold sales, merge Bronze into Silver, and rewrite only the days that changed.

    Late-arriving purchases change past days. Those days are flagged ``rewritten``, and all metrics
    match a full rebuild.
    """
    snapshot = Snapshot(spark, folder)
    lake = create_scratch_lake(spark, silver=snapshot.silver)
    gold.refresh_changed_days(lake.silver, lake.sales, lake.checkpoints)
    silver.merge(snapshot.bronze.read(), lake.silver)
    changed_days = gold.refresh_changed_days(lake.silver, lake.sales, lake.checkpoints)
    sales = lake.sales.read().drop("avg_order_value")
    return sales.withColumn("rewritten", is_in_dates(F.col("event_date"), changed_days))


def medallion_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Bronze-to-Gold batch pipeline with non-blocking validation and return a summary.

    The summary is computed from the output tables, so it reflects what downstream consumers will
    read.
    """
    lake = replace(create_scratch_lake(spark), bronze=Snapshot(spark, folder).bronze)
    return medallion.summarize(lake, medallion.run_batch(lake, gate=False))


def medallion_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic through all layers and return Gold sales, empty if validation failed.

    This is the production pipeline. Each stream has its own checkpoint, so reruns are
    idempotent.
    """
    lake = create_scratch_lake(spark)
    medallion.run_streams(
        read_folder_stream(spark, Snapshot(spark, folder).topic.path), lake
    )
    return lake.sales.read()


def lake_format_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the tables to an ORC lake, run Silver and Gold, and return daily counts per table.

    Each copy is verified against its source before any further processing. The results do not
    depend on the file format.
    """
    snapshot = Snapshot(spark, folder)
    lake = Lake.under(spark, *allocate_scratch_paths(spark, "lake"), "orc")
    quarantined = with_month(snapshot.quarantine.read())
    migrate(snapshot.bronze.read(), snapshot.silver.read(), quarantined, lake)
    copied_counts = materialize(
        _summarize_tables(lake, "copied_rows").drop("raw_bytes", "purchases")
    )
    silver.load(lake.bronze.read(), lake.silver, lake.quarantine)
    gold.refresh(lake.silver.read(), lake.sales, lake.funnel)
    combined_stats = _union_all([copied_counts, _summarize_tables(lake, "final_rows")])
    sum_exprs = (F.sum(name).alias(name) for name in combined_stats.columns[2:])
    return combined_stats.groupBy("table_name", "row_date").agg(*sum_exprs).fillna(0)


def _summarize_tables(lake: Lake, rows: str) -> DataFrame:
    """Return the row count (aliased to ``rows``), payload bytes and purchases per table and day."""

    def summarize_table(
        table_name: str,
        df: DataFrame,
        date_column: str,
        raw_bytes: Column,
        purchases: Column,
    ) -> DataFrame:
        return df.groupBy(
            F.lit(table_name).alias("table_name"), F.col(date_column).alias("row_date")
        ).agg(
            F.count("*").alias(rows),
            F.sum(raw_bytes).alias("raw_bytes"),
            F.sum(purchases.cast("long")).alias("purchases"),
        )

    event_table_args = ("ingest_date", F.octet_length("event_raw"), is_purchase())
    return _union_all(
        [
            summarize_table("bronze", lake.bronze.read(), *event_table_args),
            summarize_table("silver", lake.silver.read(), *event_table_args),
            summarize_table("quarantine", lake.quarantine.read(), *event_table_args),
            summarize_table(
                "gold_sales", lake.sales.read(), "event_date", F.lit(0), F.col("orders")
            ),
            summarize_table(
                "gold_funnel",
                lake.funnel.read(),
                "event_date",
                F.lit(0),
                F.col("purchases"),
            ),
        ]
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
