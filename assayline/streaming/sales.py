"""Streaming hourly sales aggregation over Silver. Late-arriving purchases update past hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.clock import event_date, has_event_time, hour_start
from assayline.functions.measures import amount, is_purchase
from assayline.operators.skew import never_broadcast
from assayline.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from assayline.sources.scratch import cached
from assayline.sources.table import Table
from assayline.streaming.journal import Journal
from assayline.streaming.runner import start

_HOURLY_KEYS = ("event_date", "hour_start", "category")
_BUYER_KEYS = (*_HOURLY_KEYS, "user_id")


def hourly_sales_table(spark: SparkSession, path: str) -> Table:
    """Return the table of hourly orders, buyers and revenue per category, partitioned by date."""
    schema = build_schema(
        hour_start=TIMESTAMP,
        category=STRING,
        orders=LONG,
        distinct_buyers=LONG,
        revenue=DOUBLE,
        event_date=DATE,
    )
    return Table(spark, path, schema, ("event_date",), rebalance=True)


def start_hourly_sales(
    silver: DataFrame, sales: Table, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a query that updates ``sales`` after each batch, with exact distinct buyer counts.

    Each batch looks up only its own buyers to find those that are new for their hour and category,
    and adds its counts to the totals. It then overwrites the affected date partitions, whose row
    counts do not depend on event volume.
    """
    buyers_journal = Journal(
        sales.spark, f"{checkpoint}/buyers", _BUYER_KEYS, DataFrame.distinct
    )
    totals_journal = Journal(
        sales.spark, f"{checkpoint}/totals", ["event_date"], _aggregate_by_hour
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_by_buyer(batch)) as buyer_totals:
            buyers_journal.file(buyer_totals.select(*_BUYER_KEYS), batch_id)
            existing_buyers = buyers_journal.find(
                buyer_totals.select(*_BUYER_KEYS), batch_id
            )
            increments = _aggregate_by_hour(
                _flag_new_buyers(buyer_totals, existing_buyers)
            )
            totals_journal.update(increments, batch_id, sales.replace_partitions)

    purchases = silver.filter(is_purchase() & has_event_time()).select(
        event_date().alias("event_date"),
        hour_start(F.col("event_ts")).alias("hour_start"),
        "category",
        "user_id",
        amount().alias("amount"),
    )
    return start(purchases, process_batch, checkpoint, trigger_seconds)


def _aggregate_by_buyer(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(*_HOURLY_KEYS, "user_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )


def _flag_new_buyers(buyer_totals: DataFrame, existing_buyers: DataFrame) -> DataFrame:
    """Add ``distinct_buyers``: 1 for a non-null buyer not in ``existing_buyers``, otherwise 0."""
    existing_keys = never_broadcast(
        existing_buyers.select(F.struct(*_BUYER_KEYS).alias("seen")).distinct()
    )
    is_new = F.col("seen").isNull() & F.col("user_id").isNotNull()
    joined = buyer_totals.join(
        existing_keys, F.struct(*_BUYER_KEYS) == F.col("seen"), "left"
    )
    return joined.withColumn("distinct_buyers", is_new.cast("long"))


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HOURLY_KEYS).agg(
        F.sum("orders").alias("orders"),
        F.sum("distinct_buyers").alias("distinct_buyers"),
        F.sum("revenue").alias("revenue"),
    )
