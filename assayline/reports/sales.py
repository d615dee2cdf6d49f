"""Sales metrics computed from purchase events in the Silver table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.clock import event_date, has_event_time, week_start
from assayline.functions.measures import (
    amount,
    finite_amount,
    is_purchase,
    money_mean,
    money_sum,
    money_total,
    user_sketch,
)
from assayline.operators.ordered import top_n_per_group


def build_sales_by_category(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, exact distinct buyers and average order value by date and category.

    The result is sorted by date, then category. Every purchase row counts as an order, even without
    a price. A null date or category forms its own group. Buyers are deduplicated in a separate
    aggregation stage, which distributes a skewed category across tasks by user.
    """
    revenue_sum = F.col("money")
    return (
        silver.filter(is_purchase())
        .groupBy(event_date().alias("event_date"), "category")
        .agg(
            money_sum().alias("money"),
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("distinct_buyers"),
        )
        .select(
            "event_date",
            "category",
            money_total(revenue_sum).alias("revenue"),
            "orders",
            "distinct_buyers",
            money_mean(revenue_sum, F.col("orders")).alias("avg_order_value"),
        )
        .orderBy("event_date", "category")
    )


def build_sales_with_subtotals(silver: DataFrame) -> DataFrame:
    """Aggregate sales by date and category, with subtotals for each and a grand total.

    Buyer counts are approximate. Purchases are scanned once to build an HLL sketch per date and
    category, and the subtotals merge those sketches.
    """
    grouping_levels = F.lit(["date_category", "date", "category", "all"])
    return (
        silver.filter(is_purchase())
        .groupBy(event_date().alias("event_date"), "category")
        .agg(
            F.count("*").alias("orders"),
            F.sum(amount()).alias("revenue"),
            user_sketch().alias("buyers"),
        )
        .cube("event_date", "category")
        .agg(
            grouping_levels[F.grouping_id().cast("int")].alias("total_level"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(
            "total_level",
            "event_date",
            "category",
            "orders",
            "revenue",
            "approx_buyers",
        )
    )


def compute_rolling_revenue(silver: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and previous 7-day revenue for each category.

    The windows run over daily totals, so each window partition has at most one row per day.
    """
    category_window = Window.partitionBy("category").orderBy(F.unix_date("event_date"))
    current_7d = category_window.rangeBetween(-6, 0)
    previous_7d = category_window.rangeBetween(-13, -7)
    return (
        silver.filter(is_purchase() & has_event_time())
        .groupBy(event_date().alias("event_date"), "category")
        .agg(F.sum(finite_amount()).alias("revenue"))
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(current_7d),
                "previous_7d": F.coalesce(
                    F.sum("revenue").over(previous_7d), F.lit(0.0)
                ),
            }
        )
        .withColumn("week_ratio", F.try_divide("revenue_7d", "previous_7d"))
    )


def compute_order_completeness(silver: DataFrame) -> DataFrame:
    """Measure order completeness by ingestion lag, to show when a date's Gold rows are final.

    ``days_later`` is the lag from event date to ingest date, negative if the producer's clock is
    ahead. ``settled_share`` is the cumulative fraction of the date's orders ingested by then. The
    windows run after aggregation, over one row per ingest date.
    """
    date_window = Window.partitionBy("event_date")
    cumulative_window = date_window.orderBy("days_later")
    return (
        silver.filter(is_purchase() & has_event_time())
        .groupBy(
            event_date().alias("event_date"),
            F.datediff("ingest_date", event_date()).alias("days_later"),
        )
        .agg(F.count("*").alias("orders"), F.sum(finite_amount()).alias("revenue"))
        .withColumn(
            "settled_share",
            F.sum("orders").over(cumulative_window) / F.sum("orders").over(date_window),
        )
    )


def rank_best_sellers(
    silver: DataFrame, catalog: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by units sold per week and category, with catalog titles."""
    weekly_sales_df = (
        silver.filter(
            is_purchase() & F.col("product_id").isNotNull() & has_event_time()
        )
        .groupBy(week_start(event_date()).alias("week_start"), "category", "product_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
            F.sum(amount()).alias("revenue"),
        )
    )
    ranked_df = top_n_per_group(
        weekly_sales_df,
        ["week_start", "category"],
        [F.desc("units"), "product_id"],
        limit,
    )
    return ranked_df.join(
        catalog.select("product_id", "title"), "product_id", "left"
    ).select(
        "week_start",
        "category",
        "place",
        "product_id",
        "title",
        "orders",
        "units",
        "revenue",
    )
