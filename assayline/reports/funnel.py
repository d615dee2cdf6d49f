"""Conversion funnel reports: page view to add-to-cart to purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import epoch_ms_to_date, event_date, has_event_time
from assayline.functions.measures import (
    conversion_rate,
    is_cart,
    is_purchase,
    is_view,
    funnel_step_counts,
)
from assayline.operators.ordered import add_running_aggregates
from assayline.schemas import EVENT_TYPES

_FUNNEL_STEPS = ("page_views", "add_to_carts", "purchases")


def build_funnel_conversion(silver: DataFrame) -> DataFrame:
    """Return daily view, add-to-cart and purchase counts with conversion rates, ordered by date.

    The counts are rows, not users or sessions, so a rate can exceed 1.
    """
    rates = {
        "view_to_cart_rate": conversion_rate("add_to_carts", "page_views"),
        "cart_to_purchase_rate": conversion_rate("purchases", "add_to_carts"),
        "overall_conversion_rate": conversion_rate("purchases", "page_views"),
    }
    daily_counts = silver.groupBy(event_date().alias("event_date")).agg(
        *funnel_step_counts()
    )
    return daily_counts.withColumns(rates).orderBy("event_date")


def compute_average_rates(funnel: DataFrame) -> DataFrame:
    """Average the daily funnel rates and count the days with a rate above 1, as a sanity check."""
    max_rate = F.greatest("view_to_cart_rate", "cart_to_purchase_rate")
    return funnel.agg(
        F.count("*").alias("day_count"),
        F.avg("view_to_cart_rate").alias("avg_view_to_cart_rate"),
        F.avg("cart_to_purchase_rate").alias("avg_cart_to_purchase_rate"),
        F.count_if(max_rate > 1).alias("days_above_one"),
    )


def build_segmented_funnel(silver: DataFrame) -> DataFrame:
    """Build the daily funnel overall, by country, by device and by both, with exact user counts.

    Events are pre-aggregated to one row per user at the finest segment grain, so only those rows
    are expanded into the four grouping sets.
    """
    segment_levels = F.lit(["country_device", "country", "device", "all"])
    segment_keys = ["event_date", "country", "device"]
    grouped_by_user = silver.withColumn("event_date", event_date()).groupBy(
        *segment_keys, "user_id"
    )
    grouping_sets = [
        segment_keys,
        ["event_date", "country"],
        ["event_date", "device"],
        ["event_date"],
    ]
    return (
        grouped_by_user.agg(*funnel_step_counts())
        .groupingSets(grouping_sets, *segment_keys)
        .agg(
            segment_levels[F.grouping_id().cast("int")].alias("segment_level"),
            *(F.sum(step).alias(step) for step in _FUNNEL_STEPS),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .select(
            "event_date",
            "segment_level",
            "country",
            "device",
            *_FUNNEL_STEPS,
            "distinct_users",
        )
        .withColumn(
            "overall_conversion_rate", conversion_rate("purchases", "page_views")
        )
    )


def build_session_funnel(silver: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by the date of their first view.

    Rows are evaluated in one ordered pass: an add-to-cart counts if a view precedes it, and a
    purchase if the latest preceding add-to-cart counts. Timestamp ties sort in funnel order.
    """
    event_ts = F.col("event_ts")
    funnel_events = silver.filter(
        F.col("session_id").isNotNull()
        & F.col("event_type").isin(*EVENT_TYPES)
        & has_event_time()
    ).select(
        "session_id",
        event_ts,
        F.when(is_view(), 0).when(is_cart(), 1).otherwise(2).alias("step"),
        # Only a tiebreaker, so that a skewed session can be split between otherwise equal rows.
        F.hash("event_id").alias("tiebreak"),
        F.when(is_view(), event_ts).alias("view"),
        F.when(is_cart(), event_ts).alias("cart"),
        F.when(is_purchase(), event_ts).alias("purchase"),
    )
    with_prior_steps = add_running_aggregates(
        funnel_events,
        ["session_id"],
        ["event_ts", "step", "tiebreak"],
        {"view": F.min, "cart": F.max},
    )
    follows_view = F.col("view_before").isNotNull()
    follows_view_then_cart = F.col("cart_before") >= F.col("view_before")
    sessions = with_prior_steps.groupBy("session_id").agg(
        F.min("view").alias("viewed"),
        F.min(F.when(follows_view, F.col("cart"))).alias("carted"),
        F.min(F.when(follows_view_then_cart, F.col("purchase"))).alias("purchased"),
    )
    return (
        sessions.filter(F.col("viewed").isNotNull())
        .groupBy(epoch_ms_to_date(F.col("viewed")).alias("event_date"))
        .agg(
            F.count("viewed").alias("sessions_viewed"),
            F.count("carted").alias("sessions_carted"),
            F.count("purchased").alias("sessions_purchased"),
            (F.avg(F.col("purchased") - F.col("viewed")) / 1000).alias(
                "avg_seconds_to_purchase"
            ),
        )
    )
