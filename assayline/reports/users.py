"""User metrics: active users, cohort retention, reach and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.clock import DAY_MS, event_date, has_event_time, week_start
from assayline.functions.integers import floor_div, shift_left
from assayline.functions.measures import has_session, is_purchase, user_sketch
from assayline.operators.graph import connected_components
from assayline.operators.skew import lookup_join, never_broadcast
from assayline.sources.scratch import materialize

_BLOCK_DAYS = 32
_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def count_active_users(silver: DataFrame) -> DataFrame:
    """Count exact distinct users over the trailing 1, 7 and 28 days for each date.

    Dates are bucketed into 32-day blocks. A user's activity in a block and the previous one fits
    in a 64-bit mask, which covers every window ending in that block. Only one small row per user
    and block is shuffled, regardless of how many events the user has.
    """
    epoch_day = floor_div(F.col("event_ts"), DAY_MS)
    block = floor_div(epoch_day, _BLOCK_DAYS)
    bit_index = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    event_masks = F.array(
        F.struct(
            block.alias("block"),
            shift_left(F.lit(1), bit_index + _BLOCK_DAYS).alias("days"),
        ),
        F.struct(
            (block + 1).alias("block"), shift_left(F.lit(1), bit_index).alias("days")
        ),
    )
    user_masks_df = (
        silver.filter(has_event_time())
        .select("user_id", F.inline(event_masks))
        .groupBy("user_id", "block")
        .agg(F.bit_or("days").alias("days"))
    )
    # Shift the target day to the most significant bit, so an N-day window is the leading N bits.
    shifted_mask = shift_left(F.col("days"), _BLOCK_DAYS - 1 - F.col("offset"))
    count_exprs = [
        F.count_if(F.shiftrightunsigned(shifted_mask, 64 - days) != 0).alias(
            f"users_{days}d"
        )
        for days in _ACTIVE_WINDOW_DAYS
    ]
    date = F.date_from_unix_date(
        (F.col("block") * _BLOCK_DAYS + F.col("offset")).cast("int")
    )
    return (
        user_masks_df.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
        )
        .groupBy(date.alias("event_date"))
        .agg(*count_exprs)
        .filter(F.col("users_1d") > 0)
    )


def compute_weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention by cohort (a user's first active week).

    The windows run after aggregation, over one row per calendar week.
    """
    user_weeks_df = (
        silver.filter(has_event_time())
        .groupBy("user_id", week_start(event_date()).alias("week"))
        .agg(F.bool_or(is_purchase()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks_df.groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .withColumn("cohort_users", cohort_users)
        .select("cohort_week", "week_number", "cohort_users", "active_users", "buyers")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def build_daily_reach(silver: DataFrame) -> DataFrame:
    """Aggregate an event count and a mergeable HLL sketch of ``users`` per date and category."""
    return (
        silver.filter(has_event_time())
        .groupBy(event_date().alias("event_date"), "category")
        .agg(F.count("*").alias("event_count"), user_sketch().alias("users"))
    )


def estimate_weekly_reach(daily_reach_df: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct users per category from ``build_daily_reach`` output."""
    cumulative_sketch = F.hll_union_agg("users").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return (
        daily_reach_df.groupBy(week_start("event_date").alias("week_start"), "category")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_union_agg("users").alias("users"),
        )
        .withColumns(
            {
                "approx_users": F.hll_sketch_estimate("users"),
                "approx_users_to_date": F.hll_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("users")
    )


def resolve_identities(silver: DataFrame) -> DataFrame:
    """Assign each user to a group of IDs linked directly or transitively by shared sessions.

    Each user in a shared session is linked only to the session's minimum user ID. This yields the
    same connected components as linking every pair, with one edge per user.
    """
    session_users_df = silver.filter(has_session()).select("session_id", "user_id")
    shared_sessions_df = materialize(
        session_users_df.groupBy("session_id")
        .agg(F.min("user_id").alias("hub"), F.max("user_id").alias("last_user"))
        .filter(F.col("hub") != F.col("last_user"))
        .drop("last_user")
    )
    edges_df = (
        lookup_join(session_users_df, shared_sessions_df, ["session_id"])
        .select("user_id", "hub")
        .toDF("a", "b")
    )
    components_df = connected_components(edges_df).toDF("user_id", "component")
    groups_df = components_df.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users_df = lookup_join(components_df, groups_df, ["component"])
    return (
        silver.select("user_id")
        .distinct()
        .join(never_broadcast(linked_users_df), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
