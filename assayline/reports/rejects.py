"""Reports on rows rejected by the quality gate: reasons, rate alerts and lost orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.clock import HOUR_MS
from assayline.functions.integers import floor_div
from assayline.functions.measures import finite_amount, normalized_event_type
from assayline.operators.dedup import deduplicate_messages, prefilter_by_batch_keys
from assayline.operators.gate import (
    STRICT_RULES,
    is_valid,
    reject_reasons,
    filter_rejected_rows,
)
from assayline.operators.ordered import top_n_per_group
from assayline.operators.skew import never_broadcast
from assayline.schemas import KAFKA_POSITION_COLUMNS, PURCHASE


def find_strict_rejects(bronze: DataFrame) -> DataFrame:
    """Return rows failing the strict rules, flagged ``strict_only`` if they pass the defaults."""
    return filter_rejected_rows(bronze, STRICT_RULES).select(
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        "_reject_reasons",
        is_valid().alias("strict_only"),
    )


def count_daily_reject_reasons(bronze: DataFrame) -> DataFrame:
    """Count rejected rows per ingest date and reason, and how many failed for that reason alone.

    A single scan counts the few distinct reason combinations; all metrics derive from those counts.
    """
    row_count = F.col("count")
    return (
        bronze.groupBy("ingest_date", reject_reasons().alias("reasons"))
        .count()
        .withColumn(
            "day_rows", F.sum(row_count).over(Window.partitionBy("ingest_date"))
        )
        .withColumn("reason", F.explode("reasons"))
        .groupBy("ingest_date", "reason")
        .agg(
            F.sum(row_count).alias("rejected_rows"),
            F.sum(F.when(F.size("reasons") == 1, row_count).otherwise(0)).alias(
                "sole_reason_rows"
            ),
            (F.sum(row_count) / F.max("day_rows")).alias("share_of_day"),
        )
    )


def build_hourly_reject_alerts(
    bronze: DataFrame, factor: float = 4, min_rejected: int = 5
) -> DataFrame:
    """Compute the reject rate per arrival hour and flag spikes relative to the prior 24 hours.

    Each hour's counts are exploded into the following 24 hours, which avoids a global sort.
    """
    hourly_counts = bronze.groupBy(
        floor_div(F.unix_millis("kafka_ingest_ts"), HOUR_MS).alias("hour")
    ).agg(F.count("*").alias("rows"), F.count_if(~is_valid()).alias("rejected"))
    is_current_hour = F.col("hours_later") == 0
    baseline_rate = F.sum(F.when(~is_current_hour, F.col("rejected"))) / F.sum(
        F.when(~is_current_hour, F.col("rows"))
    )
    reject_rate = F.col("rejected_rows") / F.col("row_count")
    should_alert = (F.col("rejected_rows") >= min_rejected) & (
        reject_rate > factor * F.col("baseline_rate")
    )
    hour_start = F.timestamp_millis((F.col("hour") + F.col("hours_later")) * HOUR_MS)
    return (
        hourly_counts.withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.lit(24)))
        )
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.sum(F.when(is_current_hour, F.col("rows"))).alias("row_count"),
            F.sum(F.when(is_current_hour, F.col("rejected"))).alias("rejected_rows"),
            baseline_rate.alias("baseline_rate"),
        )
        .filter(F.col("row_count").isNotNull())
        .select(
            "hour_start",
            "row_count",
            "rejected_rows",
            reject_rate.alias("reject_rate"),
            "baseline_rate",
            should_alert.eqNullSafe(True).alias("alert"),
        )
    )


def get_latest_rejects_per_reason(quarantine: DataFrame, limit: int = 8) -> DataFrame:
    """Return the latest deduplicated quarantined messages for each reject reason, for triage."""
    output_columns = [
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        "event_type",
        "user_id",
        "price",
        "_reject_reasons",
    ]
    messages = deduplicate_messages(
        quarantine.select(
            *output_columns, "kafka_ingest_ts", "bronze_load_ts", "quarantined_ts"
        )
    )
    by_reason = messages.withColumn(
        "reason", F.explode(F.array_distinct("_reject_reasons"))
    )
    latest_rejects = top_n_per_group(
        by_reason.dropna(subset="reason"),
        ["reason"],
        [F.desc("kafka_ingest_ts"), *KAFKA_POSITION_COLUMNS],
        limit,
    )
    return latest_rejects.select("reason", "place", *output_columns)


def summarize_lost_orders(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Summarize rejected and lost purchase messages per ingest date and first reject reason.

    Event types that a replay would normalize to a purchase are included. A message is lost if its
    event is missing from Silver. As in Gold, ``lost_value`` counts each lost event once, using its
    earliest message with a positive, finite amount. Each message without an id is its own event.
    """
    columns = [
        *KAFKA_POSITION_COLUMNS,
        "event_id",
        "ingest_date",
        "bronze_load_ts",
        "quarantined_ts",
    ]
    purchases = quarantine.filter(normalized_event_type() == PURCHASE).select(
        *columns,
        F.get("_reject_reasons", 0).alias("reason"),
        F.greatest(finite_amount(), F.lit(0.0)).alias("value"),
    )
    stored_events = prefilter_by_batch_keys(
        silver, purchases, ["event_id"], purchases.count()
    )
    stored_ids = never_broadcast(
        stored_events.select("event_id", F.lit(True).alias("stored"))
    )
    is_lost = F.col("stored").isNull()
    message_struct = F.struct("kafka_offset", "kafka_partition", "value")
    earliest_message = F.min(F.when(F.col("value") > 0, message_struct)).alias(
        "earliest"
    )
    # After the first aggregation, even a hot event id has only one row per date and reason.
    has_earliest_message = F.col("earliest") == F.min("earliest").over(
        Window.partitionBy("event_id")
    )
    value = F.when(F.col("event_id").isNull(), F.col("all_copies"))
    return (
        deduplicate_messages(purchases)
        .groupBy("event_id", "ingest_date", "reason")
        .agg(
            F.count("*").alias("messages"),
            F.sum("value").alias("all_copies"),
            earliest_message,
        )
        .join(stored_ids, "event_id", "left")
        .withColumn(
            "value",
            value.when(has_earliest_message, F.col("earliest.value")).otherwise(0.0),
        )
        .groupBy("ingest_date", "reason")
        .agg(
            F.sum("messages").alias("rejected_messages"),
            F.sum(F.when(is_lost, F.col("messages")).otherwise(0)).alias(
                "lost_messages"
            ),
            F.sum(F.when(is_lost, F.col("value")).otherwise(0.0)).alias("lost_value"),
        )
    )
