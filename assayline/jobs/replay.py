"""Repair quarantined messages and replay them into Silver without modifying Quarantine."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import normalized_event_type
from assayline.jobs.silver import EVENT_KEY, with_load_time
from assayline.operators.dedup import (
    anti_join,
    deduplicate_events,
    deduplicate_messages,
    prefilter_by_batch_keys,
)
from assayline.operators.gate import is_valid, filter_valid_rows
from assayline.operators.skew import lookup_join
from assayline.schemas import (
    BOOLEAN,
    BRONZE_SCHEMA,
    KAFKA_POSITION_COLUMNS,
    build_schema,
)
from assayline.sources.scratch import materialize
from assayline.sources.table import Table

log = logging.getLogger(__name__)


def get_session_owners(events: DataFrame) -> DataFrame:
    """Return sessions with exactly one distinct user, with that user's ID as ``owner``."""
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("owner"), F.max("user_id").alias("last_user"))
        .filter(F.col("owner") == F.col("last_user"))
        .drop("last_user")
    )


def repair_messages(messages: DataFrame, session_owners: DataFrame) -> DataFrame:
    """Trim and lowercase event types, and fill null user IDs from the session owner."""
    repairs = {
        "event_type": normalized_event_type(),
        "user_id": F.coalesce("user_id", "owner"),
    }
    return (
        lookup_join(messages, session_owners, ["session_id"], "left")
        .withColumns(repairs)
        .select(BRONZE_SCHEMA.names)
    )


def replay(quarantined_df: DataFrame, silver: Table) -> DataFrame:
    """Repair and revalidate quarantined messages, then insert the recovered events into Silver.

    Recovered rows are flagged ``rescued`` in Silver and excluded from session owner inference,
    which keeps replay idempotent. Returns one row per message with its ``outcome``:
    ``still_invalid``, ``already_stored``, ``inserted`` or ``duplicate``.
    """
    silver_df = replace(
        silver, schema=build_schema(silver.schema, rescued=BOOLEAN)
    ).read()
    missing_user_df = quarantined_df.filter(F.col("user_id").isNull())
    session_events = prefilter_by_batch_keys(
        silver_df.filter(F.col("rescued").isNull()),
        missing_user_df,
        ["session_id"],
        missing_user_df.count(),
    )
    session_owners = materialize(get_session_owners(session_events))
    repaired_df = materialize(
        repair_messages(deduplicate_messages(quarantined_df), session_owners)
    )

    valid_df = filter_valid_rows(repaired_df)
    existing_ids = prefilter_by_batch_keys(
        silver_df, valid_df, EVENT_KEY, valid_df.count()
    )
    rescued_df = materialize(
        anti_join(deduplicate_events(valid_df), existing_ids, EVENT_KEY)
    )
    inserted_count = silver.append(
        with_load_time(rescued_df).withColumn("rescued", F.lit(True))
    )
    log.info("Replay rescued %d events", inserted_count)

    inserted_positions = rescued_df.select(
        "event_id",
        *(F.col(name).alias(f"won_{name}") for name in KAFKA_POSITION_COLUMNS),
    )
    is_inserted = (F.col("won_kafka_partition") == F.col("kafka_partition")) & (
        F.col("won_kafka_offset") == F.col("kafka_offset")
    )
    outcome = (
        F.when(~F.col("valid"), "still_invalid")
        .when(F.col("won_kafka_offset").isNull(), "already_stored")
        .when(is_inserted, "inserted")
        .otherwise("duplicate")
    )
    output_columns = [*KAFKA_POSITION_COLUMNS, "event_id", "event_type", "user_id"]
    validated_df = repaired_df.select(*output_columns, is_valid().alias("valid"))
    return lookup_join(validated_df, inserted_positions, EVENT_KEY, "left").select(
        *output_columns, outcome.alias("outcome")
    )
