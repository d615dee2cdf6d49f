"""Reports on the delay between an event's first load and its resends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.dedup import deduplicate_events, prefilter_by_batch_keys
from assayline.operators.gate import filter_valid_rows
from assayline.operators.skew import never_broadcast
from assayline.schemas import KAFKA_POSITION_COLUMNS

CANDIDATE_LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30, 90)


def count_lookback_misses(
    bronze: DataFrame,
    silver: DataFrame,
    lookback_days: Sequence[int] = CANDIDATE_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the resent events that each candidate lookback window would miss.

    ``resent_events`` counts the ``silver`` events with a valid duplicate in ``bronze``. Of these,
    ``missed_events`` have a duplicate loaded more than ``lookback_days`` after the stored row.
    ``longest_gap_days`` is the shortest lookback that would catch every resend.
    """
    latest_ingest_dates = (
        filter_valid_rows(bronze)
        .groupBy("event_id")
        .agg(F.max("ingest_date").alias("resent_on"))
    )
    stored_events = prefilter_by_batch_keys(
        silver, bronze, ["event_id"], bronze.count()
    )
    gap_days = F.datediff("resent_on", "ingest_date")
    miss_stats = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.count("*").alias("resent_events"),
            F.count_if(gap_days > days).alias("missed_events"),
            F.max(gap_days).alias("longest_gap_days"),
        )
        for days in lookback_days
    ]
    resent_events = latest_ingest_dates.join(never_broadcast(stored_events), "event_id")
    return resent_events.agg(F.array(*miss_stats).alias("misses")).select(
        F.inline("misses")
    )


def classify_merge_outcomes(
    bronze: DataFrame, silver: DataFrame, recent_days: int
) -> DataFrame:
    """Return each valid, deduplicated event with its ``stored_date`` and merge ``outcome``.

    The outcome is ``inserted`` if the event is not in ``silver``, ``stored_recent`` if it was
    stored in the ``recent_days`` ending at Silver's latest ingest date, else ``stored_older``.
    """
    latest_ingest_date = silver.select(F.max("ingest_date")).first()[0]
    stored_events = prefilter_by_batch_keys(
        silver, bronze, ["event_id"], bronze.count()
    )
    stored_dates = never_broadcast(
        stored_events.select("event_id", F.col("ingest_date").alias("stored_date"))
    )
    outcome = (
        F.when(F.col("stored_date").isNull(), "inserted")
        .when(
            F.datediff(F.lit(latest_ingest_date), "stored_date") < recent_days,
            "stored_recent",
        )
        .otherwise("stored_older")
    )
    deduplicated = deduplicate_events(filter_valid_rows(bronze)).select(
        "event_id", *KAFKA_POSITION_COLUMNS, "ingest_date"
    )
    return deduplicated.join(stored_dates, "event_id", "left").withColumn(
        "outcome", outcome
    )
