"""Reports on late-arriving events and the impact of watermarks."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    WATERMARK_DELAY_MINUTES,
    event_ms,
    has_event_time,
    utc_date,
    watermark_time,
)
from assayline.operators.gate import is_valid, filter_valid_rows
from assayline.operators.ordered import add_running_aggregates_by_block
from assayline.operators.skew import lookup_join
from assayline.sources.scratch import materialize

CANDIDATE_DELAYS_MINUTES = (5, 15, 60, 240, 1440, 4320)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# An event older than this on arrival is treated as a clock error rather than as late data.
_MAX_DELAY_MS = 7 * DAY_MS


def compute_lag_percentiles(bronze: DataFrame) -> DataFrame:
    """Compute producer-to-broker and broker-to-Bronze lag percentiles (ms) per ingest date."""
    arrival_micros = F.unix_micros("kafka_ingest_ts")
    lags = bronze.select(
        "ingest_date",
        ((arrival_micros - event_ms() * 1000) / 1000).alias("to_broker"),
        ((F.unix_micros("bronze_load_ts") - arrival_micros) / 1000).alias("to_bronze"),
    )
    stages = ["to_broker", "to_bronze"]
    stage_stats = [
        F.struct(
            F.count(stage).alias("row_count"),
            F.percentile_approx(stage, [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(stage).alias("max_ms"),
        ).alias(stage)
        for stage in stages
    ]
    quantiles = F.col("lag.quantiles")
    return (
        lags.groupBy("ingest_date")
        .agg(*stage_stats)
        .unpivot("ingest_date", stages, "stage", "lag")
        .filter(F.col("lag.row_count") > 0)
        .select(
            "ingest_date",
            "stage",
            "lag.row_count",
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            "lag.max_ms",
        )
    )


def count_timestamp_anomalies(
    bronze: DataFrame, watermark_minutes: int = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Count rows and users per ingest date and timestamp anomaly, relative to broker arrival time.

    Only ``ahead`` affects other rows: it advances the watermark past on-time events.
    """
    event_ts = F.col("event_ts")
    arrival_ms = F.unix_millis("kafka_ingest_ts")
    lower_bound = arrival_ms - _MAX_DELAY_MS
    upper_bound = arrival_ms + watermark_minutes * MINUTE_MS
    anomaly_type = (
        F.when(event_ts.isNull(), "missing")
        .when(event_ts.between(lower_bound, upper_bound), None)
        .when((event_ts * 1e3).between(lower_bound, upper_bound), "in_seconds")
        .when((event_ts / 1e3).between(lower_bound, upper_bound), "in_microseconds")
        .when(~has_event_time(), "out_of_range")
        .when(event_ts > upper_bound, "ahead")
        .otherwise("long_past")
    )
    return (
        bronze.withColumn("fault", anomaly_type)
        .dropna(subset="fault")
        .groupBy("ingest_date", "fault")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def simulate_watermark_losses(
    bronze: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the valid rows dropped and the events lost entirely for each candidate watermark delay.

    A row is late if it trails the maximum event time of all earlier loads by at least the delay.
    That running maximum is computed over one row per load, and all delays share a single pass.
    """
    valid_rows = filter_valid_rows(bronze).filter(has_event_time())
    valid_rows = valid_rows.select("event_id", "event_ts", "bronze_load_ts")
    max_ts_per_load = valid_rows.groupBy("bronze_load_ts").agg(
        F.max("event_ts").alias("front")
    )
    prior_max_ts_per_load = materialize(
        add_running_aggregates_by_block(
            max_ts_per_load,
            [],
            ["bronze_load_ts"],
            utc_date("bronze_load_ts"),
            {"front": F.max},
        ).select("bronze_load_ts", "front_before")
    )
    lateness_ms = F.col("front_before") - F.col("event_ts")
    late_counts = [
        F.count_if(lateness_ms >= delay * MINUTE_MS).alias(f"late_{delay}")
        for delay in delays_minutes
    ]
    loss_stats = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.sum("copies").alias("considered_rows"),
            F.sum(f"late_{delay}").alias("late_rows"),
            F.count_if(F.col(f"late_{delay}") == F.col("copies")).alias("lost_events"),
        )
        for delay in delays_minutes
    ]
    return (
        lookup_join(valid_rows, prior_max_ts_per_load, ["bronze_load_ts"])
        .groupBy("event_id")
        .agg(F.count("*").alias("copies"), *late_counts)
        .agg(F.array(*loss_stats).alias("losses"))
        .select(F.inline("losses"))
        .fillna(0)
    )


def reconcile_stream(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    watermarks: Mapping[date, str],
) -> DataFrame:
    """Reconcile Bronze row counts per ingest date for a stream that processed one day at a time.

    ``watermarks`` maps each date to the watermark in effect. Late rows are counted against it
    because Spark's dropped-rows metric double-counts when a stage is recomputed.
    The cumulative Silver row count uses a window over just one row per day.
    """
    watermark_by_date = F.create_map(*map(F.lit, chain(*watermarks.items()))).cast(
        "map<date, timestamp>"
    )
    is_late = is_valid() & (watermark_time() <= watermark_by_date[F.col("ingest_date")])

    def count_daily_rows(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("ingest_date").agg(F.count("*").alias(count_column))

    accounted_count = (
        F.col("quarantined_rows") + F.col("late_rows") + F.col("inserted_rows")
    )
    return (
        bronze.groupBy("ingest_date")
        .agg(F.count("*").alias("input_rows"), F.count_if(is_late).alias("late_rows"))
        .join(count_daily_rows(quarantine, "quarantined_rows"), "ingest_date", "left")
        .join(count_daily_rows(silver, "inserted_rows"), "ingest_date", "left")
        .fillna(0)
        .select(
            "ingest_date",
            "input_rows",
            "quarantined_rows",
            "late_rows",
            "inserted_rows",
            (F.col("input_rows") - accounted_count).alias("duplicate_rows"),
            F.sum("inserted_rows")
            .over(Window.orderBy("ingest_date"))
            .alias("silver_rows"),
        )
    )
