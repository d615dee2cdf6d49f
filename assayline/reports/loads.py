"""Bronze load audits: row reconciliation, duplicates, offset gaps, consumer lag and hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import MINUTE_MS, WATERMARK_DELAY_MINUTES
from assayline.functions.integers import floor_div, shift_left
from assayline.functions.measures import percentage
from assayline.operators.dedup import (
    anti_join,
    deduplicate_events,
    prefilter_by_batch_keys,
)
from assayline.operators.gate import is_valid, filter_valid_rows
from assayline.operators.ordered import add_running_aggregates_by_block
from assayline.operators.skew import lookup_join, never_broadcast
from assayline.schemas import KAFKA_POSITION_COLUMNS
from assayline.sources.scratch import materialize

OFFSETS_PER_BLOCK = 1 << 22
_OFFSETS_PER_WORD = 64

_ID_COLUMNS = ("event_id", "user_id", "session_id", "product_id")
# With this many counters, the estimation error is below 0.04% of the total row count.
_TRACKED_KEYS = 10_000
_SKETCH_MERGE_GROUPS = 64


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count Bronze rows per ingest date by the outcome a merge into ``silver`` would give them.

    A row is quarantined, a duplicate of an earlier row, already stored, or inserted.
    """
    bronze_counts = bronze.groupBy("ingest_date").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_valid()).alias("quarantined_rows"),
    )
    valid_rows = filter_valid_rows(bronze).select(
        "event_id", *KAFKA_POSITION_COLUMNS, "bronze_load_ts", "ingest_date"
    )
    stored_ids = silver.select("event_id", F.lit(True).alias("stored"))
    deduplicated_counts = (
        deduplicate_events(valid_rows)
        .join(never_broadcast(stored_ids), "event_id", "left")
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("winners"),
            F.count("stored").alias("already_stored_rows"),
        )
    )
    valid_count = F.col("bronze_rows") - F.col("quarantined_rows")
    return (
        bronze_counts.join(deduplicated_counts, "ingest_date", "left")
        .fillna(0)
        .select(
            "ingest_date",
            "bronze_rows",
            "quarantined_rows",
            (valid_count - F.col("winners")).alias("duplicate_rows"),
            "already_stored_rows",
            (F.col("winners") - F.col("already_stored_rows")).alias("inserted_rows"),
            F.round(percentage("quarantined_rows", "bronze_rows"), 2).alias(
                "quarantine_rate_pct"
            ),
        )
    )


def find_duplicate_events(
    bronze: DataFrame, watermark_minutes: int = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Return duplicated event ids with their distinct message, partition and payload counts.

    More rows than messages indicates a reload, multiple messages a resend, and multiple payloads
    a conflict. Counting by id hash finds the few candidates, and only their rows are compared.
    Payloads are compared by the SHA-256 digest of their full text.
    """
    hashed_rows = bronze.dropna(subset="event_id").withColumn(
        "id_hash", F.xxhash64("event_id")
    )
    candidate_hashes = materialize(
        hashed_rows.groupBy("id_hash").count().filter(F.col("count") > 1).drop("count")
    )
    digest = F.unhex(F.sha2("event_raw", 256)).alias("digest")
    with_digest = hashed_rows.select(
        "id_hash", "event_id", *KAFKA_POSITION_COLUMNS, "kafka_ingest_ts", digest
    )
    arrival_span_micros = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    return (
        lookup_join(with_digest, candidate_hashes, ["id_hash"])
        .groupBy("event_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*KAFKA_POSITION_COLUMNS).alias("message_count"),
            F.count_distinct("kafka_partition").alias("partition_count"),
            F.count_distinct("digest").alias("payload_count"),
            F.min("kafka_ingest_ts").alias("first_seen"),
            F.max("kafka_ingest_ts").alias("last_seen"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn(
            "beyond_watermark",
            arrival_span_micros > watermark_minutes * MINUTE_MS * 1000,
        )
    )


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return the offset ranges missing between stored messages in each topic partition.

    Gaps are detected with bitmaps, then arrival times are looked up for the boundary offsets only.
    """
    gaps = materialize(_find_gap_boundaries(bronze))
    boundaries = gaps.withColumn("kafka_offset", F.explode(F.array("before", "after")))
    arrival_times = (
        prefilter_by_batch_keys(
            bronze, boundaries, KAFKA_POSITION_COLUMNS, 2 * gaps.count()
        )
        .groupBy(*KAFKA_POSITION_COLUMNS)
        .agg(F.min("kafka_ingest_ts").alias("seen"))
    )
    return (
        boundaries.join(never_broadcast(arrival_times), list(KAFKA_POSITION_COLUMNS))
        .groupBy(
            "kafka_partition",
            (F.col("before") + 1).alias("gap_start"),
            (F.col("after") - 1).alias("gap_end"),
            (F.col("after") - F.col("before") - 1).alias("missing_count"),
        )
        .agg(
            F.min_by("seen", "kafka_offset").alias("seen_before"),
            F.max_by("seen", "kafka_offset").alias("seen_after"),
        )
    )


def _find_gap_boundaries(bronze: DataFrame) -> DataFrame:
    """Return the stored offsets ``before`` and ``after`` each gap, shuffling one bit per offset."""
    offset = F.col("kafka_offset")
    bit_index = F.pmod(offset, F.lit(_OFFSETS_PER_WORD))
    stored_offsets = F.filter(
        F.sequence("word_start", F.col("word_start") + (_OFFSETS_PER_WORD - 1)),
        lambda _, index: F.bit_get("word", index) == 1,
    )
    bitmap_words = (
        bronze.groupBy("kafka_partition", (offset - bit_index).alias("word_start"))
        .agg(F.bit_or(shift_left(F.lit(1), bit_index)).alias("word"))
        .withColumn("last", F.array_max(stored_offsets))
    )
    block_id = floor_div(F.col("word_start"), OFFSETS_PER_BLOCK)
    adjacent_pairs = F.arrays_zip(
        F.concat(F.array("last_before"), "offsets"), "offsets"
    )
    return (
        add_running_aggregates_by_block(
            bitmap_words, ["kafka_partition"], ["word_start"], block_id, {"last": F.max}
        )
        .withColumn("offsets", stored_offsets)
        .select("kafka_partition", F.inline(adjacent_pairs).alias("before", "after"))
        .filter(F.col("after") - F.col("before") > 1)
    )


def waiting_messages(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report consumer lag per topic partition: messages not in Bronze and the age of the oldest.

    ``overtaken_messages`` counts the missing messages below an offset already in Bronze.
    Ingestion will not pick these up unless it is started with a new checkpoint. Age is measured
    relative to the partition's latest message.
    """
    topic_offsets = messages.select(
        "msg_partition", "msg_offset", "msg_timestamp"
    ).toDF(*KAFKA_POSITION_COLUMNS, "at")
    min_offset = topic_offsets.select(F.min("kafka_offset")).first()[0]
    loaded_offsets = (
        bronze.filter(F.col("kafka_offset") >= F.lit(min_offset))
        .select(*KAFKA_POSITION_COLUMNS)
        .distinct()
    )
    max_loaded_offsets = materialize(
        loaded_offsets.groupBy("kafka_partition").agg(
            F.max("kafka_offset").alias("end")
        )
    )
    backlog = (
        anti_join(
            lookup_join(topic_offsets, max_loaded_offsets, ["kafka_partition"], "left"),
            loaded_offsets,
            KAFKA_POSITION_COLUMNS,
        )
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("waiting_messages"),
            F.count_if(F.col("kafka_offset") < F.col("end")).alias(
                "overtaken_messages"
            ),
            F.min("at").alias("oldest_waiting"),
        )
    )
    wait_micros = F.unix_micros("newest") - F.unix_micros("oldest_waiting")
    return (
        topic_offsets.groupBy("kafka_partition")
        .agg(F.count("*").alias("topic_messages"), F.max("at").alias("newest"))
        .join(backlog, "kafka_partition", "left")
        .fillna(0)
        .withColumn("wait_seconds", wait_micros / 1_000_000)
        .drop("newest")
    )


def find_frequent_ids(bronze: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find event, user, session and product ids estimated to cover at least ``min_share`` of rows.

    A single scan builds a frequent-items sketch per column, avoiding a shuffle by id. Sketches
    are merged in two stages so that no single task receives a sketch from every file.
    """
    top_k = min(_TRACKED_KEYS, int(2 / min_share))
    sketches = [
        F.expr(f"approx_top_k_accumulate({column_name}, {_TRACKED_KEYS})").alias(
            column_name
        )
        for column_name in _ID_COLUMNS
    ]
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), {top_k})"
    )
    return (
        bronze.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(_ID_COLUMNS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_sql).alias("frequent"))
        .select("column_name", F.inline("frequent"), "total_rows")
        .toDF("column_name", "key_value", "estimated_rows", "total_rows")
        .dropna(subset="key_value")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )
