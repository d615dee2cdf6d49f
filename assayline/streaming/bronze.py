"""Streaming ingestion into Bronze, which stores every message exactly once, even if malformed."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.operators.dedup import anti_join, prefilter_by_batch_keys
from assayline.operators.parsing import bronze_rows
from assayline.schemas import INT, LONG, KAFKA_POSITION_COLUMNS, build_schema
from assayline.sources import storage
from assayline.sources.scratch import cached
from assayline.sources.table import Table
from assayline.streaming.appends import IdempotentAppender
from assayline.streaming.runner import start

INGEST_TRIGGER_SECONDS = 10

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def start_ingest(
    messages: DataFrame,
    bronze: Table,
    checkpoint: str,
    trigger_seconds: float | None = INGEST_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start a query that parses a stream of messages and appends them to Bronze.

    A new checkpoint with an existing table means the previous checkpoint was lost. The topic is
    then replayed from the beginning, skipping exactly the messages that are already in Bronze.
    """
    max_offsets = _get_initial_max_offsets(bronze, checkpoint)
    append = IdempotentAppender(bronze, "bronze_load_ts", checkpoint)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        append(bronze_rows(batch, F.col("loaded_at")), batch_id)

    def deduplicate_and_ingest(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            ingest_batch(_drop_ingested_messages(batch, bronze, max_offsets), batch_id)

    timestamped_messages = messages.select(
        "msg_value",
        *_MESSAGE_POSITION_COLUMNS,
        "msg_timestamp",
        F.current_timestamp().alias("loaded_at"),
    )
    return start(
        timestamped_messages,
        deduplicate_and_ingest if max_offsets else ingest_batch,
        checkpoint,
        trigger_seconds,
    )


def _get_initial_max_offsets(bronze: Table, checkpoint: str) -> dict[int, int]:
    """Return Bronze's maximum offset per topic partition, as of this checkpoint's creation."""
    schema = build_schema(kafka_partition=INT, last_offset=LONG)
    offsets_table = Table(bronze.spark, f"{checkpoint}/held_offsets", schema)
    marker_path = f"{offsets_table.path}/_RECORDED"
    if not storage.exists(bronze.spark, marker_path):
        if bronze.exists():
            max_offset = F.max("kafka_offset").alias("last_offset")
            offsets_table.overwrite(
                bronze.read().groupBy("kafka_partition").agg(max_offset)
            )
        storage.touch(bronze.spark, marker_path)
    return dict(offsets_table.read().collect())


def _drop_ingested_messages(
    batch: DataFrame, bronze: Table, max_offsets: dict[int, int]
) -> DataFrame:
    """Drop messages already in Bronze. Only those at or below ``max_offsets`` need a lookup."""
    max_offset = F.create_map(*map(F.lit, chain(*max_offsets.items())))[
        F.col("msg_partition")
    ]
    is_in_overlap = (F.col("msg_offset") <= max_offset).eqNullSafe(True)
    overlap = batch.filter(is_in_overlap)
    overlap_count, min_offset = overlap.select(
        F.count("*"), F.min("msg_offset")
    ).first()
    if overlap_count == 0:
        return batch
    recent_rows = bronze.read().filter(F.col("kafka_offset") >= min_offset)
    positions = recent_rows.select(*KAFKA_POSITION_COLUMNS).toDF(
        *_MESSAGE_POSITION_COLUMNS
    )
    ingested_positions = prefilter_by_batch_keys(
        positions, overlap, _MESSAGE_POSITION_COLUMNS, overlap_count
    ).distinct()
    return batch.filter(~is_in_overlap).unionByName(
        anti_join(overlap, ingested_positions, _MESSAGE_POSITION_COLUMNS)
    )
