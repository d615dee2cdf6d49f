"""Deduplication within a DataFrame and against an existing table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.ordered import top_n_per_group
from assayline.operators.skew import never_broadcast
from assayline.schemas import KAFKA_POSITION_COLUMNS

# Keys are broadcast as 8-byte hashes, so this limit caps a broadcast at about 64 MB in memory.
MAX_BROADCAST_KEYS = 1_000_000


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``.

    Each task deduplicates locally before the shuffle, so even a key that covers a third of all
    rows shuffles only one row per task.
    """
    return top_n_per_group(rows, keys, order_by, 1).drop("place")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per event id, preferring the lowest offset, then partition, then load time."""
    order_by = [F.asc_nulls_last("kafka_offset"), "kafka_partition", "bronze_load_ts"]
    return deduplicate_by_key(events, ["event_id"], order_by)


def deduplicate_messages(rows: DataFrame) -> DataFrame:
    """Keep one Quarantine row per Kafka message, by earliest quarantine time, then load time."""
    return deduplicate_by_key(
        rows, KAFKA_POSITION_COLUMNS, ["quarantined_ts", "bronze_load_ts"]
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Filter out ``existing`` rows that cannot match ``batch``, if the batch can be broadcast.

    ``size`` is the batch's actual row count. A small batch is broadcast as key hashes, so the
    large table is scanned but never shuffled. Above ``MAX_BROADCAST_KEYS``, ``existing`` is
    returned unchanged. True matches are always kept, but callers must still join on the real keys.
    """
    if size > MAX_BROADCAST_KEYS:
        return existing
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
    return existing.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing``, reading only its key columns."""
    existing_keys = never_broadcast(existing.select(*keys))
    return rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)
