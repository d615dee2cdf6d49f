"""Tables partitioned by micro-batch ID, so that a retried batch overwrites its own partition.

This layout also allows cheap merge-on-read upserts. A batch writes only the new version of each
changed key, and readers select the latest version per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.operators.dedup import deduplicate_by_key
from assayline.schemas import LONG, build_schema
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.table import Table

BATCHES_BETWEEN_FOLDS = 100


class CheckpointMismatchError(RuntimeError):
    """Raised when a new checkpoint is used with a table that has another checkpoint's batches."""


def batch_table(spark: SparkSession, path: str, columns: StructType) -> Table:
    """Return a table with the given columns, partitioned by an added ``batch_id`` column."""
    return Table(spark, path, build_schema(columns, batch_id=LONG), ("batch_id",))


def list_batch_ids(table: Table) -> list[int]:
    """Return the sorted IDs of the batches that have rows in the table."""
    return sorted(map(int, table.partitions()))


def write_batch(table: Table, rows: DataFrame, batch_id: int) -> int:
    """Write a batch's rows, overwriting any from a previous attempt of the same batch."""
    if batch_id == 0 and any(list_batch_ids(table)):
        raise CheckpointMismatchError(
            f"A new checkpoint needs a new table, but {table.path} has rows."
        )
    return table.replace_partitions(_add_batch_id(rows, batch_id))


def upsert_batch(
    table: Table, updates: DataFrame, keys: Sequence[str], batch_id: int
) -> int:
    """Upsert rows by key, at a cost proportional to the batch size instead of the table size.

    Earlier batches are periodically compacted into one with only the latest versions. Compaction
    waits until over an eighth of all batches are uncompacted, so its amortized cost stays bounded.
    """
    finish_pending_rewrites(table)
    if batch_id % BATCHES_BETWEEN_FOLDS == 0:
        previous_ids = [
            stored_id for stored_id in list_batch_ids(table) if stored_id < batch_id
        ]
        if len(previous_ids) > max(1, batch_id // 8):
            latest_rows = _get_latest_versions(table.read(previous_ids), keys)
            rewrite_partitions(
                table, _add_batch_id(latest_rows, batch_id - 1), whole=True
            )
    return write_batch(table, updates, batch_id)


def current_rows(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key of a table written by ``upsert_batch``."""
    batch_ids = list_batch_ids(table)
    rows = table.read(batch_ids)
    return (_get_latest_versions(rows, keys) if len(batch_ids) > 1 else rows).drop(
        "batch_id"
    )


def _get_latest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(rows, keys, [F.desc("batch_id")])


def _add_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast(LONG))
