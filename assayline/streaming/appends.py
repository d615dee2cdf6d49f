"""Exactly-once micro-batch appends to a table that batch jobs also write to."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.sources import storage
from assayline.sources.table import Table


@dataclass(frozen=True)
class IdempotentAppender:
    """A ``foreachBatch`` handler that appends to ``table`` without duplicating rows on retry.

    ``stamp`` names a column set by ``current_timestamp()`` in the streaming plan. Spark stores
    that timestamp in the checkpoint, so it identifies a batch's rows across attempts. It must also
    determine the table partition. Each batch records its ID in the checkpoint before writing,
    so only a retry has to read the table.
    """

    table: Table
    stamp: str
    checkpoint: str

    def __call__(self, batch: DataFrame, batch_id: int) -> int:
        marker_path = f"{self.checkpoint}/last_started_batch"
        if storage.read_text(self.table.spark, marker_path) == str(batch_id):
            batch = self._not_yet_stored(batch)
        else:
            storage.write_text(self.table.spark, marker_path, str(batch_id))
        return self.table.append(batch)

    def _not_yet_stored(self, batch: DataFrame) -> DataFrame:
        first_row = batch.select(
            *self.table.partition_by, F.unix_micros(self.stamp)
        ).first()
        if first_row is None:
            return batch
        partition, batch_ts_micros = first_row
        existing_rows = replace(self.table, schema=batch.schema).read([partition])
        return batch.exceptAll(
            existing_rows.filter(
                F.col(self.stamp) == F.timestamp_micros(F.lit(batch_ts_micros))
            )
        )
