"""Hash-based sharding with a fixed number of virtual slots.

A record's slot depends only on its ID and never changes. A small map assigns slots to shards, so
shards can be rebalanced or added by updating the map, and only records in reassigned slots move.
Duplicate texts have different IDs and are distributed like any other records.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.llm.corpus import Corpus
from assayline.sources import storage

NUM_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of each slot to one of ``shards`` shards."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def balanced(cls, slot_bytes: Sequence[int], num_shards: int) -> "SlotMap":
        """Build the initial map by assigning slots, largest first, to the least-loaded shard."""
        return cls(0, num_shards, (num_shards,) * len(slot_bytes)).rebalanced(
            slot_bytes, tolerance=0
        )

    def rebalanced(
        self,
        slot_bytes: Sequence[int],
        num_shards: int | None = None,
        tolerance: float = 0.01,
    ) -> "SlotMap":
        """Return the next version, rebalanced for these slot sizes and an optional new shard count.

        Slots on removed shards are reassigned first. Slots then move from the largest shard to the
        smallest until the gap is at most ``tolerance`` times the mean size or no move reduces it.
        """
        num_shards = num_shards or self.shards
        # Add one byte per slot so that empty slots are also distributed.
        weights = np.array(slot_bytes, np.int64) + 1
        slot_to_shard = np.array(self.shard_of)
        loads = [
            (int(weights[slot_to_shard == shard].sum()), shard)
            for shard in range(num_shards)
        ]
        heapq.heapify(loads)
        for slot in sorted(
            np.flatnonzero(slot_to_shard >= num_shards), key=lambda slot: -weights[slot]
        ):
            load, slot_to_shard[slot] = loads[0]
            heapq.heapreplace(loads, (load + int(weights[slot]), loads[0][1]))

        while True:
            shard_sizes = np.bincount(slot_to_shard, weights, num_shards)
            gap = shard_sizes.max() - shard_sizes.min()
            movable_slots = np.flatnonzero(
                (slot_to_shard == shard_sizes.argmax()) & (weights < gap)
            )
            if gap <= tolerance * shard_sizes.mean() or not len(movable_slots):
                return SlotMap(
                    self.version + 1, num_shards, tuple(slot_to_shard.tolist())
                )
            slot_to_shard[
                movable_slots[np.abs(2 * weights[movable_slots] - gap).argmin()]
            ] = shard_sizes.argmin()

    def moves_since(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each reassigned slot."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


@dataclass(frozen=True)
class SlotMapStore:
    """An append-only history of slot maps, stored as a table partitioned by ``version``."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return sorted(
            int(name.removeprefix("version="))
            for name in storage.list_dir(self.spark, self.path)
            if storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        version = version or max(self.versions())
        rows = sorted(
            self.spark.read.parquet(f"{self.path}/version={version}").collect()
        )
        return SlotMap(version, rows[0]["shards"], tuple(row["shard"] for row in rows))

    def revise(
        self, records: DataFrame, num_shards: int, slots: int = NUM_SLOTS
    ) -> SlotMap:
        """Save an initial or rebalanced map using the sizes in ``assign_virtual_slots`` output."""
        slot_bytes = _aggregate_by_slot(records, F.sum("size"), slots)
        new_map = (
            self.load().rebalanced(slot_bytes, num_shards)
            if self.versions()
            else SlotMap.balanced(slot_bytes, num_shards)
        )
        # Skip version numbers used by interrupted writes.
        version = len(storage.list_dir(self.spark, self.path)) + 1
        columns = {
            "virtual_slot": range(slots),
            "shard": new_map.shard_of,
            "shards": [num_shards] * slots,
        }
        map_df = self.spark.createDataFrame(pa.table(columns))
        map_df.coalesce(1).write.parquet(f"{self.path}/version={version}")
        return SlotMap(version, num_shards, new_map.shard_of)


def assign_virtual_slots(docs: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its ``virtual_slot`` and ``size``.

    The size is the text's UTF-8 byte length plus 8 bytes for the ID. Invalid rows are handled as
    described in ``Corpus``, except that null text stays null.
    """
    return Corpus.of(docs).rows.select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(slots)).alias(
            "virtual_slot"
        ),
    )


def place(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``shard`` and a gapless, zero-based ``position`` to ``assign_virtual_slots`` output.

    Positions are per shard, ordered by slot and then by ID. Each slot is numbered independently,
    offset by the row count of the shard's preceding slots, so no task sorts an entire shard.
    """
    num_slots = len(slot_map.shard_of)
    shard_counts = [0] * slot_map.shards
    slot_offsets = []
    for shard, count in zip(
        slot_map.shard_of, _aggregate_by_slot(records, F.count("*"), num_slots)
    ):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    shard_ids = pa.array(slot_map.shard_of, pa.int32())
    slot_lookup = pa.table(
        {"virtual_slot": range(num_slots), "shard": shard_ids, "position": slot_offsets}
    )
    slot_row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id")
    )
    return (
        records.drop("shard", "position")
        .join(
            F.broadcast(records.sparkSession.createDataFrame(slot_lookup)),
            "virtual_slot",
        )
        .withColumn("position", F.col("position") + slot_row_number - 1)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``place`` to a new Parquet directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _aggregate_by_slot(records: DataFrame, agg_expr: Column, slots: int) -> list[int]:
    values_by_slot = dict(records.groupBy("virtual_slot").agg(agg_expr).collect())
    return [values_by_slot.get(slot, 0) for slot in range(slots)]
