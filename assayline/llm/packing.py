"""Hierarchical best-fit-decreasing bin packing of document pieces into training sequences.

Each partition packs its own pieces, longest first, each into the fullest bin that still has room.
Nearly full bins are final. Each remaining bin becomes a single item at the next level, where bins
from several partitions are repacked together. The levels shuffle only lengths, not token data.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import stored, workspace
from assayline.operators.skew import never_broadcast

ITEMS_PER_PARTITION = 32_768
# A bin id is its partition id followed by this many bits for the index within the partition.
_BIN_BITS = 24
_PLACEMENT_SCHEMA = "item long, part int, bin long, offset long, fill long"


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item a bin and offset, in input order. Ties go to the most recently used bin."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    bins = []
    offsets = []
    for length in lengths:
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, fill_threshold: float = 0.99
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must match the output of ``tokenize_into_pieces``: unique by ``doc_id`` and
    ``piece``, with a ``length`` of at most ``capacity``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties in length are broken by id, so the
    result does not depend on the input partitioning. Empty input returns no rows.
    """
    with workspace(pieces.sparkSession) as materialize:
        pieces = materialize(pieces.drop("sequence_id", "offset"))
        items = pieces.select(
            F.col("doc_id").alias("item"), F.col("piece").alias("part"), "length"
        )
        num_items, levels = items.count(), []
        while True:
            num_partitions = max(1, ceil(num_items / ITEMS_PER_PARTITION))
            levels.append(
                materialize(_pack_level(items, num_partitions, len(levels), capacity))
            )
            bins = levels[-1].filter(F.col("offset") == 0)
            is_open = F.col("fill") < fill_threshold * capacity
            num_open, min_fill = bins.agg(F.count_if(is_open), F.min("fill")).first()
            # Another level cannot help if this one merged nothing, or if no two bins fit together.
            if (
                num_partitions == 1
                or num_open in (0, num_items)
                or 2 * min_fill > capacity
            ):
                break
            num_items = num_open
            items = bins.filter(is_open).select(
                F.col("bin").alias("item"),
                F.lit(0).alias("part"),
                F.col("fill").alias("length"),
            )

        placements = reduce(
            lambda upper, lower: _compose_placements(lower, upper), reversed(levels)
        ).select(
            F.col("item").alias("doc_id"),
            F.col("part").alias("piece"),
            F.col("bin").alias("sequence_id"),
            "offset",
        )
        return stored(pieces.join(placements.hint("shuffle_hash"), ["doc_id", "piece"]))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_level(
    items: DataFrame, num_partitions: int, level: int, capacity: int
) -> DataFrame:
    def pack_partition(rows: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("item", "ascending"),
            ("part", "ascending"),
        ]
        rows = rows.sort_by(sort_keys)
        lengths = rows["length"].to_pylist()
        if lengths[0] > capacity or lengths[-1] < 1:
            raise ValueError(f"A piece must have 1 to {capacity} tokens.")
        bins, offsets = map(np.array, best_fit(lengths, capacity))
        return pa.table(
            {
                "item": rows["item"].cast(pa.int64()),
                "part": rows["part"].cast(pa.int32()),
                "bin": (rows["partition"][0].as_py() << _BIN_BITS) + bins,
                "offset": offsets,
                "fill": np.bincount(bins, lengths).astype(np.int64)[bins],
            }
        )

    # Offset partition ids by level so that partition and bin ids are unique across levels.
    partition_id = F.pmod(F.xxhash64("item", "part"), F.lit(num_partitions)) + (
        level << 30
    )
    return (
        items.withColumn("partition", partition_id)
        .groupBy("partition")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def _compose_placements(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Remap the items in each ``lower`` bin using that bin's placement in ``upper``, if any."""
    bin_mapping = upper.select(
        F.col("item").alias("bin"),
        F.col("bin").alias("into"),
        F.col("offset").alias("shift"),
    )
    return lower.join(never_broadcast(bin_mapping), "bin", "left").select(
        "item",
        "part",
        F.coalesce("into", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
