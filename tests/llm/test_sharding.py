"""Test virtual slot assignment, versioned slot-to-shard maps and shard output."""

import random
from collections import defaultdict

import numpy as np
import pytest

from assayline.llm.sharding import (
    SlotMap,
    SlotMapStore,
    place,
    assign_virtual_slots,
    write_shards,
)
from tests.llm.texts import collect_by_doc_id, documents

SLOT_BYTES = [random.Random(slot).randrange(10_000) for slot in range(4096)]


def compute_shard_skew(slot_map: SlotMap, slot_bytes: list[int]) -> float:
    shard_bytes = np.bincount(slot_map.shard_of, slot_bytes, slot_map.shards)
    return np.ptp(shard_bytes) / shard_bytes.mean()


def test_written_shards_contain_all_documents_at_contiguous_positions(
    spark, texts, tmp_path
):
    records_df = assign_virtual_slots(documents(spark, texts), slots=64)
    sharded_df = place(
        records_df,
        SlotMapStore(spark, f"{tmp_path}/maps").revise(records_df, 5, slots=64),
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    rows = collect_by_doc_id(
        spark.read.schema(sharded_df.schema).parquet(f"{tmp_path}/shards")
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts
    positions = defaultdict(list)
    for row in rows.values():
        assert row.size == len((row.text or "").encode()) + 8
        positions[row.shard].append(row.position)
    assert all(
        sorted(actual) == list(range(len(actual))) for actual in positions.values()
    )


def test_initial_slot_map_balances_bytes_across_shards():
    assert compute_shard_skew(SlotMap.balanced(SLOT_BYTES, 24), SLOT_BYTES) < 0.001


@pytest.mark.parametrize("shards", [23, 25])
def test_adding_or_removing_a_shard_moves_near_minimal_data(shards):
    initial_map = SlotMap.balanced(SLOT_BYTES, 24)
    resized_map = initial_map.rebalanced(SLOT_BYTES, shards)
    assert compute_shard_skew(resized_map, SLOT_BYTES) <= 0.011
    assert sum(
        SLOT_BYTES[slot] for slot in resized_map.moves_since(initial_map)
    ) < 0.045 * sum(SLOT_BYTES)


def test_rebalance_preserves_balanced_map_and_corrects_skew():
    initial_map = SlotMap.balanced(SLOT_BYTES, 24)
    assert not initial_map.rebalanced(SLOT_BYTES).moves_since(initial_map)
    skewed_bytes = [
        size * (2 if shard == 3 else 1)
        for size, shard in zip(SLOT_BYTES, initial_map.shard_of)
    ]
    assert (
        compute_shard_skew(initial_map.rebalanced(skewed_bytes), skewed_bytes) <= 0.011
    )


def test_store_retains_committed_versions_and_skips_incomplete_ones(spark, tmp_path):
    records_df = assign_virtual_slots(
        documents(spark, dict.fromkeys(range(500), "the same text"))
    )
    store = SlotMapStore(spark, str(tmp_path))
    initial_map = store.revise(records_df, 3)
    (tmp_path / "version=2").mkdir()
    resized_map = store.revise(records_df, 4)
    assert store.versions() == [1, 3]
    assert (store.load(1), store.load()) == (initial_map, resized_map)
    assert {
        new_shard for _, new_shard in resized_map.moves_since(initial_map).values()
    } == {3}
