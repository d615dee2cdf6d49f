"""Tests that journal lookups return every entry for a key while scanning few unrelated rows."""

import pytest

from assayline.schemas import SILVER_SCHEMA
from assayline.streaming import journal
from assayline.streaming.journal import Journal
from assayline.streaming.stored_ids import StoredIdJournal
from tests.rows import event, make_dataframe, values


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(journal, "FOLD_EVERY", 2)
    monkeypatch.setattr(journal, "ROWS_PER_BUCKET", 50)


def test_compaction_and_retries_do_not_lose_or_duplicate_entries(
    spark, tmp_path, at_any_size
):
    key_journal = Journal(spark, str(tmp_path), ["key"])

    def make_entries(batch_id: int):
        return spark.range(30).selectExpr(
            "nullif(id, 0) AS key", f"{batch_id} AS number"
        )

    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5):
        key_journal.file(make_entries(batch_id), batch_id, [f"source{batch_id}"])
    matched_df = key_journal.find(make_entries(6).filter("key IS NULL OR key = 7"), 6)
    assert values(matched_df, "number") == sorted([*range(6)] * 2)
    assert key_journal.sources(6) == {f"source{batch_id}" for batch_id in range(6)}
    assert len(list(tmp_path.iterdir())) == 3


def test_small_batch_lookup_scans_fraction_of_stored_ids(spark, lake):
    lake.silver.append(
        make_dataframe(spark, [event(f"e{n}") for n in range(1500)], SILVER_SCHEMA)
    )
    batch_df = make_dataframe(spark, [event("e7"), event("new")])
    matched_df = StoredIdJournal(lake.silver, lake.checkpoints).among(batch_df)
    assert values(matched_df, "event_id") == ["e7"]
    assert spark.read.parquet(*matched_df.inputFiles()).count() < 150
