"""Tests that live table results do not depend on input order, batching or restarts."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline.jobs.compaction import compact
from assayline.plans import live_sql, quality_sql
from assayline.plans.live import stream_progress_log
from assayline.schemas import SILVER_SCHEMA
from assayline.sources import followers
from assayline.sources.rewrites import UnreadRowsError, rewrite_partitions
from assayline.sources.snapshot import Snapshot
from assayline.sources.table import Table
from assayline.streaming import (
    aggregates,
    batches,
    checkouts,
    journal,
    sales,
    validation,
    visits,
)
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from tests.compare import assert_matches_sql
from tests.faults import crash_in_write
from tests.rows import epoch_ms_after_start, event, make_dataframe, values


def deliver_with_crash_and_replay(
    source: Table, staging: Table, target: Table, start, checkpoint
) -> None:
    """Stream ``source`` in three unordered batches; crash and retry the second after its write."""
    for batch_index in range(3):
        staging.append(
            source.read().filter(
                F.pmod(F.hash("kafka_offset"), F.lit(3)) == batch_index
            )
        )
        if batch_index == 1:
            with crash_in_write(target), pytest.raises(StreamingQueryException):
                supervise(start(staging.stream(), target, checkpoint, AVAILABLE_NOW))
        else:
            supervise(start(staging.stream(), target, checkpoint, AVAILABLE_NOW))


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FOLD_EVERY", 2)
    monkeypatch.setattr(journal, "ROWS_PER_BUCKET", 100)

    def run_stream(source: Table, define_table, start) -> Table:
        staging = Table(spark, str(tmp_path / "inbox"), source.schema)
        target = define_table(spark, str(tmp_path / "target"))
        deliver_with_crash_and_replay(
            source, staging, target, start, str(tmp_path / "checkpoint")
        )
        return target

    return run_stream


@pytest.mark.parametrize(
    ("define_table", "start", "sql"),
    [
        (sales.hourly_sales_table, sales.start_hourly_sales, live_sql.HOURLY_SALES),
        (
            aggregates.sliding_funnel_table,
            aggregates.start_sliding_funnel,
            live_sql.SLIDING_FUNNEL,
        ),
        (checkouts.checkouts_table, checkouts.start_checkouts, live_sql.CHECKOUTS),
    ],
    ids=["sales", "funnel", "checkouts"],
)
def test_live_table_matches_reference_sql(
    spark, awkward_dir, follow, define_table, start, sql
):
    table = follow(Snapshot(spark, awkward_dir).silver, define_table, start)
    assert_matches_sql(table.read().drop(*table.partition_by), sql, awkward_dir)


@pytest.mark.parametrize(("fold_after", "stored"), [(1, [1, 2]), (100, [0, 1, 2])])
def test_profiles_match_reference_sql(
    spark, awkward_dir, follow, monkeypatch, fold_after, stored
):
    monkeypatch.setattr(batches, "BATCHES_BETWEEN_FOLDS", fold_after)
    silver = Snapshot(spark, awkward_dir).silver
    table = follow(silver, aggregates.profiles_table, aggregates.start_profiles)
    assert batches.list_batch_ids(table) == stored
    assert_matches_sql(
        aggregates.read_profiles(table), live_sql.USER_PROFILES, awkward_dir
    )


def test_live_table_counts_rows_exactly_once_across_source_compaction(
    spark, lake, tmp_path
):
    profiles = aggregates.profiles_table(spark, str(tmp_path / "profiles"))

    def refresh_event_counts() -> list[int]:
        silver_df = lake.silver.stream().filter(
            followers.register_consumer(lake.silver, lake.checkpoints)
        )
        supervise(
            aggregates.start_profiles(
                silver_df, profiles, lake.checkpoints, AVAILABLE_NOW
            )
        )
        return values(aggregates.read_profiles(profiles), "event_count")

    def append_events(*event_ids: str) -> None:
        for event_id in event_ids:
            lake.silver.append(make_dataframe(spark, [event(event_id)], SILVER_SCHEMA))

    append_events("a", "b")
    assert compact(lake.silver)
    append_events("c")
    assert refresh_event_counts() == [3]
    assert compact(lake.silver)
    append_events("d")
    assert refresh_event_counts() == [4]

    append_events("e", "f")
    assert not compact(lake.silver)
    with pytest.raises(UnreadRowsError):
        rewrite_partitions(lake.silver, lake.silver.read())
    append_events("g")
    assert refresh_event_counts() == [7]
    assert compact(lake.silver)


@pytest.mark.parametrize(
    ("define_table", "start", "most_rows"),
    [
        (visits.visits_table, visits.start_visits, 1),
        (sales.hourly_sales_table, sales.start_hourly_sales, 1),
        (aggregates.sliding_funnel_table, aggregates.start_sliding_funnel, 4),
        (checkouts.checkouts_table, checkouts.start_checkouts, 1),
    ],
    ids=["visits", "sales", "funnel", "checkouts"],
)
def test_new_event_writes_only_affected_rows(
    spark, lake, tmp_path, define_table, start, most_rows
):
    def make_user_event(user_index: int, event_type: str) -> dict:
        overrides = {
            "user_id": f"u{user_index}",
            "session_id": f"s{user_index}",
            "event_type": event_type,
        }
        return event(
            f"{event_type}{user_index}",
            event_ts=epoch_ms_after_start(days=user_index % 3, hours=3),
            **overrides,
        )

    def save_and_count(*args, **kwargs) -> int:
        write_counts.append(original_save(*args, **kwargs))
        return write_counts[-1]

    table = define_table(spark, str(tmp_path / "table"))
    original_save = Table.save
    write_counts = []
    events = [
        make_user_event(n, event_type)
        for n in range(300)
        for event_type in ("add_to_cart", "purchase")
    ]
    for rows in (events[:-1], events[-1:]):
        lake.silver.append(make_dataframe(spark, rows, SILVER_SCHEMA))
        write_counts.clear()
        with patch.object(Table, "save", save_and_count):
            supervise(
                start(lake.silver.stream(), table, lake.checkpoints, AVAILABLE_NOW)
            )
    assert max(write_counts) == most_rows


def test_write_batch_raises_checkpoint_mismatch_when_later_batches_exist(
    spark, tmp_path
):
    df = spark.range(1)
    table = batches.batch_table(spark, str(tmp_path / "table"), df.schema)
    for batch_id in (0, 0, 1):
        batches.write_batch(table, df, batch_id)
    with pytest.raises(batches.CheckpointMismatchError):
        batches.write_batch(table, df, 0)
    assert table.read().count() == 2


def test_late_events_are_merged_into_visits(spark, awkward_dir, follow):
    table = follow(
        Snapshot(spark, awkward_dir).silver, visits.visits_table, visits.start_visits
    )
    assert_matches_sql(visits.read_visits(table), live_sql.USER_VISITS, awkward_dir)


@pytest.mark.parametrize("fold_after", [2, 100])
def test_streaming_validation_detects_duplicates_across_batches(
    spark, awkward_dir, follow, monkeypatch, fold_after
):
    monkeypatch.setattr(journal, "FOLD_EVERY", fold_after)
    bronze = Snapshot(spark, awkward_dir).bronze
    table = follow(bronze, validation.verdicts_table, validation.start_validation)
    assert table.partitions() == ["0", "1", "2"]
    latest_df = validation.get_latest_validation_results(table).select(
        "expectation", "column_name", "considered_count", "unexpected_count", "success"
    )
    assert_matches_sql(latest_df, quality_sql.BRONZE_VALIDATION_RESULTS, awkward_dir)


def test_progress_log_covers_every_stream(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.001"
    log = stream_progress_log(spark, snapshot_dir).collect()
    assert {row.stream for row in log} == {"bronze", "silver", "quarantine"}
    assert len({(row.stream, row.batch_id) for row in log}) == len(log)
    assert all((row.state_rows is not None) == (row.stream == "silver") for row in log)
    ingested_count = sum(row.input_rows for row in log if row.stream == "bronze")
    assert ingested_count == Snapshot(spark, snapshot_dir).topic.read().count()
