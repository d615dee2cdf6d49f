"""Tests for Bronze and Silver streams across restarts, crashes and checkpoint loss."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline.jobs import medallion, silver
from assayline.jobs.compaction import compact
from assayline.schemas import MESSAGE_SCHEMA
from assayline.sources.rewrites import rewrite_partitions
from assayline.sources.topic import (
    build_kafka_options,
    read_folder_stream,
    message_table,
)
from assayline.streaming.bronze import start_ingest
from assayline.streaming.catchup import backfill_by_day
from assayline.streaming.dedup import deduplicated_table, start_dedup
from assayline.streaming.progress import progress_table, supervise_and_log
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import LateEventPolicy, start_silver
from tests.faults import crash_in_write, executors_lost_before_write
from tests.rows import (
    DAY_ONE,
    epoch_ms_after_start,
    event,
    make_dataframe,
    make_message,
    values,
)


@pytest.fixture
def topic(spark, tmp_path):
    return message_table(spark, str(tmp_path / "topic"))


def send(topic, *offsets: int, name: str = "t") -> None:
    fields = {
        "user_id": "u",
        "product_id": "p",
        "event_type": "purchase",
        "event_ts": epoch_ms_after_start(),
    }
    payloads = {n: json.dumps(fields | {"event_id": f"e{n}"}) for n in offsets}
    topic.append(
        make_dataframe(
            topic.spark,
            [make_message(payloads[n], n, topic=name) for n in payloads],
            MESSAGE_SCHEMA,
        )
    )


def ingest(topic, lake, checkpoint: str = "bronze") -> list[int]:
    messages_df = read_folder_stream(lake.spark, topic.path, "t")
    supervise(
        start_ingest(
            messages_df, lake.bronze, f"{lake.checkpoints}/{checkpoint}", AVAILABLE_NOW
        )
    )
    return values(lake.bronze.read(), "kafka_offset")


def start_silver_streams(
    lake, *events: dict, checkpoints: str = "", trigger=AVAILABLE_NOW, **options
):
    if events:
        lake.bronze.append(make_dataframe(lake.spark, events))
    bronze_df = lake.bronze.stream()
    checkpoint_dir = lake.checkpoints + checkpoints
    return start_silver(
        bronze_df, lake.silver, lake.quarantine, checkpoint_dir, trigger, **options
    )


def test_kafka_options_start_at_earliest_set_min_partitions_and_tolerate_data_loss():
    assert build_kafka_options(
        "hosts", "shop", tasks=64, max_messages_per_batch=1000
    ) == {
        "kafka.bootstrap.servers": "hosts",
        "subscribe": "shop",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "1000",
    }


def test_ingest_resumes_after_write_crash_without_loss_or_duplicates(topic, lake):
    send(topic, 0, 1, 2)
    send(topic, 7, name="another topic")
    with crash_in_write(lake.bronze, after_rows=2), pytest.raises(
        StreamingQueryException
    ):
        ingest(topic, lake)
    send(topic, 3)
    assert ingest(topic, lake) == [0, 1, 2, 3]


def test_ingest_reads_files_regardless_of_age(topic, lake):
    send(topic, 0)
    assert ingest(topic, lake) == [0]
    existing_files = set(Path(topic.path).iterdir())
    send(topic, 1)
    for file in set(Path(topic.path).iterdir()) - existing_files:
        os.utime(file, (0, file.stat().st_mtime - timedelta(days=8).total_seconds()))
    assert ingest(topic, lake) == [0, 1]


def test_silver_deduplicates_against_stored_ids_after_crash_merge_and_rewrite(
    spark, lake
):
    def run_streams(*event_ids: str) -> None:
        supervise(
            *start_silver_streams(
                lake, *map(event, event_ids), late_events=LateEventPolicy.KEEP
            )
        )

    silver.merge(
        make_dataframe(spark, [event("a", ingest_date=DAY_ONE - timedelta(days=900))]),
        lake.silver,
    )
    with crash_in_write(lake.silver, after_rows=1), pytest.raises(
        StreamingQueryException
    ):
        run_streams("a", "b", "c")
    silver.merge(make_dataframe(spark, [event("d")]), lake.silver)
    run_streams("b", "c", "d")
    assert values(lake.silver.read(), "event_id") == ["a", "b", "c", "d"]
    rewrite_partitions(lake.silver, lake.silver.read().filter("event_id <> 'b'"))
    run_streams("a", "b")
    assert values(lake.silver.read(), "event_id") == ["a", "b", "c", "d"]


def test_ingest_with_new_checkpoint_skips_stored_offsets_and_fills_gaps(
    spark, topic, lake, at_any_size
):
    lake.bronze.append(make_dataframe(spark, [event(offset=n) for n in (0, 0, 2, 5)]))
    send(topic, 0, 1, 2, 6)
    assert ingest(topic, lake) == [0, 0, 1, 2, 5, 6]
    send(topic, 5, 7)
    assert ingest(topic, lake) == [0, 0, 1, 2, 5, 6, 7]
    assert ingest(topic, lake, checkpoint="lost again") == [0, 0, 1, 2, 5, 6, 7]


def test_running_streams_process_new_messages(spark, topic, lake):
    streams = start_silver_streams(lake, trigger=0.2)
    ingest_query = start_ingest(
        read_folder_stream(spark, topic.path),
        lake.bronze,
        f"{lake.checkpoints}/bronze",
        0.2,
    )
    try:
        send(topic, 0, 1)
        for query in (ingest_query, *streams):
            query.processAllAvailable()
    finally:
        for query in (ingest_query, *streams):
            query.stop()
    assert values(lake.silver.read(), "event_id", "kafka_offset") == [
        ("e0", 0),
        ("e1", 1),
    ]


def test_failed_quarantine_write_stops_job_and_completes_on_restart(spark, lake):
    invalid_event = event("bad", 1, user_id=None, price=float("nan"))
    silver.load(make_dataframe(spark, [invalid_event]), lake.silver, lake.quarantine)
    with crash_in_write(lake.quarantine, after_rows=1), pytest.raises(
        StreamingQueryException
    ):
        streams = start_silver_streams(
            lake, event("a"), invalid_event, invalid_event, trigger=0.2
        )
        supervise(*streams)
    assert not streams.silver.isActive

    supervise(*start_silver_streams(lake))
    assert values(lake.silver.read(), "event_id") == ["a"]
    is_from_stream_df = lake.quarantine.read_evolved().select(
        F.col("event_time").isNotNull()
    )
    assert values(is_from_stream_df, "*") == [False, True, True]


def test_silver_drops_duplicates_after_state_expiry_and_logs_late_rows(
    spark, lake, tmp_path, caplog
):
    progress_log = progress_table(spark, str(tmp_path / "progress"))
    input_batches = [
        [
            event("a", 1),
            event("zero", 2, event_ts=0),
            event("b", 3, event_ts=epoch_ms_after_start(hours=10)),
        ],
        [
            event("a", 4, event_ts=epoch_ms_after_start(hours=11)),
            event("late", 5, event_ts=epoch_ms_after_start(hours=9)),
        ],
    ]
    for events in input_batches:
        supervise_and_log(
            start_silver_streams(lake, *events)._asdict(),
            progress_log,
            trigger_seconds=0,
        )
    assert values(lake.silver.read(), "kafka_offset") == [1, 2, 3]
    assert "dropped 1 rows as late" in caplog.text

    progress_df = progress_log.read().filter(
        "stream = 'silver' AND input_rows > 0 AND overran_trigger"
    )
    watermark_ms = F.unix_millis("watermark")
    assert values(progress_df, "input_rows", "late_rows_dropped", watermark_ms) == [
        (2, 1, epoch_ms_after_start(hours=9)),
        (3, 0, None),
    ]


def test_recomputed_deduplication_loses_no_events(lake):
    with executors_lost_before_write(lake.silver):
        supervise(*start_silver_streams(lake, event("a", 1)))
        supervise(
            *start_silver_streams(
                lake, event("a", 2), event("b", 3), event("b", 4), event("c", 5)
            )
        )
    assert values(lake.silver.read(), "event_id") == ["a", "b", "c"]


def test_stream_backfills_by_day_then_processes_new_rows(spark, lake):
    def make_event_on_day(day: int, event_id: str | None, **overrides) -> dict:
        time_fields = {
            "ingest_date": DAY_ONE + timedelta(days=day),
            "event_ts": epoch_ms_after_start(days=day),
        }
        return event(event_id, **time_fields | overrides)

    late_event = make_event_on_day(1, "late", event_ts=epoch_ms_after_start(days=-1))
    lake.bronze.append(make_dataframe(spark, [make_event_on_day(1, "b"), late_event]))
    lake.bronze.append(
        make_dataframe(spark, [make_event_on_day(0, "a"), make_event_on_day(0, None)])
    )
    watermarks = backfill_by_day(
        lake.bronze,
        lambda day_df: start_silver(
            day_df, lake.silver, lake.quarantine, lake.checkpoints, AVAILABLE_NOW
        ),
    )
    assert list(watermarks.values()) == [
        "1970-01-01T00:00:00.000Z",
        "2025-01-05T23:00:00.000Z",
    ]
    supervise(*start_silver_streams(lake, make_event_on_day(2, "c")))
    assert values(lake.silver.read(), "event_id") == ["a", "b", "c"]
    assert lake.quarantine.read().count() == 1


def test_replaying_bronze_with_new_checkpoint_leaves_silver_unchanged(lake):
    supervise(
        *start_silver_streams(
            lake, event("a", 1), event("a", 2), event("b", 3, event_ts=None)
        )
    )
    rows_before_replay = values(lake.silver.read(), "*")
    supervise(*start_silver_streams(lake, checkpoints="-new"))
    assert (
        len(rows_before_replay) == 2
        and values(lake.silver.read(), "*") == rows_before_replay
    )


def test_rereading_compacted_bronze_files_adds_no_duplicates(lake):
    options = {"late_events": LateEventPolicy.KEEP, "quarantine_once": True}
    supervise(*start_silver_streams(lake, event("a", 1), **options))
    supervise(*start_silver_streams(lake, event(None, 2), **options))
    assert compact(lake.bronze)
    supervise(*start_silver_streams(lake, **options))
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (1, 1)


def test_late_events_can_be_quarantined_instead_of_dropped(lake):
    events = [
        event("just in time", event_ts=epoch_ms_after_start(hours=-1)),
        event("no clock", event_ts=None),
        event("late", event_ts=epoch_ms_after_start(hours=-1) - 1),
        event("late and broken", event_ts=0, quantity=0),
    ]
    supervise(
        *start_silver_streams(lake, *events, late_events=LateEventPolicy.QUARANTINE)
    )
    assert values(lake.silver.read(), "event_id") == ["just in time", "no clock"]
    assert values(lake.quarantine.read(), "event_id", "_reject_reasons") == [
        ("late", ["late_event"]),
        ("late and broken", ["non_positive_quantity"]),
    ]


def test_deduplication_state_survives_restarts_until_expiry(spark, lake, tmp_path):
    output_table = deduplicated_table(spark, str(tmp_path / "emitted"))

    def run_dedup(*events: dict) -> list[str]:
        lake.bronze.append(make_dataframe(spark, events))
        supervise(
            start_dedup(
                lake.bronze.stream(), output_table, lake.checkpoints, AVAILABLE_NOW
            )
        )
        return values(output_table.read(), "event_id")

    with crash_in_write(output_table), pytest.raises(StreamingQueryException):
        run_dedup(event("a", 1), event("a", 10**9, kafka_partition=3), event(None))
    assert run_dedup(
        event("a", 10**7), event("b", event_ts=epoch_ms_after_start(hours=10))
    ) == ["a", "b"]
    assert run_dedup(
        event("a", 2, event_ts=epoch_ms_after_start(hours=10)), event("late")
    ) == ["a", "a", "b"]


def test_streaming_pipeline_is_idempotent(spark, topic, lake):
    def run_pipeline() -> list:
        assert medallion.run_streams(read_folder_stream(spark, topic.path), lake).passed
        tables = (lake.bronze, lake.silver, lake.quarantine, lake.sales, lake.funnel)
        return [values(table.read(), "*") for table in tables]

    send(topic, 0, 1)
    topic.append(make_dataframe(spark, [make_message("ping", 2)], MESSAGE_SCHEMA))
    first_run = run_pipeline()
    assert list(map(len, first_run)) == [3, 2, 1, 1, 1]
    assert run_pipeline() == first_run
