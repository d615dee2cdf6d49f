"""Test the jobs that rewrite or migrate Silver. Each is safe to interrupt and rerun."""

from datetime import timedelta

import pytest

from assayline.jobs import silver
from assayline.jobs.gate_repair import repair_silver
from assayline.jobs.migration import MigrationMismatchError, migrate
from assayline.jobs.restatement import restate, backfill_event_time
from assayline.schemas import SILVER_SCHEMA
from assayline.sources.lake import Lake
from tests.faults import SimulatedCrash, crash_in_publish, crash_in_write
from tests.rows import DAY_ONE, START, START_MS, event, make_dataframe, values

DAY_TWO = DAY_ONE + timedelta(days=1)


@pytest.mark.parametrize("stop", ["quarantine", "silver"])
def test_interrupted_repair_recovers_without_data_loss_or_duplicates(spark, lake, stop):
    later_load = {"silver_load_ts": START + timedelta(hours=1)}
    rows = [
        event("a", 5),
        event("a", 1, **later_load),
        event("b", 2),
        event("b", 2),
        event("b", 2),
    ]
    rows += [event("c", 3, event_ts=None), event("c", 4)]
    rows += [event("d", 6, price=-1.0, product_id=None)]
    rows[-1]["ingest_date"] = DAY_TWO if stop == "silver" else DAY_ONE
    lake.silver.append(make_dataframe(spark, rows, SILVER_SCHEMA))
    with crash_in_write(getattr(lake, stop), after_rows=2), pytest.raises(
        SimulatedCrash
    ):
        repair_silver(lake)

    assert repair_silver(lake).report.passed and repair_silver(lake).moved.isEmpty()
    assert values(lake.silver.read(), "event_id", "kafka_offset") == [
        ("a", 5),
        ("b", 2),
        ("c", 4),
    ]
    assert values(lake.quarantine.read(), "kafka_offset", "_reject_reasons") == [
        (1, ["duplicate"]),
        (2, ["duplicate"]),
        (2, ["duplicate"]),
        (3, ["missing_event_ts"]),
        (6, ["negative_price", "missing_product_id"]),
    ]
    assert values(lake.sales.read(), "orders") == [3]


def test_restatement_backfills_only_valid_numbers_and_corrects_event_dates(spark, lake):
    # These payloads with quoted numbers are synthetic test data.
    quoted_payload = f'{{"price": "2.5", "event_ts": "{START_MS}"}}'
    rows = [
        event("a", price=None, event_ts=None, event_raw=quoted_payload),
        event(
            "b", price=None, quantity=None, event_raw='{"price": "9", "quantity": "0"}'
        ),
        event("c", quantity=None, event_raw='{"price": "9", "quantity": "2147483648"}'),
    ]
    silver.merge(make_dataframe(spark, rows), lake.silver)
    with crash_in_publish(lake.silver), pytest.raises(SimulatedCrash):
        restate(lake)
    assert restate(lake) == []
    silver_df = lake.silver.read_evolved().selectExpr(
        "*", "unix_millis(event_time) AS ms"
    )
    assert values(silver_df, "event_id", "price", "quantity", "ms") == [
        ("a", 2.5, 1, START_MS),
        ("b", None, None, START_MS),
        ("c", 4.0, None, START_MS),
    ]
    assert values(lake.sales.read(), "event_date", "revenue", "orders") == [
        (DAY_ONE, 2.5, 3)
    ]


def test_backfill_rewrites_only_partitions_with_missing_event_time(spark, lake):
    lake.silver.append(make_dataframe(spark, [event("a", event_ts=-1)], SILVER_SCHEMA))
    silver.merge(
        make_dataframe(spark, [event("b"), event("c", ingest_date=DAY_TWO)]),
        lake.silver,
    )
    assert [backfill_event_time(lake.silver) for _ in range(2)] == [[DAY_ONE], []]
    silver_df = spark.read.parquet(lake.silver.path).selectExpr(
        "unix_millis(event_time)"
    )
    assert values(silver_df, "*") == [-1, START_MS, START_MS]


def test_migration_is_idempotent_and_detects_data_mismatch(spark, lake, tmp_path):
    target = Lake.under(spark, str(tmp_path / "orc"), "orc")
    other_dfs = lake.silver.read(), lake.quarantine.read()
    for _ in range(2):
        migrate(
            make_dataframe(spark, [event(price=float("nan"), device=None)] * 2),
            *other_dfs,
            target,
        )
    assert target.bronze.read().count() == 2
    with pytest.raises(MigrationMismatchError):
        migrate(
            make_dataframe(spark, [event(price=float("nan"), device="")] * 2),
            *other_dfs,
            target,
        )
