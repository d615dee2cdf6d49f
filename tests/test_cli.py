"""Tests for the CLI, run against the shared test SparkSession."""

from datetime import UTC, datetime, timedelta

import pytest

from assayline import cli
from assayline.jobs.compaction import get_partition_file_stats
from assayline.schemas import SILVER_SCHEMA
from assayline.sources.lake import Lake
from assayline.streaming.visits import read_visits, visits_table
from tests.rows import DAY_ONE, epoch_ms_after_start, event, make_dataframe, values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(*args: str, **paths) -> int:
        options = [
            f"--{name.replace('_', '-')}-path={path}" for name, path in paths.items()
        ]
        return cli.main([*args, *options])

    return run_cli


def test_pipeline_runs_end_to_end_from_generator_to_gold(spark, run, lake, tmp_path):
    topic, now = tmp_path / "topic", datetime.now(UTC)
    bronze = lake.bronze.path
    silver = lake.silver.path
    quarantine = lake.quarantine.path
    layer_paths = {"bronze": bronze, "silver": silver, "quarantine": quarantine}
    sales = lake.sales.path
    gold_paths = {"gold_sales": sales, "gold_funnel": lake.funnel.path}
    profile_paths = {
        "source": silver,
        "target": tmp_path / "users",
        "checkpoint": tmp_path / "c",
    }
    catch_up_args = ["--mode=streaming", "--catch-up", "--once"]
    exit_codes = []
    for seed in ("--seed=1", "--seed=2"):
        exit_codes += [
            run("generate", "--topic=t", "--count=300", seed, messages=topic),
            run(
                "ingest",
                "--once",
                messages=topic,
                bronze=bronze,
                checkpoint=tmp_path / "a",
            ),
        ]
    exit_codes += [
        run("compact", f"--before={now.date() + timedelta(days=2)}", table=bronze),
        run("silver", "--strict", **layer_paths),
        run(
            "silver",
            "--mode=streaming",
            "--once",
            checkpoint=tmp_path / "b",
            **layer_paths,
        ),
        run("silver", *catch_up_args, checkpoint=tmp_path / "d", **layer_paths),
        run("backfill", str(now.date()), **layer_paths),
        run("quarantine-dedupe", quarantine=quarantine),
        run("gold", "--gated", silver=silver, **gold_paths),
        run("quarantine-replay", quarantine=quarantine, silver=silver),
        run("gold-changes", silver=silver, gold_sales=sales, checkpoint=tmp_path / "e"),
        run("quarantine-expire", quarantine=quarantine, audit=tmp_path / "audit"),
        run("reparse", bronze=bronze, target=tmp_path / "reparsed"),
        run("export", silver=silver, messages=tmp_path / "export"),
        run("follow", "profiles", "--once", **profile_paths),
    ]
    assert set(exit_codes) == {0}

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    events_df = lake.silver.read()
    assert (
        len(set(values(read_output("reparsed"), "kafka_partition", "kafka_offset")))
        == 600
    )
    assert set(values(get_partition_file_stats(lake.bronze), "files")) == {1}
    rejected_offsets = values(lake.quarantine.read(), "kafka_partition", "kafka_offset")
    assert rejected_offsets and len(rejected_offsets) == len(set(rejected_offsets))
    purchases_df = events_df.filter("event_type = 'purchase'")
    assert sum(values(lake.sales.read(), "orders")) == purchases_df.count()
    assert (
        read_output("export").count()
        == sum(values(read_output("users"), "event_count"))
        == events_df.count()
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("verdicts", 16),
        ("hourly-sales", 1),
        ("funnel", 4),
        ("visits", 1),
        ("checkouts", 1),
    ],
)
def test_live_table_processes_backlog_in_micro_batches(
    spark, run, lake, tmp_path, name, rows
):
    for event_type in ("purchase", "add_to_cart"):
        lake.silver.append(
            make_dataframe(
                spark, [event(event_type, event_type=event_type)], SILVER_SCHEMA
            )
        )
    paths = {
        "source": lake.silver.path,
        "target": tmp_path / name,
        "checkpoint": lake.checkpoints,
    }
    assert run("follow", name, "--once", "--max-bytes-per-batch=1", **paths) == 0
    result_df = spark.read.parquet(str(paths["target"]))
    if name == "visits":
        result_df = read_visits(visits_table(spark, str(paths["target"])))
        assert (
            run("publish", name, source=paths["target"], target=tmp_path / "plain") == 0
        )
        assert (
            spark.read.parquet(str(tmp_path / "plain")).collect() == result_df.collect()
        )
    assert result_df.count() == rows


def test_published_profiles_have_one_row_per_user(spark, run, lake, tmp_path):
    live_path = tmp_path / "live"
    paths = {
        "source": lake.silver.path,
        "target": live_path,
        "checkpoint": lake.checkpoints,
    }
    for event_count in (1, 2):
        published_path = tmp_path / f"plain{event_count}"
        lake.silver.append(
            make_dataframe(spark, [event(str(event_count))], SILVER_SCHEMA)
        )
        assert run("follow", "profiles", "--once", **paths) == 0
        assert run("publish", "profiles", source=live_path, target=published_path) == 0
        assert values(spark.read.parquet(str(published_path)), "event_count") == [
            event_count
        ]
    for existing_path in (published_path, live_path, tmp_path):
        with pytest.raises(SystemExit):
            run("publish", "profiles", source=live_path, target=existing_path)


def test_deduplication_batches_by_ingest_date_and_rejects_byte_limit(
    spark, run, lake, tmp_path
):
    for day in (2, 1, 0):
        overrides = {
            "ingest_date": DAY_ONE + timedelta(days=day),
            "event_ts": epoch_ms_after_start(days=day),
        }
        lake.bronze.append(make_dataframe(spark, [event(str(day), **overrides)]))
    paths = {
        "source": lake.bronze.path,
        "target": tmp_path / "out",
        "checkpoint": lake.checkpoints,
    }
    with pytest.raises(SystemExit):
        run("follow", "deduplicated", "--once", "--max-bytes-per-batch=1", **paths)
    assert run("follow", "deduplicated", "--once", **paths) == 0
    output_rows = values(
        spark.read.parquet(str(paths["target"])), "batch_id", "event_id"
    )
    assert list(dict(output_rows).values()) == ["0", "1", "2"]


def test_pipeline_and_maintenance_commands_run_after_orc_migration(
    spark, run, lake, tmp_path
):
    lake.bronze.append(make_dataframe(spark, [event("a"), event(None)]))
    root = tmp_path / "orc"
    format_arg = "--table-format=orc"
    orc_lake = Lake.under(spark, str(root), "orc")
    assert (
        run("migrate", "--target-format=orc", lake=tmp_path / "lake", target=root) == 0
    )
    for command in ("run", "silver-repair", "silver-restate"):
        assert run(command, format_arg, lake=root) == 0
    for command in ("silver-upgrade", "validate"):
        assert run(command, format_arg, silver=orc_lake.silver.path) == 0
    for table in (
        orc_lake.bronze,
        orc_lake.silver,
        orc_lake.quarantine,
        orc_lake.sales,
        orc_lake.funnel,
    ):
        assert spark.read.orc(table.path).count() == (
            2 if table is orc_lake.bronze else 1
        )


def test_failed_quality_gate_logs_invalid_values(spark, run, lake, caplog):
    lake.silver.append(
        make_dataframe(
            spark, [event("twice"), event("twice", product_id=None)], SILVER_SCHEMA
        )
    )
    gold_paths = {"gold_sales": lake.sales.path, "gold_funnel": lake.funnel.path}
    assert run("gold", "--gated", silver=lake.silver.path, **gold_paths) == 1
    assert "2 x 'twice'" in caplog.text and "1 x no value" in caplog.text


def test_failed_validation_exits_with_1_unless_report_only(spark, run, lake, capsys):
    lake.silver.append(make_dataframe(spark, [event(event_ts=None)], SILVER_SCHEMA))
    lake.bronze.append(make_dataframe(spark, [event("b")]))
    assert run("validate", silver=lake.silver.path) == 1
    assert run("validate", "--examples", silver=lake.silver.path) == 1
    assert "event_ts_not_null" in capsys.readouterr().out
    assert (
        run(
            "validate",
            "--report-only",
            "--sample-fraction=0.99",
            silver=lake.silver.path,
        )
        == 0
    )
    assert run("run", lake=lake.bronze.path.removesuffix("/bronze")) == 1
    assert not lake.sales.exists()


def test_missing_input_path_raises_file_not_found(run, lake):
    gold_paths = {"gold_sales": lake.sales.path, "gold_funnel": lake.funnel.path}
    with pytest.raises(FileNotFoundError):
        run("gold", silver=lake.silver.path, **gold_paths)


def test_streaming_requires_checkpoint(run):
    with pytest.raises(SystemExit):
        run("silver", "--mode=streaming", bronze="b", silver="s", quarantine="q")


def test_named_query_prints_results(run, data_dir, capsys):
    assert run("query", "funnel_rate_averages", snapshot=f"{data_dir}/sf0.001") == 0
    assert "avg_view_to_cart_rate" in capsys.readouterr().out


def test_named_query_can_read_from_lake(spark, run, lake, tmp_path):
    lake.bronze.append(make_dataframe(spark, [event(offset=3), event(offset=9)]))
    root = lake.bronze.path.removesuffix("/bronze")
    output = str(tmp_path / "gaps")
    assert run("query", "offset_gap_audit", snapshot=root, output=output) == 0
    assert values(spark.read.parquet(output), "gap_start", "gap_end") == [(4, 8)]
