"""Commands that move events from one layer to the next."""

from argparse import Namespace
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayline.cli.arguments import (
    Subparsers,
    UsageError,
    add_command,
    add_quarantine_once_arg,
    add_topic_source_args,
    add_trigger_args,
    get_layer_table,
    read_topic_stream,
    trigger,
    get_lake,
)
from assayline.functions.clock import WATERMARK_DELAY_MINUTES
from assayline.jobs import gold, medallion, silver
from assayline.jobs.validation import ValidationError, sample_events, validate
from assayline.operators.gate import ROW_RULES, STRICT_RULES
from assayline.sources import lake
from assayline.sources.followers import (
    register_consumer,
    get_unread_partitions_for_consumer,
)
from assayline.sources.table import Table
from assayline.streaming import aggregates, checkouts, dedup, sales, validation, visits
from assayline.streaming.bronze import INGEST_TRIGGER_SECONDS, start_ingest
from assayline.streaming.catchup import backfill_by_day
from assayline.streaming.progress import progress_table, supervise_and_log
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.silver import (
    SILVER_TRIGGER_SECONDS,
    LateEventPolicy,
    start_silver,
)

_FOLLOW_TRIGGER_SECONDS = 60

# Live table name -> (source table factory, target table factory, function that starts the query).
_LIVE_TABLES = {
    "deduplicated": (lake.bronze_table, dedup.deduplicated_table, dedup.start_dedup),
    "verdicts": (
        lake.bronze_table,
        validation.verdicts_table,
        validation.start_validation,
    ),
    "hourly-sales": (
        lake.silver_table,
        sales.hourly_sales_table,
        sales.start_hourly_sales,
    ),
    "funnel": (
        lake.silver_table,
        aggregates.sliding_funnel_table,
        aggregates.start_sliding_funnel,
    ),
    "profiles": (
        lake.silver_table,
        aggregates.profiles_table,
        aggregates.start_profiles,
    ),
    "visits": (lake.silver_table, visits.visits_table, visits.start_visits),
    "checkouts": (
        lake.silver_table,
        checkouts.checkouts_table,
        checkouts.start_checkouts,
    ),
}
# Readers that return the current rows of live tables that store multiple row versions.
_VERSIONED_READERS = {
    "profiles": aggregates.read_profiles,
    "visits": visits.read_visits,
}


def register(subparsers: Subparsers) -> None:
    """Register the pipeline subcommands."""
    parser = add_command(subparsers, "ingest", _ingest, "bronze", "checkpoint")
    add_topic_source_args(parser)
    add_trigger_args(parser, INGEST_TRIGGER_SECONDS)

    parser = add_command(
        subparsers, "silver", _silver, "bronze", "silver", "quarantine"
    )
    parser.add_argument("--mode", choices=["batch", "streaming"], default="batch")
    parser.add_argument(
        "--strict", action="store_true", help="require type, session and time too"
    )
    add_quarantine_once_arg(parser)
    parser.add_argument(
        "--checkpoint-path", metavar="PATH", help="required when streaming"
    )
    parser.add_argument(
        "--catch-up",
        action="store_true",
        help="first stream the stored load days one by one",
    )
    parser.add_argument(
        "--watermark-minutes", type=int, default=WATERMARK_DELAY_MINUTES
    )
    parser.add_argument(
        "--late-events",
        type=LateEventPolicy,
        choices=list(LateEventPolicy),
        default=LateEventPolicy.DROP,
    )
    add_trigger_args(parser, SILVER_TRIGGER_SECONDS)

    parser = add_command(
        subparsers, "backfill", _backfill, "bronze", "silver", "quarantine"
    )
    parser.add_argument(
        "days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    parser = add_command(subparsers, "validate", _validate, "silver")
    parser.add_argument("--sample-fraction", type=float, default=1.0)
    parser.add_argument(
        "--examples", action="store_true", help="show what broke each check"
    )
    parser.add_argument(
        "--report-only", action="store_true", help="exit with 0 on failure too"
    )

    parser = add_command(
        subparsers, "gold", _gold, "silver", "gold-sales", "gold-funnel"
    )
    parser.add_argument(
        "--gated", action="store_true", help="refresh only if Silver is valid"
    )

    add_command(
        subparsers, "gold-changes", _gold_changes, "silver", "gold-sales", "checkpoint"
    )

    parser = add_command(subparsers, "run", _run, "lake")
    add_topic_source_args(parser, required=False)
    add_quarantine_once_arg(parser)
    parser.add_argument(
        "--no-gate", action="store_true", help="refresh Gold even if checks fail"
    )

    parser = add_command(
        subparsers, "follow", _follow, "source", "target", "checkpoint"
    )
    parser.add_argument("table", choices=_LIVE_TABLES)
    parser.add_argument(
        "--max-bytes-per-batch", type=int, metavar="N", help="take a backlog in parts"
    )
    add_trigger_args(parser, _FOLLOW_TRIGGER_SECONDS)

    parser = add_command(subparsers, "publish", _publish, "source", "target")
    parser.add_argument("table", choices=_VERSIONED_READERS)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into Bronze; with a new checkpoint, skip what Bronze already holds."""
    bronze = get_layer_table(spark, args, "bronze")
    query = start_ingest(
        read_topic_stream(spark, args), bronze, args.checkpoint_path, trigger(args)
    )
    _await_queries(spark, {"bronze": query}, args)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Split Bronze by the row rules into Silver and Quarantine, in batch or streaming mode."""
    bronze = get_layer_table(spark, args, "bronze")
    target = get_layer_table(spark, args, "silver")
    quarantine = get_layer_table(spark, args, "quarantine")
    options = {
        "rules": STRICT_RULES if args.strict else ROW_RULES,
        "quarantine_once": args.quarantine_once,
    }
    if args.mode == "batch":
        silver.load(bronze.required().read(), target, quarantine, **options)
        return
    if not args.checkpoint_path:
        raise UsageError("--mode streaming needs --checkpoint-path")

    start_queries = partial(
        start_silver,
        silver=target,
        quarantine=quarantine,
        checkpoints=args.checkpoint_path,
        watermark_minutes=args.watermark_minutes,
        late_events=args.late_events,
        **options,
    )
    if args.catch_up:
        backfill_by_day(bronze, partial(start_queries, trigger_seconds=AVAILABLE_NOW))
    _await_queries(
        spark,
        start_queries(bronze.stream(), trigger_seconds=trigger(args))._asdict(),
        args,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge the given load days of Bronze into Silver, each as a write of its own."""
    silver.backfill(
        get_layer_table(spark, args, "bronze").required().read(args.days),
        get_layer_table(spark, args, "silver"),
        get_layer_table(spark, args, "quarantine"),
        args.days,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check Silver, or a seeded sample of it, against its suite of expectations."""
    events_df = get_layer_table(spark, args, "silver").required().read()
    report = validate(
        sample_events(events_df, args.sample_fraction), with_offenders=args.examples
    )
    print(report)
    if not report.passed and not args.report_only:
        raise ValidationError(report)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both Gold tables from Silver."""
    events_df = get_layer_table(spark, args, "silver").required().read()
    if args.gated:
        validate(events_df, fail_on_error=True, with_offenders=True)
    gold.refresh(
        events_df,
        get_layer_table(spark, args, "gold-sales"),
        get_layer_table(spark, args, "gold-funnel"),
    )


def _gold_changes(spark: SparkSession, args: Namespace) -> None:
    """Rewrite only the Gold sales days that gained purchases since the last run."""
    silver_table = get_layer_table(spark, args, "silver").required()
    gold.refresh_changed_days(
        silver_table, get_layer_table(spark, args, "gold-sales"), args.checkpoint_path
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the whole chain to Gold: as streams if a topic is given, else in batch from Bronze."""
    tables = get_lake(spark, args)
    options = {"gate": not args.no_gate, "quarantine_once": args.quarantine_once}
    if args.messages_path or args.bootstrap_servers:
        report = medallion.run_streams(
            read_topic_stream(spark, args), tables, **options
        )
    else:
        tables.bronze.required()
        report = medallion.run_batch(tables, **options)
    medallion.summarize(tables, report).show(vertical=True)
    if not report.passed and not args.no_gate:
        raise ValidationError(report)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from a stream of Bronze or Silver."""
    source_factory, target_factory, start_job = _LIVE_TABLES[args.table]
    # With a watermark, micro-batch boundaries determine which rows are late.
    has_watermark = start_job is dedup.start_dedup
    if has_watermark and args.max_bytes_per_batch:
        raise UsageError(
            f"{args.table} takes a backlog by load day, not by --max-bytes-per-batch"
        )
    source = source_factory(spark, args.source_path, args.table_format)
    is_unread = register_consumer(source, args.checkpoint_path)
    target = target_factory(spark, args.target_path)

    def start_query(
        stream_df: DataFrame, trigger_seconds: float | None
    ) -> StreamingQuery:
        return start_job(
            stream_df.filter(is_unread), target, args.checkpoint_path, trigger_seconds
        )

    if has_watermark:
        unread_partitions = get_unread_partitions_for_consumer(
            source, args.checkpoint_path
        )
        backfill_by_day(
            source,
            lambda day_df: [start_query(day_df, AVAILABLE_NOW)],
            unread_partitions,
        )
    query = start_query(
        source.stream(maxBytesPerTrigger=args.max_bytes_per_batch), trigger(args)
    )
    _await_queries(spark, {args.table: query}, args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the current profiles or visits to a new folder, as a plain table without versions."""
    _, table_factory, _ = _LIVE_TABLES[args.table]
    current_df = _VERSIONED_READERS[args.table](
        table_factory(spark, args.source_path).required()
    )
    target = Table(spark, args.target_path, current_df.schema, format=args.table_format)
    if target.exists():
        raise UsageError(
            f"--target-path must be a new folder, but {target.path} exists"
        )
    target.save(current_df, "errorifexists")


def _await_queries(
    spark: SparkSession, queries: Mapping[str, StreamingQuery], args: Namespace
) -> None:
    if args.progress_path:
        supervise_and_log(
            queries, progress_table(spark, args.progress_path), args.trigger_seconds
        )
    else:
        supervise(*queries.values())
