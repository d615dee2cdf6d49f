"""Maintenance commands for existing tables."""

from argparse import Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from assayline.cli.arguments import (
    Subparsers,
    add_command,
    add_topic_args,
    get_layer_table,
    require_topic_name,
    get_lake,
)
from assayline.jobs import payloads, quarantine
from assayline.jobs.compaction import compact
from assayline.jobs.gate_repair import repair_silver
from assayline.jobs.migration import migrate
from assayline.jobs.replay import replay
from assayline.jobs.restatement import restate, backfill_event_time
from assayline.jobs.validation import ValidationError
from assayline.sources.lake import Lake, bronze_table
from assayline.sources.table import FORMATS
from assayline.sources.topic import publish


def register(subparsers: Subparsers) -> None:
    """Register the maintenance subcommands."""
    parser = add_command(subparsers, "compact", _compact, "table")
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the first load day to leave alone (default: yesterday, which may still be written)",
    )
    parser.add_argument(
        "--sort-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="order the rows of each file",
    )

    add_command(subparsers, "reparse", _reparse, "bronze", "target")
    add_topic_args(add_command(subparsers, "export", _export, "silver"))
    add_command(subparsers, "quarantine-dedupe", _dedupe, "quarantine")
    add_command(subparsers, "quarantine-replay", _replay, "quarantine", "silver")

    parser = add_command(
        subparsers, "quarantine-expire", _expire, "quarantine", "audit"
    )
    parser.add_argument("--keep-days", type=int, default=quarantine.RETENTION_DAYS)

    add_command(subparsers, "silver-repair", _repair, "lake")
    add_command(subparsers, "silver-restate", _restate, "lake")
    add_command(subparsers, "silver-upgrade", _upgrade, "silver")

    parser = add_command(subparsers, "migrate", _migrate, "lake", "target")
    parser.add_argument("--target-format", choices=FORMATS, required=True)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of Bronze's or Silver's past load days."""
    cutoff_date = args.before or datetime.now(UTC).date() - timedelta(days=1)
    table = bronze_table(spark, args.table_path, args.table_format).required()
    compact(table, F.col("ingest_date") < cutoff_date, args.sort_by)


def _reparse(spark: SparkSession, args: Namespace) -> None:
    """Read Bronze's raw payloads under the evolved schema into a table of their own."""
    payloads.reparse(
        get_layer_table(spark, args, "bronze").required().read(), args.target_path
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Turn Silver back into keyed JSON messages, in a new folder or on a broker."""
    events_df = get_layer_table(spark, args, "silver").required().read()
    if args.messages_path:
        payloads.export(events_df, args.messages_path)
    else:
        publish(
            payloads.build_event_messages(events_df),
            args.bootstrap_servers,
            require_topic_name(args),
        )


def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Rewrite Quarantine with one row per message."""
    quarantine.deduplicate_quarantine(
        get_layer_table(spark, args, "quarantine").required()
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages and merge the rescued events into Silver."""
    rejected_df = get_layer_table(spark, args, "quarantine").required().read()
    outcomes_df = replay(rejected_df, get_layer_table(spark, args, "silver").required())
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Remove old rows from Quarantine and record how many in an audit table."""
    table = get_layer_table(spark, args, "quarantine").required()
    audit_table = quarantine.expiry_audit_table(spark, args.audit_path)
    quarantine.expire(table, audit_table, datetime.now(UTC), args.keep_days)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move Silver's bad and doubled rows to Quarantine, and refresh Gold if the rest is valid."""
    lake = get_lake(spark, args)
    lake.silver.required()
    report = repair_silver(lake).report
    if not report.passed:
        raise ValidationError(report)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Fill Silver's missing numbers from the raw payloads, and rebuild Gold."""
    lake = get_lake(spark, args)
    lake.silver.required()
    restate(lake)


def _upgrade(spark: SparkSession, args: Namespace) -> None:
    """Store event_time on the Silver rows that were written without it."""
    backfill_event_time(get_layer_table(spark, args, "silver").required())


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy Bronze, Silver and Quarantine into a new lake of another format, and compare them."""
    lake = get_lake(spark, args)
    source_tables = (lake.bronze.required(), lake.silver, lake.quarantine)
    target = Lake.under(spark, args.target_path, args.target_format)
    migrate(*(table.read_evolved() for table in source_tables), target)
