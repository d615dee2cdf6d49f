"""Shared CLI arguments and helpers that resolve them to tables, streams and triggers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from assayline.sources import lake
from assayline.sources.table import FORMATS, Table
from assayline.sources.topic import read_kafka_stream, read_folder_stream
from assayline.streaming.runner import AVAILABLE_NOW

# Table factory for each ``--<name>-path`` argument.
_TABLE_FACTORIES = {
    "bronze": lake.bronze_table,
    "silver": lake.silver_table,
    "quarantine": lake.quarantine_table,
    "gold-sales": lake.sales_table,
    "gold-funnel": lake.funnel_table,
}
_PATHS_WITH_FORMAT = {*_TABLE_FACTORIES, "lake", "table", "source"}


class Subparsers(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **options) -> ArgumentParser: ...


class UsageError(ValueError):
    """Raised for an invalid combination of otherwise valid arguments."""


def add_command(
    subparsers: Subparsers, name: str, handler: Callable, *path_names: str
) -> ArgumentParser:
    """Add a subcommand with a required ``--<name>-path`` argument for each of ``path_names``.

    The docstring of ``handler`` is used as the subcommand's help text.
    """
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for path_name in path_names:
        parser.add_argument(f"--{path_name}-path", required=True, metavar="PATH")
    if _PATHS_WITH_FORMAT.intersection(path_names):
        parser.add_argument("--table-format", choices=FORMATS, default=FORMATS[0])
    return parser


def get_layer_table(spark: SparkSession, args: Namespace, name: str) -> Table:
    """Return the table at ``--<name>-path``."""
    return _TABLE_FACTORIES[name](
        spark, getattr(args, f"{name}_path".replace("-", "_")), args.table_format
    )


def get_lake(spark: SparkSession, args: Namespace) -> lake.Lake:
    """Return the lake rooted at ``--lake-path``."""
    return lake.Lake.under(spark, args.lake_path, args.table_format)


def add_topic_args(parser: ArgumentParser, required: bool = True) -> None:
    """Add arguments that select a topic on a Kafka broker or in a message folder."""
    location_group = parser.add_mutually_exclusive_group(required=required)
    location_group.add_argument(
        "--bootstrap-servers", metavar="HOSTS", help="a Kafka broker"
    )
    location_group.add_argument(
        "--messages-path", metavar="PATH", help="a folder in place of a broker"
    )
    parser.add_argument("--topic", help="the topic's name; optional for a folder")


def add_topic_source_args(parser: ArgumentParser, required: bool = True) -> None:
    """Add the topic arguments plus a batch size limit, for commands that consume the topic."""
    add_topic_args(parser, required)
    parser.add_argument(
        "--max-messages-per-batch",
        type=int,
        metavar="N",
        help="take a broker's backlog in parts",
    )


def require_topic_name(args: Namespace) -> str:
    """Return the topic name, or raise ``UsageError`` if ``--topic`` is missing."""
    if not args.topic:
        raise UsageError("--topic is required here")
    return args.topic


def read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the message stream configured by the ``add_topic_source_args`` arguments."""
    if args.messages_path:
        return read_folder_stream(spark, args.messages_path, args.topic)
    servers = args.bootstrap_servers
    return read_kafka_stream(
        spark, servers, require_topic_name(args), args.max_messages_per_batch
    )


def add_quarantine_once_arg(parser: ArgumentParser) -> None:
    """Add the flag that limits Quarantine to one row per message."""
    parser.add_argument(
        "--quarantine-once",
        action="store_true",
        help="skip rejects that Quarantine already holds",
    )


def add_trigger_args(parser: ArgumentParser, default_seconds: int) -> None:
    """Add the streaming trigger and progress logging arguments."""
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=default_seconds,
        help="the time between micro-batches (default %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="drain the source, then exit"
    )
    parser.add_argument(
        "--progress-path", metavar="PATH", help="log each micro-batch here"
    )


def trigger(args: Namespace) -> float | None:
    """Return the trigger interval in seconds, or ``AVAILABLE_NOW`` if ``--once`` is set."""
    return AVAILABLE_NOW if args.once else args.trigger_seconds
