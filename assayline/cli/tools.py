"""Development commands for generating synthetic events and querying a snapshot."""

from argparse import Namespace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from assayline.cli.arguments import (
    Subparsers,
    add_command,
    add_topic_args,
    require_topic_name,
)
from assayline.plans.catalog import named_queries
from assayline.sources import synthetic
from assayline.sources.scratch import create_scratch_folder
from assayline.sources.topic import message_table, publish
from assayline.streaming.runner import start, supervise


def register(subparsers: Subparsers) -> None:
    """Register the development subcommands."""
    parser = add_command(subparsers, "generate", _generate)
    add_topic_args(parser)
    parser.add_argument(
        "--count", type=int, help="send this many at once, not an endless stream"
    )
    parser.add_argument(
        "--rate", type=int, default=synthetic.EVENTS_PER_SECOND, help="per second"
    )
    parser.add_argument("--seed", type=int, help="default: a new one for each run")

    parser = add_command(subparsers, "query", _query, "snapshot")
    parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--output-path", metavar="PATH", help="write the result to a new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="else, how many rows to show"
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Send made-up shop events, with faults and re-sends, to a broker or a folder."""
    now = datetime.now(UTC)
    topic = require_topic_name(args)
    options = {
        "rate": args.rate,
        "seed": int(now.timestamp()) if args.seed is None else args.seed,
    }
    if args.messages_path:
        target = message_table(spark, args.messages_path)
        write_messages = target.append
        next_offset = target.read().select(F.max("msg_offset") + 1).first()[0]
        options["first_offset"] = next_offset or 0
    else:
        write_messages = partial(publish, servers=args.bootstrap_servers, topic=topic)

    if args.count is not None:
        write_messages(
            synthetic.generate_messages(spark, args.count, now, topic, **options)
        )
        return
    stream_df = synthetic.generate_stream(spark, now, topic, **options)
    checkpoint = create_scratch_folder(spark, "generate").path
    supervise(
        start(
            stream_df,
            lambda batch_df, _: write_messages(batch_df),
            checkpoint,
            trigger_seconds=1,
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a snapshot folder."""
    result_df = named_queries()[args.name](spark, args.snapshot_path)
    if args.output_path:
        result_df.write.parquet(args.output_path)
    else:
        result_df.show(args.rows, truncate=40)
