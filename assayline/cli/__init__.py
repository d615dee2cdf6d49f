"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from assayline.cli import layers, maintenance, tools
from assayline.cli.arguments import UsageError
from assayline.jobs.validation import ValidationError
from assayline.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="assayline", description="Jobs of a shop's event store."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (layers, maintenance, tools):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if validation fails, so schedulers can stop."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assayline").setLevel(logging.INFO)
    try:
        args.run(build_session(f"assayline {args.command}"), args)
    except UsageError as error:
        parser.error(str(error))
    except ValidationError as validation_error:
        log.error(
            "Stopped by failed checks: %s", ", ".join(validation_error.report.failed)
        )
        return 1
    return 0
