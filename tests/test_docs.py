"""Tests that every named query and CLI command is documented."""

import re
from pathlib import Path

from assayline.cli import build_parser
from assayline.plans.catalog import named_queries

ROOT = Path(__file__).parent.parent


def read_documented_names(doc_path: str) -> set[str]:
    return set(
        re.findall(r"^\| `([\w-]+)` \|", (ROOT / doc_path).read_text(), re.MULTILINE)
    )


def test_every_query_is_documented():
    assert read_documented_names("docs/queries.md") == set(named_queries())


def test_every_command_is_documented():
    commands = set(
        re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    )
    assert "ingest" in commands and commands <= read_documented_names("README.md")
