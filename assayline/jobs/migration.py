"""Migrate tables from one lake to another, typically to change the file format."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assayline.session import run_concurrently
from assayline.sources.lake import Lake
from assayline.sources.table import Table

log = logging.getLogger(__name__)


class MigrationMismatchError(RuntimeError):
    """Raised when a target table's row count or checksum does not match its source."""


def migrate(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, target: Lake
) -> None:
    """Copy Bronze, Silver and Quarantine to ``target`` and verify each against its source.

    Non-empty target tables are verified but never modified, so an interrupted migration is safe
    to rerun. Gold is not copied because it can be rebuilt.
    """
    pairs = [
        (bronze, target.bronze),
        (silver, target.silver),
        (quarantine, target.quarantine),
    ]
    run_concurrently(target.spark, [partial(_copy_and_verify, *pair) for pair in pairs])


def _copy_and_verify(rows: DataFrame, table: Table) -> None:
    table = replace(table, schema=rows.schema)
    if not table.partitions():
        table.append(rows)
    expected = _checksum(rows)
    actual = _checksum(table.read())
    if actual != expected:
        raise MigrationMismatchError(
            f"{table.path} has {actual}, but its source has {expected}."
        )
    log.info("%s holds the %d rows of its source", table.path, actual.rows)


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and the exact sum of row hashes, without shuffling the rows."""
    # xxhash64 skips nulls, so include null flags to detect a value that moved to a null column.
    null_flags = [rows[name].isNull() for name in rows.columns]
    row_hash = F.xxhash64(*rows.columns, *null_flags).cast("decimal(38,0)")
    return rows.agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    ).first()
