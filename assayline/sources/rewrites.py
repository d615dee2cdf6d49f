"""Crash-safe table and partition overwrites.

New rows are first written to a staging directory next to the table. If the job fails, either the
old files are intact or a complete staged copy exists for ``finish_pending_rewrites`` to publish.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayline.session import run_concurrently
from assayline.sources.followers import get_rewritten_prefix, get_unread_partitions
from assayline.sources.staging import Stage, new_stage, list_pending_stages
from assayline.sources.table import Table


class UnreadRowsError(RuntimeError):
    """Raised when a rewrite would replace rows that a streaming consumer has not read yet."""


def rewrite_partitions(table: Table, df: DataFrame, *, whole: bool = False) -> int:
    """Overwrite the partitions present in ``df`` and return the number of rows written.

    If ``whole`` is true, overwrite the entire table. ``df`` may be derived from the table itself.
    """
    with new_stage(
        table.spark, table.path, whole, partial(_copy_staged_rows, table, df.schema)
    ) as stage:
        staging_table = replace(table, path=stage.path)
        row_count = staging_table.save(df, "append")
        if unread := get_unread_partitions(
            table, None if whole else staging_table.partitions()
        ):
            raise UnreadRowsError(
                f"Let the followers of {table.path} read {len(unread)} partitions."
            )
    return row_count


def finish_pending_rewrites(table: Table) -> None:
    """Publish data staged by interrupted rewrites. Call this before planning another rewrite."""
    for stage in list_pending_stages(table.spark, table.path):
        schema = replace(table, path=stage.path).evolved().schema
        stage.publish(partial(_copy_staged_rows, table, schema))


def overwrite_tables(outputs: Sequence[tuple[Table, DataFrame]]) -> list[int]:
    """Overwrite each table with its DataFrame and return the row counts.

    Existing data is replaced only after every DataFrame has been written.
    """
    with ExitStack() as stack:
        writes = []
        for table, df in outputs:
            finish_pending_rewrites(table)
            if table.exists():
                stage = new_stage(
                    table.spark,
                    table.path,
                    True,
                    partial(_copy_staged_rows, table, df.schema),
                )
                table = replace(table, path=stack.enter_context(stage).path)
            writes.append(partial(table.save, df, "append"))
        return run_concurrently(table.spark, writes)


def _copy_staged_rows(table: Table, schema: StructType, stage: Stage) -> None:
    staging_table = replace(table, path=stage.path, schema=schema)
    # Dynamic partition overwrite keeps the old files until the new ones are complete, but it
    # cannot drop a partition.
    all_partitions_staged = table.partition_by and set(table.partitions()) <= set(
        staging_table.partitions()
    )
    overwrite_mode = (
        "static" if stage.whole and not all_partitions_staged else "dynamic"
    )
    replace(table, rebalance=False).save(
        staging_table.read(), "overwrite", overwrite_mode, get_rewritten_prefix(table)
    )
