"""Compact the small files produced by streaming writes, without changing the data."""

import logging
from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.session import run_concurrently
from assayline.sources.followers import get_unread_partitions
from assayline.sources.rewrites import finish_pending_rewrites, rewrite_partitions
from assayline.sources.table import Partition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    by_partition = table.files().groupBy(*table.partition_by)
    return by_partition.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    table: Table,
    partition_filter: Column | None = None,
    sort_by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[Partition]:
    """Compact each partition that would fit in fewer files, and return those partitions.

    ``partition_filter`` is a predicate on the partition column; use it to exclude partitions that
    are still being written. ``sort_by`` sorts the rows within each new file, so filters on those
    columns can skip most of its pages.

    Files are coalesced without a shuffle. Each partition is rewritten independently, so an
    interrupted run keeps its progress. Streaming readers see compacted files as new input unless
    they are registered consumers. Partitions that a consumer has not read yet are deferred.
    """
    finish_pending_rewrites(table)
    stats_df = (
        get_partition_file_stats(table)
        if partition_filter is None
        else get_partition_file_stats(table).filter(partition_filter)
    )
    target_file_counts = {
        partition: ceil(total_bytes / target_bytes)
        for partition, file_count, total_bytes in stats_df.collect()
        if ceil(total_bytes / target_bytes) < file_count
    }
    for partition in get_unread_partitions(table, target_file_counts):
        log.warning("Partition %s of %s waits for a follower", partition, table.path)
        del target_file_counts[partition]
    evolved_table = table.evolved(target_file_counts)

    def compact_partition(partition: Partition) -> None:
        partition_df = evolved_table.read([partition]).coalesce(
            target_file_counts[partition]
        )
        rewrite_partitions(
            table, partition_df.sortWithinPartitions(*table.partition_by, *sort_by)
        )

    run_concurrently(
        table.spark,
        [partial(compact_partition, partition) for partition in target_file_counts],
    )
    log.info("Compacted %d partitions of %s", len(target_file_counts), table.path)
    return list(target_file_counts)
