"""Track streaming consumers so they read each row once, even when maintenance rewrites files.

A consumer registers with the table and skips files produced by later rewrites. This is safe
because a partition is not rewritten until every consumer has committed all of its files.
"""

import json
from collections.abc import Collection
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.skew import never_broadcast
from assayline.schemas import LONG, STRING, build_schema
from assayline.sources import storage
from assayline.sources.staging import list_pending_stages
from assayline.sources.table import Partition, Table, PendingRewriteError

_REWRITTEN_PREFIX = "rewritten"


def register_consumer(table: Table, checkpoint: str) -> Column:
    """Register the stream that uses ``checkpoint`` and return the file filter it must apply."""
    if list_pending_stages(table.spark, table.path):
        raise PendingRewriteError(
            f"Let the upkeep of {table.path} finish, or run it again."
        )
    id_path = f"{checkpoint}/follower_number"
    if not storage.read_text(table.spark, id_path):
        consumer_id = max(_list_consumer_ids(table), default=0) + 1
        entry_name = f"{consumer_id}-{sha256(checkpoint.encode()).hexdigest()[:16]}"
        checkpoint_uri = storage.qualify_path(table.spark, checkpoint)
        storage.write_text(
            table.spark, f"{_registry_path(table)}/{entry_name}", checkpoint_uri
        )
        storage.write_text(table.spark, id_path, str(consumer_id))
    return _is_new_to_consumer(
        int(storage.read_text(table.spark, id_path)), "_metadata.file_path"
    )


def get_rewritten_prefix(table: Table) -> str:
    """Return the name prefix that marks a file as already read by all current consumers."""
    return f"{_REWRITTEN_PREFIX}{max(_list_consumer_ids(table), default=0)}"


def get_unread_partitions(
    table: Table, partitions: Collection[Partition] | None = None
) -> set[Partition]:
    """Return the partitions with files that at least one consumer has not committed."""
    unread_partitions = set()
    for entry_name in storage.list_dir(table.spark, _registry_path(table)):
        checkpoint = storage.read_text(
            table.spark, f"{_registry_path(table)}/{entry_name}"
        )
        unread_partitions |= get_unread_partitions_for_consumer(
            table, checkpoint, partitions
        )
    return unread_partitions


def get_unread_partitions_for_consumer(
    table: Table, checkpoint: str, partitions: Collection[Partition] | None = None
) -> set[Partition]:
    """Return one consumer's unread partitions, or an empty set if its checkpoint is missing."""
    consumer_id = storage.read_text(table.spark, f"{checkpoint}/follower_number")
    if not consumer_id:
        return set()
    files_df = _normalize_file_paths(
        table.files(partitions).filter(_is_new_to_consumer(int(consumer_id), "path"))
    )
    committed_df = _normalize_file_paths(_read_committed_files(table.spark, checkpoint))
    uncommitted_df = files_df.join(never_broadcast(committed_df), "path", "left_anti")
    return {
        row[0]
        for row in uncommitted_df.select(table.partition_by[0]).distinct().collect()
    }


def _registry_path(table: Table) -> str:
    return f"{table.path.rstrip('/')}_followers"


def _list_consumer_ids(table: Table) -> list[int]:
    return [
        int(name.split("-")[0])
        for name in storage.list_dir(table.spark, _registry_path(table))
    ]


def _is_new_to_consumer(consumer_id: int, path_col: str) -> Column:
    max_id_at_rewrite = F.regexp_extract(
        path_col, f"/{_REWRITTEN_PREFIX}([0-9]+)-[^/]*$", 1
    ).try_cast("int")
    return F.zeroifnull(max_id_at_rewrite) < consumer_id


def _normalize_file_paths(files_df: DataFrame) -> DataFrame:
    """Trim ``path`` to its partition directory and file name, so equivalent table URIs match."""
    return files_df.withColumn("path", F.substring_index("path", "/", -2))


def _read_committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``path`` of every file in a committed batch from the stream's checkpoint logs."""
    source_log = Table(
        spark,
        f"{checkpoint}/sources/0",
        build_schema(path=STRING, batchId=LONG),
        format="json",
    )
    commits = [
        name
        for name in storage.list_dir(spark, f"{checkpoint}/commits")
        if name.isdigit()
    ]
    if not commits:
        return source_log.read([])
    offsets = storage.read_text(spark, f"{checkpoint}/offsets/{max(map(int, commits))}")
    return source_log.read().filter(
        F.col("batchId") <= json.loads(offsets.splitlines()[-1])["logOffset"]
    )
