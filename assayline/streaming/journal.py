"""Table-backed streaming state, for results that must accept arbitrarily late events.

Without a watermark, Spark's state stores would grow unbounded and a hot key would overload a task.
A journal instead commits a summary of each micro-batch, bucketed by key hash, and later batches
read only the buckets for their own keys. The journal is stored in the checkpoint directory, so
the two are retained, or lost and rebuilt, together.

Commits are stored as segment directories with tiered compaction: every eighth commit is merged with
the previous seven, every 64th also with the previous seven compacted segments, and so on. The
active segments depend only on the commit count, so a retried batch just overwrites its own segment.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators import dedup
from assayline.operators.skew import never_broadcast
from assayline.schemas import LONG, build_schema
from assayline.sources import storage
from assayline.sources.scratch import cached
from assayline.sources.table import Table

FOLD_EVERY = 8
ROWS_PER_BUCKET = 1 << 17
# Limits the number of bucket IDs that a lookup collects to the driver.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Journal:
    """A log of entries keyed by ``keys``. Compaction applies ``combine``, which may merge them."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] = lambda entries: entries

    def file(
        self, entries: DataFrame, number: int, sources: Iterable[str] = ()
    ) -> None:
        """Write ``entries`` as commit ``number``, with the names of any ``sources`` it covers.

        Commit numbers start at 0 and must be consecutive. ``entries`` is evaluated twice.
        """
        segments_to_compact = set(self._folders(number)) - set(
            self._folders(number + 1)
        )
        row_count = entries.count() + sum(
            self._rows_in(segment) for segment in segments_to_compact
        )
        if segments_to_compact:
            segment_dfs = [
                self._table(segment, entries).read().drop("bucket")
                for segment in segments_to_compact
            ]
            entries = self.combine(reduce(DataFrame.unionByName, segment_dfs, entries))
        target = self._table(self._folders(number + 1)[0], entries)
        target.overwrite(
            entries.withColumn("bucket", self._bucket(_compute_num_buckets(row_count)))
        )
        all_sources = [*sources, *self._sources_in(segments_to_compact)]
        storage.write_text(
            self.spark, f"{target.path}/_sources", json.dumps(all_sources)
        )
        storage.write_text(self.spark, f"{target.path}/_rows", str(row_count))

    def find(self, wanted: DataFrame, num_commits: int) -> DataFrame:
        """Return all entries in the first ``num_commits`` commits for the keys in ``wanted``.

        ``wanted`` must have the same schema as the entries. Keys are matched by hash, so a rare
        hash collision also returns all entries of another key.
        """
        buckets_by_segment = {
            segment: _compute_num_buckets(self._rows_in(segment))
            for segment in self._folders(num_commits)
        }
        if not buckets_by_segment:
            return wanted.limit(0)
        bucket_sizes = dict(
            wanted.groupBy(self._bucket(max(buckets_by_segment.values())))
            .count()
            .collect()
        )
        segment_dfs = []
        for segment, num_buckets in buckets_by_segment.items():
            bucket_ids = {bucket % num_buckets for bucket in bucket_sizes}
            partition_filter = None if len(bucket_ids) == num_buckets else bucket_ids
            segment_dfs.append(
                self._table(segment, wanted).read(partition_filter).drop("bucket")
            )
        apply_join_hint = (
            F.broadcast
            if sum(bucket_sizes.values()) <= dedup.MAX_BROADCAST_KEYS
            else never_broadcast
        )
        key_hashes = apply_join_hint(
            wanted.select(F.xxhash64(*self.keys).alias("_wanted")).distinct()
        )
        join_condition = F.xxhash64(*self.keys) == F.col("_wanted")
        return reduce(DataFrame.unionByName, segment_dfs).join(
            key_hashes, join_condition, "left_semi"
        )

    def update(
        self, entries: DataFrame, number: int, on_update: Callable[[DataFrame], object]
    ) -> None:
        """Commit ``entries`` and call ``on_update`` with the combined state for their keys."""
        with cached(entries):
            self.file(entries, number)
            on_update(self.combine(entries.unionByName(self.find(entries, number))))

    def sources(self, num_commits: int) -> set[str]:
        """Return the names of the sources covered by the first ``num_commits`` commits."""
        return set(self._sources_in(self._folders(num_commits)))

    def _folders(self, num_commits: int) -> list[str]:
        """Return the paths of the active segments after ``num_commits`` commits, newest first."""
        segments = []
        for level in count():
            if not num_commits:
                return segments
            num_commits, num_segments = divmod(num_commits, FOLD_EVERY)
            segments += [
                f"{self.path}/{level}-{index}" for index in range(num_segments, 0, -1)
            ]

    def _table(self, segment: str, template_df: DataFrame) -> Table:
        return Table(
            self.spark,
            segment,
            build_schema(template_df.schema, bucket=LONG),
            ("bucket",),
            True,
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _rows_in(self, segment: str) -> int:
        """Return a segment's input row count, before any entries were combined."""
        return int(storage.read_text(self.spark, f"{segment}/_rows"))

    def _sources_in(self, segments: Iterable[str]) -> list[str]:
        manifests = (
            storage.read_text(self.spark, f"{segment}/_sources") for segment in segments
        )
        return [name for manifest in manifests for name in json.loads(manifest)]


def _compute_num_buckets(rows: int) -> int:
    """Return a power-of-two bucket count, so bucket IDs map to any smaller count by modulo."""
    return min(1 << (rows // ROWS_PER_BUCKET).bit_length(), MAX_BUCKETS)
