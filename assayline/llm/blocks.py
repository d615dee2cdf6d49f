"""Shuffle billions of small records into buckets by batching many records per Spark row.

Shuffling one row per word takes more time and space than shuffling the source text. Instead, each
task serializes its records for a bucket into a block (a small Parquet file or Arrow IPC stream in
a binary column), and Spark groups the blocks. Callers choose the bucket count so that each bucket
fits in a single task.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from assayline.llm.arrays import find_run_starts, stable_argsort

BLOCK_SCHEMA = "bucket long, kind string, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "kind": pa.string(), "block": pa.binary()}
)
_PARQUET_MAGIC = b"PAR1"

# Maximum blocks a task emits per batch, so blocks stay large enough to amortize their overhead.
FAN_OUT = 512

# The records shuffled to a bucket, as one table per record kind.
type Received = dict[str, pa.Table]


def pack(records: pa.Table, delta_columns: Collection[str] = ()) -> bytes:
    """Serialize records as compressed Parquet, delta-encoding the integer ``delta_columns``."""
    encodings = {
        field.name: (
            "DELTA_BINARY_PACKED"
            if field.name in delta_columns
            else "BYTE_STREAM_SPLIT"
        )
        for field in records.schema
        if pa.types.is_integer(field.type) or pa.types.is_floating(field.type)
    } | {
        field.name: "DELTA_LENGTH_BYTE_ARRAY"
        for field in records.schema
        if pa.types.is_binary(field.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def pack_uncompressed(records: pa.Table) -> bytes:
    """Serialize records as an uncompressed Arrow IPC stream, which is far faster than ``pack``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def unpack(block: pa.Scalar) -> pa.Table:
    """Deserialize a Parquet or Arrow IPC block into a table of records."""
    data = block.as_buffer()
    if data[:4].to_pybytes() != _PARQUET_MAGIC:
        return pa.ipc.open_stream(data).read_all()
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def build_block_table(*rows: tuple[int, str, bytes]) -> pa.Table:
    """Build an Arrow table matching ``BLOCK_SCHEMA`` from ``(bucket, kind, block)`` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(_BLOCK_ARROW_SCHEMA.names, row)) for row in rows], _BLOCK_ARROW_SCHEMA
    )


def concat_and_promote(tables: list[pa.Table]) -> pa.Table:
    """Concatenate tables and combine their chunks, promoting each column to its widest type."""
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def sum_by_key(records: pa.Table, keys: list[str]) -> pa.Table:
    """Group records by ``keys`` and sum the remaining columns."""
    sum_columns = [name for name in records.column_names if name not in keys]
    sums = records.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in sum_columns]
    )
    return sums.select(
        [*keys, *(f"{name}_sum" for name in sum_columns)]
    ).rename_columns(keys + sum_columns)


@dataclass(frozen=True)
class Buckets:
    """Partitions records into buckets numbered 0 to ``count - 1``.

    When ``count`` exceeds ``fan_out``, each block initially covers a range of buckets. It is then
    split in one extra shuffle stage for each additional factor of ``fan_out``.

    Set ``plain`` for high-entropy records that compress poorly. They are then compressed only in
    the extra stages, whose shuffle files share disk space with those of the final stage.
    """

    count: int
    fan_out: int = FAN_OUT
    plain: bool = False

    @classmethod
    def holding(
        cls, total_size: float, bucket_size: float, plain: bool = False
    ) -> "Buckets":
        """Create enough buckets to hold ``total_size`` at ``bucket_size`` per bucket."""
        return cls(max(1, ceil(total_size / bucket_size)), FAN_OUT, plain)

    def scatter(
        self,
        kind: str,
        records: pa.Table,
        keys: np.ndarray,
        delta_columns: Collection[str] = (),
    ) -> pa.Table:
        """Partition a task's records into blocks by ``keys % count``. Keys must be non-negative."""
        context = TaskContext.get()
        source_id = context.partitionId() if context else 0
        return self._split(
            source_id,
            kind,
            records,
            keys % self.count,
            self._widths()[0],
            delta_columns,
        )

    def gather(
        self,
        blocks: DataFrame,
        func: Callable[[int, Received], pa.Table],
        schema: str,
        bucketed_blocks: DataFrame | None = None,
        adding: Collection[str] = (),
    ) -> DataFrame:
        """Shuffle blocks to their buckets and apply ``func`` to each bucket's ID and records.

        ``blocks`` come from ``scatter``; ``bucketed_blocks`` each target a single bucket already.
        Intermediate stages pre-aggregate records by summing the ``adding`` columns and grouping
        by the rest, so a hot key does not reach its bucket once per task.
        """
        for width in self._widths()[1:]:
            blocks = _apply_per_bucket(
                blocks, self._splitter(width, adding), BLOCK_SCHEMA
            )
        if bucketed_blocks is not None:
            blocks = blocks.unionByName(bucketed_blocks)
        return _apply_per_bucket(blocks, func, schema)

    def _widths(self) -> list[int]:
        """Return the number of buckets a block covers at each shuffle stage."""
        num_stages = 1
        while self.fan_out**num_stages < self.count:
            num_stages += 1
        final_fan_out = ceil(self.count / self.fan_out ** (num_stages - 1))
        return [
            *(
                final_fan_out * self.fan_out**power
                for power in reversed(range(num_stages - 1))
            ),
            1,
        ]

    def _splitter(
        self, width: int, adding: Collection[str]
    ) -> Callable[[int, Received], pa.Table]:
        def repartition_records(bucket: int, kind: str, records: pa.Table) -> pa.Table:
            if adding:
                names = records.column_names
                records = sum_by_key(
                    records, [key for key in names if key not in adding]
                ).select(names)
            target_buckets = np.asarray(records["_to"])
            return self._split(
                bucket, kind, records.drop_columns("_to"), target_buckets, width
            )

        return lambda bucket, records_by_kind: pa.concat_tables(
            repartition_records(bucket, kind, records)
            for kind, records in records_by_kind.items()
        )

    def _split(
        self,
        source_id: int,
        kind: str,
        records: pa.Table,
        target_buckets: np.ndarray,
        width: int,
        delta_columns: Collection[str] = (),
    ) -> pa.Table:
        if width > 1:
            records = records.append_column("_to", pa.array(target_buckets))
        order = stable_argsort(target_buckets // width)
        records = records.take(order)
        base_buckets = target_buckets[order] // width * width
        starts = find_run_starts(base_buckets)
        rows = []
        for start, size in zip(
            starts.tolist(), np.diff(starts, append=len(target_buckets)).tolist()
        ):
            chunk = records.slice(start, size)
            base_bucket = int(base_buckets[start])
            block = (
                pack_uncompressed(chunk)
                if self.plain and width == 1
                else pack(chunk, delta_columns)
            )
            # Any bucket in the range can split the block, but task retries must pick the same one.
            rows.append(
                (
                    base_bucket + source_id % min(width, self.count - base_bucket),
                    kind,
                    block,
                )
            )
        return build_block_table(*rows)


def _apply_per_bucket(
    blocks: DataFrame, func: Callable[[int, Received], pa.Table], schema: str
) -> DataFrame:
    def process_bucket(rows: pa.Table) -> pa.Table:
        chunks_by_kind = {}
        incoming_blocks = zip(rows["kind"].to_pylist(), rows["block"])
        # Shuffle order is nondeterministic. Sort by content hash so retries produce the same rows.
        for kind, block in sorted(
            incoming_blocks, key=lambda row: xxh3_64_intdigest(row[1].as_buffer())
        ):
            chunks_by_kind.setdefault(kind, []).append(unpack(block))
        records_by_kind = {
            kind: concat_and_promote(chunks_by_kind.pop(kind))
            for kind in [*chunks_by_kind]
        }
        return func(rows["bucket"][0].as_py(), records_by_kind)

    return blocks.groupBy("bucket").applyInArrow(process_bucket, schema)
