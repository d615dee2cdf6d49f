"""Input normalization for document tables and checkpointing helpers for corpus operators."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.dedup import deduplicate_by_key
from assayline.operators.skew import lookup_join
from assayline.session import get_shuffle_partitions, temporary_settings
from assayline.sources.scratch import materialize, create_scratch_folder
from assayline.sources.storage import ManagedFolder

# A key is hot if it occurs at least CROWD_SAMPLE_HITS times in a sample of this fraction.
CROWD_SAMPLE = 0.01
CROWD_SAMPLE_HITS = 20
MAX_HOT_KEYS = 100_000

_TEXT_BYTES_PER_NARROW_FILE = 256 << 20
_WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    # Shuffle files are never read again once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PLAIN_FILE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# A checkpoint function: materializes a DataFrame and returns the materialized copy.
type Keep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ID, along with their count and total size in UTF-8 bytes.

    All operators apply the same input rules:

    - Null text is treated as empty. There is no length limit, and text is never truncated.
    - Rows with a null ``doc_id`` are dropped, since results cannot reference them.
    - Rows with the same ``doc_id`` are deduplicated, keeping the one whose text sorts highest.
    - Other columns never affect a result, regardless of their names or values. Operators that
      return documents pass these columns through unchanged.
    """

    rows: DataFrame
    documents: int
    bytes: int

    @classmethod
    def of(cls, docs: "DataFrame | Corpus") -> "Corpus":
        """Build a corpus from ``docs`` in one scan. Text is shuffled only if IDs are duplicated."""
        if isinstance(docs, Corpus):
            return docs
        _add_package_to_worker_path(docs.sparkSession)
        rows = docs.filter(F.col("doc_id").isNotNull())
        num_docs, total_bytes, max_rows_per_id = (
            rows.groupBy("doc_id")
            .agg(
                F.count("*").alias("copies"),
                F.max(F.octet_length("text")).alias("size"),
            )
            .agg(F.count("*"), F.sum("size"), F.max("copies"))
            .first()
        )
        if num_docs and max_rows_per_id > 1:
            nested_df = rows.select("doc_id", F.struct("*").alias("row"))
            order_by = [F.desc_nulls_last("row.text"), F.to_json("row")]
            rows = deduplicate_by_key(nested_df, ["doc_id"], order_by).select("row.*")
        return cls(rows, num_docs, total_bytes or 0)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, both non-null."""
        return self.rows.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce("text", F.lit("")).alias("text"),
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
        nested_df = self.rows.select("doc_id", F.struct("*").alias("row"))
        return lookup_join(
            nested_df, excluded_df.select("doc_id"), ["doc_id"], "left_anti"
        ).select("row.*")

    def in_few_files(self, checkpoint: Keep) -> Keep:
        """Wrap ``checkpoint`` to avoid small files for tables much smaller than the corpus text."""
        num_files = ceil(
            (self.bytes + 64 * self.documents + 1) / _TEXT_BYTES_PER_NARROW_FILE
        )
        if num_files >= get_shuffle_partitions(self.spark):
            return checkpoint
        return lambda frame: checkpoint(frame.repartition(num_files))


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so a checkout runs without being installed."""
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        package_root,
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def wide_row_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily size batches and files by bytes, since a single row can be large."""
    return temporary_settings(spark, _WIDE_ROW_SETTINGS)


def stored(
    frame: DataFrame, folder: ManagedFolder | None = None, plain: bool = False
) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint folder, so it survives executor loss.

    Set ``plain`` to write uncompressed files, which suits hashes and encoded tokens.
    """
    spark = frame.sparkSession
    with (
        wide_row_settings(spark),
        temporary_settings(spark, _PLAIN_FILE_SETTINGS if plain else {}),
    ):
        return materialize(frame, folder)


@contextmanager
def workspace(spark: SparkSession, plain: bool = False) -> Iterator[Keep]:
    """Yield a checkpoint function for intermediate tables, which are deleted on exit."""
    folder = create_scratch_folder(spark, "work")
    try:
        yield lambda frame: stored(
            frame, ManagedFolder(spark, folder.path, "step"), plain
        )
    finally:
        folder.remove()


def join_doc_results(rows: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` (at most one row per ``doc_id``) without sorting ``rows``."""
    return rows.join(results_df.hint("shuffle_hash"), "doc_id", "left")


def find_hot_keys(
    rows: DataFrame, extract_keys: Callable[[DataFrame], DataFrame], *aggregates: Column
) -> pa.Table:
    """Return the ``key`` values that would cause skew, each with a record count ``estimate``.

    ``extract_keys`` maps a sample of ``rows`` to one row per record. The output only selects
    between two exact strategies, so a misclassified key affects performance but not correctness.
    """
    with wide_row_settings(rows.sparkSession):
        return (
            extract_keys(rows.sample(CROWD_SAMPLE, seed=0))
            .groupBy("key")
            .agg((F.count("*") / CROWD_SAMPLE).alias("estimate"), *aggregates)
            .filter(F.col("estimate") >= CROWD_SAMPLE_HITS / CROWD_SAMPLE)
            .orderBy(F.desc("estimate"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
