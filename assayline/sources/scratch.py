"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assayline.sources.storage import ManagedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assayline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = ManagedFolder(spark, _get_scratch_root(spark), prefix)
    folder.remove_on_exit()
    return folder


def materialize(frame: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning
    and accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'step')).path}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context and unpersist it on exit.

    Partitions lost with an executor are recomputed. Unlike ``materialize``, this leaves no files
    behind, so it suits work repeated in every batch.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
