"""Helpers for running jobs against a snapshot in scratch storage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.jobs.quarantine import with_month
from assayline.operators.skew import never_broadcast
from assayline.sources.lake import Lake
from assayline.sources.scratch import create_scratch_folder
from assayline.sources.table import Table


def create_scratch_lake(
    spark: SparkSession,
    *,
    bronze: Table | None = None,
    silver: Table | None = None,
    quarantine: Table | None = None,
) -> Lake:
    """Create a lake in scratch storage containing only copies of the given tables."""
    lake = Lake.under(spark, create_scratch_folder(spark, "lake").path)
    if bronze:
        lake.bronze.append(bronze.read())
    if silver:
        lake.silver.append(silver.read())
    if quarantine:
        lake.quarantine.append(with_month(quarantine.read()))
    return lake


def allocate_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return an unused scratch path for each name."""
    root = create_scratch_folder(spark, "run").path
    return [f"{root}/{name}" for name in names]


def list_ingest_dates(bronze: DataFrame) -> list[date]:
    """Return the distinct ingest dates in ascending order."""
    return sorted(row[0] for row in bronze.select("ingest_date").distinct().collect())


def count_rows_by(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Count the rows for each value of ``key``, returning the counts in ``count_column``."""
    return df.groupBy(key).agg(F.count("*").alias(count_column))


def flag_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_new``, true for keys absent from ``existing_df``. Assumes unique keys in ``df``."""
    existing_keys = existing_df.select(*keys, F.lit(False).alias("is_new")).distinct()
    return df.join(never_broadcast(existing_keys), list(keys), "left").fillna(
        {"is_new": True}
    )
