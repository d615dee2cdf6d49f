"""Table definitions for each data lake layer and their default paths under a root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from assayline import schemas
from assayline.sources.table import Table


def bronze_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the Bronze table: one row per ingested message, partitioned by ingest date."""
    return Table(
        spark, path, schemas.BRONZE_SCHEMA, ("ingest_date",), format=table_format
    )


def silver_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the Silver table: valid, deduplicated events, partitioned by ingest date."""
    return Table(
        spark, path, schemas.SILVER_SCHEMA, ("ingest_date",), format=table_format
    )


def quarantine_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the table of rejected rows, reasons and raw payloads, partitioned by quarantine month."""
    schema = schemas.build_schema(schemas.QUARANTINE, quarantined_month=schemas.DATE)
    return Table(
        spark, path, schema, ("quarantined_month",), rebalance=True, format=table_format
    )


def sales_table(spark: SparkSession, path: str, table_format: str = "parquet") -> Table:
    """Return the Gold table of daily sales per category, partitioned by event date."""
    return Table(
        spark, path, schemas.GOLD_SALES_SCHEMA, ("event_date",), format=table_format
    )


def funnel_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the Gold table of funnel metrics per event date."""
    # ORC's hybrid Julian/Gregorian calendar skips ten days in 1582, where a bad timestamp can fall.
    # Partitioning by date stores the value in the directory name, which preserves those dates.
    partition_by = ("event_date",) if table_format == "orc" else ()
    return Table(
        spark,
        path,
        schemas.GOLD_FUNNEL_SCHEMA,
        partition_by,
        rebalance=True,
        format=table_format,
    )


def reach_table(spark: SparkSession, path: str) -> Table:
    """Return the reach table: an HLL sketch of users per event date and category."""
    return Table(spark, path, schemas.REACH_SCHEMA, rebalance=True)


@dataclass(frozen=True)
class Lake:
    """The tables and streaming checkpoint directory of an event store."""

    bronze: Table
    silver: Table
    quarantine: Table
    sales: Table
    funnel: Table
    checkpoints: str

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, table_format: str = "parquet"
    ) -> "Lake":
        """Build the default layout under ``root``. Use ``dataclasses.replace`` to override a table."""
        return cls(
            bronze=bronze_table(spark, f"{root}/bronze", table_format),
            silver=silver_table(spark, f"{root}/silver", table_format),
            quarantine=quarantine_table(spark, f"{root}/quarantine", table_format),
            sales=sales_table(spark, f"{root}/gold/sales", table_format),
            funnel=funnel_table(spark, f"{root}/gold/funnel", table_format),
            checkpoints=f"{root}/checkpoints",
        )

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the tables."""
        return self.bronze.spark
