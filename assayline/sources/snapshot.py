"""Read-only access to an event store: an export with a Parquet file per table, or a data lake."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assayline import schemas
from assayline.sources.lake import Lake
from assayline.sources.table import Table


class Snapshot:
    """Read-only view of the tables in ``folder``. Using a missing table raises an error.

    If a layer has no Parquet export, ``folder`` is treated as a lake root for that layer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._lake = Lake.under(spark, folder)

    @property
    def topic(self) -> Table:
        """Messages retained in the Kafka topic."""
        return self._table("topic_messages", schemas.MESSAGE_SCHEMA)

    @property
    def bronze(self) -> Table:
        """Rows that have been ingested but not yet processed."""
        return self._table("bronze_events", schemas.BRONZE_SCHEMA, self._lake.bronze)

    @property
    def silver(self) -> Table:
        """Silver rows written by previous runs."""
        return self._table("silver_history", schemas.SILVER_SCHEMA, self._lake.silver)

    @property
    def quarantine(self) -> Table:
        """Rows rejected by previous runs."""
        return self._table(
            "quarantine_history", schemas.QUARANTINE, self._lake.quarantine
        )

    @property
    def catalog(self) -> Table:
        """The product catalog that events are expected to reference."""
        return self._table("product_catalog", schemas.CATALOG_SCHEMA)

    def _table(
        self, name: str, schema: StructType, lake_table: Table | None = None
    ) -> Table:
        export_table = Table(self._spark, f"{self._folder}/{name}.parquet", schema)
        if lake_table and not export_table.exists() and lake_table.exists():
            return lake_table
        return export_table.required()
