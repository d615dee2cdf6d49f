"""A file-based table, defined by a path, schema and partition columns, with read and write methods.

Tables are plain partitioned directories that any reader can open. Streams write to them through
``foreachBatch`` and never through Spark's file sink, whose metadata log would hide rows that a
batch job adds to the same directory. A table supports only one writing job at a time.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from secrets import randbits

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.schemas import BINARY, LONG, STRING, TIMESTAMP, build_schema
from assayline.sources import storage
from assayline.sources.staging import list_pending_stages

# A value of a table's first partition column, or its string form in a directory name.
type Partition = date | int | str | None

# The directory name under which Spark stores a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FORMATS = ("parquet", "orc")

# The schema of Spark's binary file source.
_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)

# On event data, this halves the file size compared with Spark's default codec, at the same speed.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Names the temporary directory for a write's committed task output. By default all writes share
# one, so a write would commit the leftover output of a killed job along with its own.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Spark would otherwise skip a file that is over a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class PendingRewriteError(RuntimeError):
    """Raised instead of writing rows that a pending rewrite of the table would discard."""


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Writes return the number of rows written.

    With ``rebalance``, rows are rebalanced by the partition columns before a write. This costs a
    shuffle but suits sparse data, where each task would otherwise write a small file per partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(self.spark, self.path)

    def required(self) -> "Table":
        """Return this table, or raise if it is missing, so a wrong path is not read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self

    def partitions(self) -> list[str]:
        """List the values of the first partition column, as they appear in directory names."""
        prefix = f"{self.partition_by[0]}="
        names = storage.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table with its declared schema. Return an empty DataFrame if it is missing.

        ``partitions`` are values of the first partition column. Only their directories are listed.
        """
        paths = self._paths(partitions)
        if not paths:
            return self._no_rows()
        return self._reader().schema(self.schema).load(paths).select(*self.schema.names)

    def evolved(self, partitions: Collection[Partition] | None = None) -> "Table":
        """Return this table with any extra columns in its data files merged into the schema."""
        if self.files(partitions).isEmpty():
            return self
        merged_schema = (
            self._reader()
            .option("mergeSchema", "true")
            .load(self._paths(partitions))
            .schema
        )
        new_fields = [
            field for field in merged_schema if field.name not in self.schema.names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def read_evolved(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table with its merged schema. Columns added later are null in older rows."""
        return self.evolved(partitions).read(partitions)

    def files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return one row per data file, with its partition values, ``path`` and ``length``."""
        partition_schema = StructType([self.schema[name] for name in self.partition_by])
        listing = replace(
            self,
            schema=build_schema(_BINARY_FILE_SCHEMA, partition_schema),
            format="binaryFile",
        )
        if self.partition_by and not self.partitions():
            partitions = []
        return listing.read(partitions).select(*self.partition_by, "path", "length")

    def stream(self, **options) -> DataFrame:
        """Read the table's existing and new files as a stream with the given source options.

        Without a limit such as ``maxBytesPerTrigger``, a micro-batch reads all new files.
        """
        if storage.is_file(self.spark, self.path):
            return self._stream(_to_glob_pattern(self.path), **options)
        if not self.exists():
            storage.make_folder(self.spark, self.path)
        return self._stream(self.path, **options)

    def stream_partition(self, value: Partition) -> DataFrame:
        """Read one partition as a stream. A checkpoint can be reused across partitions."""
        return self._stream(_to_glob_pattern(self._folder(value)), basePath=self.path)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, creating the table if it is missing. New columns are allowed."""
        self._refuse_if_being_replaced(rows)
        return self.save(rows, "append")

    def append_to_partition(self, value: Partition, rows: DataFrame) -> int:
        """Append rows that all belong to one partition. Partitions can be written concurrently."""
        self._refuse_if_being_replaced(rows)
        return self._save_in_partition(value, rows, "append")

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table, including its schema, with ``rows``."""
        self._refuse_if_being_replaced()
        return self.save(rows, "overwrite")

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows``. This is idempotent."""
        self._refuse_if_being_replaced(rows)
        return self.save(rows, "overwrite", scope="dynamic")

    def empty_partition(self, value: Partition) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""
        self._refuse_if_being_replaced()
        self._save_in_partition(value, self._no_rows(), "overwrite")

    def save(
        self, rows: DataFrame, mode: str, scope: str = "static", prefix: str = "part"
    ) -> int:
        """Write ``rows`` without checking for pending rewrites. All other write methods use this.

        ``scope`` is Spark's partition overwrite mode, and ``prefix`` is the file name prefix.
        """
        if self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        options = {
            **_COMPRESSION_OPTIONS,
            _ATTEMPT_ID_KEY: randbits(31),
            "mapreduce.output.basename": prefix,
            "partitionOverwriteMode": scope,
        }
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        rows.write.save(
            self.path, self.format, mode, list(self.partition_by), **options
        )
        return observation.get["rows"]

    def _save_in_partition(self, value: Partition, rows: DataFrame, mode: str) -> int:
        partition_column, *subpartition_columns = self.partition_by
        partition_table = replace(
            self, path=self._folder(value), partition_by=tuple(subpartition_columns)
        )
        return partition_table.save(rows.drop(partition_column), mode)

    def _refuse_if_being_replaced(self, rows: DataFrame | None = None) -> None:
        """Raise if a pending rewrite covers a partition of ``rows`` (any partition if omitted)."""
        for stage in list_pending_stages(self.spark, self.path):
            if (
                stage.whole
                or rows is None
                or replace(self, path=stage.path)._covers_any(rows)
            ):
                raise PendingRewriteError(
                    f"Let the upkeep of {self.path} finish, or run it again."
                )

    def _covers_any(self, rows: DataFrame) -> bool:
        partition_value = F.coalesce(
            F.col(self.partition_by[0]).cast("string"), F.lit(_NULL_PARTITION)
        )
        return not rows.filter(partition_value.isin(self.partitions())).isEmpty()

    def _folder(self, value: Partition) -> str:
        return f"{self.path}/{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"

    def _paths(self, partitions: Collection[Partition] | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        partition_paths = sorted(set(map(self._folder, partitions)))
        return [path for path in partition_paths if storage.exists(self.spark, path)]

    def _stream(self, path: str, **options) -> DataFrame:
        # Micro-batches put partition columns last, even if the directory was empty at startup.
        fields = sorted(self.schema, key=lambda field: field.name in self.partition_by)
        reader = self.spark.readStream.format(self.format).schema(StructType(fields))
        source_options = {
            name: value for name, value in options.items() if value is not None
        }
        return reader.load(path, **_NO_FILE_AGE_LIMIT_OPTIONS, **source_options).select(
            *self.schema.names
        )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.format)
        return reader.option("basePath", self.path) if self.partition_by else reader

    def _no_rows(self) -> DataFrame:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*columns).limit(0)


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching only ``path``. File streams treat a plain path as the table root."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
