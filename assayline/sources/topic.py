"""Message topics, backed by Kafka or by a directory of Parquet files in the message schema.

Reading from or writing to Kafka requires Spark's Kafka connector on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.schemas import MESSAGE_SCHEMA
from assayline.sources.table import Table

# Maps each column of the message schema to its name in the Kafka connector.
_KAFKA_COLUMN_MAPPING = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_timestamp": "timestamp",
    "msg_timestamp_type": "timestampType",
}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message schema."""
    return records.select(
        *(
            F.col(source).alias(target)
            for target, source in _KAFKA_COLUMN_MAPPING.items()
        )
    )


def build_kafka_options(
    servers: str, topic: str, tasks: int, max_messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build the options to read a topic from its earliest offset, skipping expired offsets.

    Each batch is split into at least ``tasks`` even offset ranges to handle skew: a topic partition
    with a third of the traffic is read by a third of the tasks instead of a single task.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(tasks),
    }
    if max_messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_messages_per_batch)
    return options


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic in the message schema, with a task for each core of the cluster."""
    parallelism = spark.sparkContext.defaultParallelism
    options = build_kafka_options(servers, topic, parallelism, max_messages_per_batch)
    return from_kafka_records(spark.readStream.load(format="kafka", **options))


def read_folder_stream(
    spark: SparkSession, path: str, topic: str | None = None
) -> DataFrame:
    """Stream messages from a directory, oldest file first, skipping files deleted before a read."""
    messages = message_table(spark, path).stream(ignoreMissingFiles=True)
    return messages if topic is None else messages.filter(F.col("topic") == topic)


def message_table(spark: SparkSession, path: str) -> Table:
    """Return a file-based message table that can be used in place of a Kafka broker."""
    return Table(spark, path, MESSAGE_SCHEMA)


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish each row's ``msg_key`` and ``msg_value`` to Kafka with ``acks=all``."""
    records = messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "topic": topic}
    records.write.save(format="kafka", **options)
