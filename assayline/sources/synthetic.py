"""Synthetic e-commerce events for demos and load tests, with common data quality faults injected.

Values are derived by hashing the seed and the message's sequence number. The same seed therefore
produces the same messages on any cluster, and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.integers import floor_div
from assayline.functions.payload import event_json, message_key
from assayline.schemas import ADD_TO_CART, PAGE_VIEW, PURCHASE

# Value distributions for generated events. Ranges are inclusive.
EVENT_TYPE_PERCENT = {PAGE_VIEW: 70, ADD_TO_CART: 22, PURCHASE: 8}
CATEGORIES = ("electronics", "apparel", "home", "beauty", "sports", "books")
COUNTRIES = ("IN", "US", "GB", "DE", "AE", "SG")
DEVICES = ("mobile", "desktop", "tablet")
NUM_USERS = 5_000
PRODUCT_NUMBER_RANGE = (1_000, 1_999)
PRICE_CENTS_RANGE = (500, 50_000)
QUANTITY_RANGE = (1, 3)
# Each fault type affects 1% of events, with at most one fault per event.
FAULT_TYPES = ("unknown_type", "negative_price", "no_user")
UNKNOWN_TYPE = "unknown_action"
RESEND_PERCENT = 2

EVENTS_PER_SECOND = 20
TOPIC_PARTITIONS = 4


def generate_messages(
    spark: SparkSession,
    count: int,
    start: datetime,
    topic: str,
    *,
    rate: int = EVENTS_PER_SECOND,
    seed: int = 0,
    first_offset: int = 0,
) -> DataFrame:
    """Generate ``count`` rows in ``MESSAGE_SCHEMA``, timestamped at ``rate`` per second from ``start``."""
    return _TrafficGenerator(start, rate, seed).messages(
        spark.range(count), topic, first_offset
    )


def generate_stream(
    spark: SparkSession,
    start: datetime,
    topic: str,
    *,
    rate: int = EVENTS_PER_SECOND,
    seed: int = 0,
    first_offset: int = 0,
) -> DataFrame:
    """Stream the same messages as ``generate_messages``, unbounded, at ``rate`` per second."""
    ids_df = spark.readStream.load(format="rate", rowsPerSecond=rate).selectExpr(
        "value AS id"
    )
    return _TrafficGenerator(start, rate, seed).messages(ids_df, topic, first_offset)


@dataclass(frozen=True)
class _TrafficGenerator:
    start: datetime
    rate: int
    seed: int

    def messages(self, ids_df: DataFrame, topic: str, first_offset: int) -> DataFrame:
        """Generate one message per ``id``, assigning topic partitions round-robin."""
        seq_num = F.col("id")
        return (
            ids_df.withColumn("event", self._event_number(seq_num))
            .withColumns(self._event_columns(F.col("event")))
            .select(
                message_key().cast("binary").alias("msg_key"),
                event_json().cast("binary").alias("msg_value"),
                F.lit(topic).alias("topic"),
                (seq_num % TOPIC_PARTITIONS).cast("int").alias("msg_partition"),
                (first_offset + floor_div(seq_num, TOPIC_PARTITIONS)).alias(
                    "msg_offset"
                ),
                F.timestamp_millis(self._sent_ms(seq_num)).alias("msg_timestamp"),
                F.lit(0).alias("msg_timestamp_type"),
            )
        )

    def _event_number(self, seq_num: Column) -> Column:
        """Map a message's sequence number to an event number, injecting duplicates.

        A resend duplicates the previous message in its partition, unless that message was also
        sampled as a resend.
        """
        prev_seq_num = seq_num - TOPIC_PARTITIONS
        is_resend = self._draw("resend", seq_num, 1, 100) <= RESEND_PERCENT
        prev_is_resend = self._draw("resend", prev_seq_num, 1, 100) <= RESEND_PERCENT
        return F.when(
            is_resend & ~prev_is_resend & (prev_seq_num >= 0), prev_seq_num
        ).otherwise(seq_num)

    def _event_columns(self, event_num: Column) -> dict[str, Column]:
        # Sample users within each partition to simulate Kafka's key-based partitioning.
        user_index = self._draw("user", event_num, 0, NUM_USERS // TOPIC_PARTITIONS - 1)
        user_num = user_index * TOPIC_PARTITIONS + event_num % TOPIC_PARTITIONS + 1
        weighted_types = [
            name for name, percent in EVENT_TYPE_PERCENT.items() for _ in range(percent)
        ]
        event_type = self._pick("type", event_num, weighted_types)
        price = self._draw("price", event_num, *PRICE_CENTS_RANGE) / 100
        fault = self._pick("fault", event_num, FAULT_TYPES, out_of=100)
        return {
            "event_id": F.regexp_replace(
                self._hex("event", event_num),
                "(.{8})(.{4})(.{4})(.{4})(.{12})",
                "$1-$2-$3-$4-$5",
            ),
            "event_type": F.when(fault == "unknown_type", UNKNOWN_TYPE).otherwise(
                event_type
            ),
            "user_id": F.when(fault == "no_user", None).otherwise(
                F.concat(F.lit("u_"), user_num)
            ),
            "session_id": F.concat(
                F.lit("s_"), F.substring(self._hex("session", user_num), 1, 12)
            ),
            "product_id": F.concat(
                F.lit("p_"), self._draw("product", event_num, *PRODUCT_NUMBER_RANGE)
            ),
            "category": self._pick("category", event_num, CATEGORIES),
            "price": F.when(fault == "negative_price", -price).otherwise(price),
            "quantity": self._draw("quantity", event_num, *QUANTITY_RANGE),
            "country": self._pick("country", event_num, COUNTRIES),
            "device": self._pick("device", event_num, DEVICES),
            "event_ts": self._sent_ms(event_num),
        }

    def _draw(self, salt: str, key: Column, low: int, high: int) -> Column:
        return low + F.pmod(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), key), F.lit(high - low + 1)
        )

    def _pick(
        self, salt: str, key: Column, choices: Sequence, out_of: int = 0
    ) -> Column:
        """Sample uniformly from ``choices``.

        If ``out_of`` is set, each choice has probability ``1 / out_of`` and the remainder is null.
        """
        index = self._draw(salt, key, 0, (out_of or len(choices)) - 1)
        return F.get(F.lit(list(choices)), index.cast("int"))

    def _hex(self, salt: str, key: Column) -> Column:
        return F.md5(F.concat(F.lit(f"{self.seed}:{salt}:"), key))

    def _sent_ms(self, seq_num: Column) -> Column:
        return int(self.start.timestamp() * 1000) + floor_div(seq_num * 1000, self.rate)
