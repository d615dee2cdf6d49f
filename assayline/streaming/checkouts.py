"""Join add-to-cart events to purchases that follow within an hour, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.clock import HOUR_MS, has_event_time
from assayline.functions.integers import floor_div
from assayline.functions.measures import is_cart, is_purchase
from assayline.operators.skew import salted_join
from assayline.schemas import LONG, STRING, build_schema
from assayline.sources.scratch import cached
from assayline.sources.table import Table
from assayline.streaming.batches import batch_table, write_batch
from assayline.streaming.journal import Journal
from assayline.streaming.runner import start

CHECKOUT_WITHIN_MS = HOUR_MS

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]
_JOIN_KEYS = [*_SESSION_PRODUCT_KEYS, "hour"]


def checkouts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of cart-purchase pairs, partitioned by the batch that matched them."""
    schema = build_schema(
        cart_event_id=STRING,
        purchase_event_id=STRING,
        session_id=STRING,
        product_id=STRING,
        lag_ms=LONG,
    )
    return batch_table(spark, path, schema)


def match_new_checkouts(new_events: DataFrame, previous_events: DataFrame) -> DataFrame:
    """Pair cart events with purchases 0 to 60 minutes later, where at least one event is new.

    The join key is the session, product and hour, so a cart event is compared only with purchases
    in the same hour or the next. Hot keys are salted to handle skew.
    """
    events = new_events.selectExpr("*", "true AS is_new").unionByName(
        previous_events.selectExpr("*", "false AS is_new")
    )
    carts = events.filter(is_cart()).select(
        *_SESSION_PRODUCT_KEYS,
        F.explode(F.array("hour", F.col("hour") + 1)).alias("hour"),
        F.col("is_new").alias("cart_is_new"),
        F.col("event_id").alias("cart_event_id"),
        F.col("event_ts").alias("cart_ts"),
    )
    cart_is_new_values = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    purchases = events.filter(is_purchase()).select(
        *_JOIN_KEYS,
        F.explode(cart_is_new_values).alias("cart_is_new"),
        F.col("event_id").alias("purchase_event_id"),
        "event_ts",
    )
    lag_ms = F.col("event_ts") - F.col("cart_ts")
    return (
        salted_join(carts, purchases, [*_JOIN_KEYS, "cart_is_new"])
        .filter(lag_ms.between(0, CHECKOUT_WITHIN_MS))
        .select(
            "cart_event_id",
            "purchase_event_id",
            *_SESSION_PRODUCT_KEYS,
            lag_ms.alias("lag_ms"),
        )
    )


def start_checkouts(
    silver: DataFrame, checkouts: Table, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a query that appends each pair once, as soon as both of its events have arrived."""
    journal = Journal(checkouts.spark, f"{checkpoint}/steps", _JOIN_KEYS)
    candidate_hours = F.array(
        "hour", F.col("hour") + F.when(is_cart(), 1).otherwise(-1)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            journal.file(batch, batch_id)
            lookup_keys = batch.withColumn("hour", F.explode(candidate_hours))
            with cached(journal.find(lookup_keys, batch_id)) as previous_events:
                write_batch(
                    checkouts, match_new_checkouts(batch, previous_events), batch_id
                )

    hour = floor_div(F.col("event_ts"), CHECKOUT_WITHIN_MS).alias("hour")
    events = (
        silver.filter((is_cart() | is_purchase()) & has_event_time())
        .dropna(subset=_SESSION_PRODUCT_KEYS)
        .select(*_SESSION_PRODUCT_KEYS, hour, "event_id", "event_type", "event_ts")
    )
    return start(events, process_batch, checkpoint, trigger_seconds)
