"""Cart abandonment and purchase attribution reports.

Both are as-of joins. The two event types are sorted into one sequence per user and product, and
a running aggregate finds each row's nearest match, which avoids a many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import DAY_MS, has_event_time
from assayline.functions.measures import amount, is_cart, is_purchase, is_view
from assayline.operators.dedup import prefilter_by_batch_keys
from assayline.operators.ordered import add_running_aggregates

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def find_abandoned_carts(silver: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Return add-to-cart events whose user did not buy the product in the next ``within_ms``.

    A purchase in any session counts. Carts whose conversion window ends after the table's latest
    ``kafka_ingest_ts`` are excluded because they may still convert.
    """
    event_ts = F.col("event_ts")
    events = silver.filter(
        (is_cart() | is_purchase()) & F.col("product_id").isNotNull() & has_event_time()
    ).select(
        "event_id",
        *_USER_PRODUCT_KEYS,
        event_ts,
        amount().alias("cart_value"),
        is_cart().alias("is_cart"),
        F.when(is_purchase(), event_ts).alias("purchase"),
    )
    latest_first = [event_ts.desc(), "is_cart", "event_id"]
    with_next_purchase = add_running_aggregates(
        events, _USER_PRODUCT_KEYS, latest_first, {"purchase": F.min}
    )
    is_converted = (F.col("purchase_before") - event_ts <= within_ms).eqNullSafe(True)
    is_window_closed = (
        event_ts
        <= silver.select(F.unix_millis(F.max("kafka_ingest_ts")) - within_ms).scalar()
    )
    return with_next_purchase.filter(
        F.col("is_cart") & ~is_converted & is_window_closed
    ).select("event_id", *_USER_PRODUCT_KEYS, "event_ts", "cart_value")


def attribute_purchases(silver: DataFrame, within_ms: int = 7 * DAY_MS) -> DataFrame:
    """Attribute each purchase to the user's latest view of the product in the prior ``within_ms``.

    Timestamp ties go to the highest event id. The view columns are null if no view matches.
    """
    views_and_purchases = silver.filter((is_view() | is_purchase()) & has_event_time())
    purchases = views_and_purchases.filter(is_purchase())
    view_struct = F.when(is_view(), F.struct("event_ts", "event_id", "device"))
    events = (
        prefilter_by_batch_keys(
            views_and_purchases, purchases, _USER_PRODUCT_KEYS, purchases.count()
        )
        .filter(is_purchase() | F.col("product_id").isNotNull())
        .select(
            *_USER_PRODUCT_KEYS,
            "event_ts",
            F.when(is_purchase(), F.col("event_id")),
            view_struct,
        )
        .toDF(*_USER_PRODUCT_KEYS, "event_ts", "event_id", "view")
    )
    # Views have a null top-level event_id, so they sort before purchases with the same timestamp.
    with_last_view = add_running_aggregates(
        events,
        _USER_PRODUCT_KEYS,
        ["event_ts", "event_id", "view.event_id"],
        {"view": F.max},
    )

    lag_ms = F.col("event_ts") - F.col("view_before.event_ts")
    is_in_window = lag_ms <= within_ms
    return with_last_view.filter(F.col("view").isNull()).select(
        "event_id",
        *_USER_PRODUCT_KEYS,
        F.when(is_in_window, F.col("view_before.event_id")).alias("view_event_id"),
        F.when(is_in_window, F.col("view_before.device")).alias("view_device"),
        F.when(is_in_window, lag_ms).alias("lag_ms"),
    )
