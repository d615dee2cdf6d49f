"""Schema definitions for all tables.

All fields are intentionally nullable. A malformed record must be stored like any other and
checked later by the row-level validation rules, rather than fail its batch.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Valid event types, in funnel order.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, PURCHASE)

# The columns that uniquely identify a Kafka message.
KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` in the order given."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The JSON payload. ``event_ts`` is the producer's timestamp in epoch milliseconds.
EVENT_SCHEMA = build_schema(
    event_id=STRING,
    event_type=STRING,
    user_id=STRING,
    session_id=STRING,
    product_id=STRING,
    category=STRING,
    price=DOUBLE,
    quantity=INT,
    country=STRING,
    device=STRING,
    event_ts=LONG,
)

MESSAGE_SCHEMA = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    msg_timestamp_type=INT,
)

BRONZE_SCHEMA = build_schema(
    EVENT_SCHEMA,
    event_raw=STRING,
    kafka_ingest_ts=TIMESTAMP,
    kafka_partition=INT,
    kafka_offset=LONG,
    bronze_load_ts=TIMESTAMP,
    ingest_date=DATE,
)

SILVER_SCHEMA = build_schema(BRONZE_SCHEMA, silver_load_ts=TIMESTAMP)

QUARANTINE = build_schema(
    BRONZE_SCHEMA,
    _reject_reasons=ArrayType(STRING),
    _is_valid=BOOLEAN,
    quarantined_ts=TIMESTAMP,
)

GOLD_SALES_SCHEMA = build_schema(
    event_date=DATE,
    category=STRING,
    revenue=DOUBLE,
    orders=LONG,
    distinct_buyers=LONG,
    avg_order_value=DOUBLE,
)

GOLD_FUNNEL_SCHEMA = build_schema(
    event_date=DATE,
    page_views=LONG,
    add_to_carts=LONG,
    purchases=LONG,
    view_to_cart_rate=DOUBLE,
    cart_to_purchase_rate=DOUBLE,
    overall_conversion_rate=DOUBLE,
)

REACH_SCHEMA = build_schema(
    event_date=DATE, category=STRING, event_count=LONG, users=BINARY
)

CATALOG_SCHEMA = build_schema(
    product_id=STRING, title=STRING, category=STRING, list_price=DOUBLE
)
