"""Helpers for building small test datasets. All events are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline import schemas

START = datetime(2025, 1, 6, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)
DAY_ONE = START.date()


def epoch_ms_after_start(**timedelta_kwargs: float) -> int:
    """Return ``START`` plus the given duration, in epoch milliseconds."""
    return START_MS + timedelta(**timedelta_kwargs) // timedelta(milliseconds=1)


def event(event_id: str | None = "e", offset: int | None = 0, **changes) -> dict:
    """Build a valid event row with the columns of every layer, applying ``changes`` as overrides."""
    return {
        "event_id": event_id,
        "event_type": "purchase",
        "user_id": "u",
        "session_id": "s",
        "product_id": "p",
        "category": "garden",
        "price": 4.0,
        "quantity": 1,
        "country": "FR",
        "device": "mobile",
        "event_ts": START_MS,
        "event_raw": "{}",
        "kafka_ingest_ts": START,
        "kafka_partition": 0,
        "kafka_offset": offset,
        "bronze_load_ts": START,
        "ingest_date": DAY_ONE,
        "silver_load_ts": START,
        "_reject_reasons": ["missing_user_id"],
        "_is_valid": False,
        "quarantined_ts": START,
    } | changes


def make_message(
    value: bytes | str | None, offset: int, partition: int = 0, topic: str = "t"
) -> dict:
    """Build a broker message row, encoding string values as UTF-8."""
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": START,
        "msg_timestamp_type": 0,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, keeping only the columns in ``schema``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema=schemas.BRONZE_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, keeping only the columns in ``schema``."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` into a sorted list: values for one column, tuples for multiple columns."""
    rows = [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]
    try:
        return sorted(rows)
    except TypeError:
        return sorted(rows, key=repr)
