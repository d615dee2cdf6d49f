"""Parsing of Kafka messages into Bronze rows, and reparsing of payloads for schema evolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions import payload
from assayline.functions.clock import utc_date
from assayline.schemas import (
    BRONZE_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    KAFKA_POSITION_COLUMNS,
    STRING,
)

_NUMERIC_FIELDS = [field.name for field in EVENT_SCHEMA if field.dataType != STRING]


def parse_events(rows: DataFrame, text: str = "event_raw") -> DataFrame:
    """Parse the JSON in column ``text`` and add the event fields as columns.

    A missing or mistyped field becomes null without affecting the others. If the text is not a
    complete JSON object, all fields are null. Valid payloads are parsed once with the typed
    schema. Only those that fail use the slower fallback, which validates each field separately.
    """
    untyped = F.struct(
        payload.parse_json_strict(
            F.col(text), payload.build_string_schema(*EVENT_SCHEMA.names)
        ).alias("texts"),
        payload.parse_tagged_fields(F.col(text), *_NUMERIC_FIELDS).alias("numbers"),
    )
    event = F.coalesce(
        payload.parse_json_strict(F.col(text), EVENT_SCHEMA),
        payload.evaluate_once(untyped, _extract_typed_fields),
    )
    event_cols = {name: F.col("_event")[name] for name in EVENT_SCHEMA.names}
    return rows.withColumn("_event", event).withColumns(event_cols).drop("_event")


def _extract_typed_fields(untyped: Column) -> Column:
    def extract_field(name: str) -> Column:
        data_type = EVENT_SCHEMA[name].dataType
        value = untyped["texts" if data_type == STRING else "numbers"][name]
        if data_type == DOUBLE:
            value = payload.json_double(value)
        elif data_type != STRING:
            value = payload.json_integer(value).try_cast(data_type)
        return value.alias(name)

    return F.struct(*map(extract_field, EVENT_SCHEMA.names))


def bronze_rows(messages: DataFrame, loaded_at: Column) -> DataFrame:
    """Build exactly one Bronze row per message: event, raw text, Kafka position and load time."""
    raw_events = messages.select(
        F.make_valid_utf8(F.col("msg_value").cast("string")).alias("event_raw"),
        F.col("msg_timestamp").alias("kafka_ingest_ts"),
        F.col("msg_partition").alias("kafka_partition"),
        F.col("msg_offset").alias("kafka_offset"),
        loaded_at.alias("bronze_load_ts"),
        utc_date(loaded_at).alias("ingest_date"),
    )
    return parse_events(raw_events).select(*BRONZE_SCHEMA.names)


def reparse_payloads(bronze: DataFrame) -> DataFrame:
    """Reparse raw Bronze payloads, extracting new fields and accepting quoted numbers.

    The new columns are ``coupon``, ``client_app`` and ``client_build``. ``recovered`` flags rows
    that gain a price, quantity or event timestamp that was null at ingestion.
    """

    def parse_label(value: Column) -> Column:
        return F.coalesce(payload.json_string(value), payload.json_integer(value))

    body, client = F.col("_body"), F.col("_client")
    fields = payload.parse_tagged_fields(
        F.col("event_raw"), *_NUMERIC_FIELDS, "coupon", "client"
    )
    reparsed = (
        bronze.withColumn("_body", fields)
        .withColumn(
            "_client", payload.parse_nested_fields(body["client"], "app", "build")
        )
        .select(
            *KAFKA_POSITION_COLUMNS,
            "event_id",
            *_parse_numbers_leniently(body),
            parse_label(body["coupon"]).alias("coupon"),
            parse_label(client["app"]).alias("client_app"),
            _parse_integer_leniently(client["build"]).alias("client_build"),
            F.struct(*_NUMERIC_FIELDS).alias("_ingested"),
            "ingest_date",
        )
    )
    recovered_sql = " OR ".join(
        f"({name} IS NOT NULL AND _ingested.{name} IS NULL)" for name in _NUMERIC_FIELDS
    )
    return reparsed.withColumn("recovered", F.expr(recovered_sql)).drop("_ingested")


def reparse_numeric_fields(text: Column) -> Column:
    """Return a struct of price, quantity and event timestamp, parsed as in ``reparse_payloads``."""
    body = payload.parse_tagged_fields(text, *_NUMERIC_FIELDS)
    return payload.evaluate_once(
        body, lambda fields: F.struct(*_parse_numbers_leniently(fields))
    )


def _parse_numbers_leniently(body: Column) -> list[Column]:
    quoted_price = payload.null_unless_matches(
        payload.json_string(body["price"]), payload.DECIMAL_PATTERN
    )
    return [
        F.coalesce(
            payload.json_number(body["price"]), quoted_price.cast("double")
        ).alias("price"),
        _parse_integer_leniently(body["quantity"]).alias("quantity"),
        _parse_integer_leniently(body["event_ts"]).alias("event_ts"),
    ]


def _parse_integer_leniently(value: Column) -> Column:
    return payload.json_integer(F.coalesce(payload.json_string(value), value)).try_cast(
        "long"
    )
