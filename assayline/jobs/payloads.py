"""Jobs that reparse Bronze JSON payloads and serialize Silver events back to JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.payload import event_json, message_key
from assayline.operators.parsing import reparse_payloads
from assayline.schemas import EVENT_SCHEMA
from assayline.sources.table import Table


def reparse(bronze: DataFrame, path: str) -> Table:
    """Reparse Bronze payloads with the evolved schema and write them to a separate table.

    Only the ``ingest_date`` partitions present in ``bronze`` are overwritten, so history can be
    reprocessed a few days at a time.
    """
    parsed_df = reparse_payloads(bronze)
    table = Table(bronze.sparkSession, path, parsed_df.schema, ("ingest_date",))
    table.replace_partitions(parsed_df)
    return table


def build_event_messages(silver: DataFrame) -> DataFrame:
    """Build one keyed JSON message per event from its cleaned columns, not its raw payload."""
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in EVENT_SCHEMA.names
    )
    return silver.select(
        "event_id",
        message_key().alias("msg_key"),
        event_json().alias("msg_value"),
        non_null_count.alias("member_count"),
    )


def export(silver: DataFrame, path: str) -> Table:
    """Export Silver events to a new directory as messages ready for republishing."""
    messages = build_event_messages(silver)
    table = Table(silver.sparkSession, path, messages.schema)
    if table.exists():
        raise FileExistsError(f"An export needs a new folder, but {path} exists.")
    table.append(messages)
    return table
