"""DuckDB SQL for the Bronze queries' expected results, excluding load times and file counts."""

from assayline.plans.common_sql import to_utc


def json_object(text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as one complete JSON object, or null if it is not."""
    json_expr = f"try_cast({text_expr} AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def _extract_typed_value(path: str, *json_types: str) -> str:
    return f"CASE WHEN json_type(body, '$.{path}') IN {json_types} THEN body ->> '$.{path}' END"


def _extract_numeric_text(path: str, pattern: str = "-?[0-9]+") -> str:
    text_expr = _extract_typed_value(path, "VARCHAR", "BIGINT", "UBIGINT")
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN {text_expr} END"


PARSED_FIELDS = f"""
       body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type,
       body ->> 'user_id' AS user_id, body ->> 'session_id' AS session_id,
       body ->> 'product_id' AS product_id, body ->> 'category' AS category,
       CAST(CASE WHEN (body ->> 'price') IN ('NaN', 'Infinity', '-Infinity') THEN body ->> 'price'
                 ELSE {_extract_typed_value("price", "DOUBLE", "BIGINT", "UBIGINT")} END AS DOUBLE) AS price,
       try_cast({_extract_typed_value("quantity", "BIGINT", "UBIGINT")} AS INT) AS quantity,
       body ->> 'country' AS country, body ->> 'device' AS device,
       try_cast({_extract_typed_value("event_ts", "BIGINT", "UBIGINT")} AS BIGINT) AS event_ts"""

PARSED_MESSAGES = f"""
SELECT {PARSED_FIELDS}, event_raw, msg_timestamp AS kafka_ingest_ts,
       msg_partition AS kafka_partition, msg_offset AS kafka_offset
FROM (SELECT *, decode(msg_value) AS event_raw, {json_object("decode(msg_value)")} AS body
      FROM topic_messages)
"""

ROWS_PER_INGEST_RUN = f"""
WITH arrivals AS (
    SELECT *, IF(day < max(day) OVER (), 1, 2) AS arrival
    FROM (SELECT *, CAST({to_utc("msg_timestamp")} AS DATE) AS day FROM topic_messages))
SELECT run_number, msg_partition AS kafka_partition,
       count(*) FILTER (arrival = run_number) AS appended_rows,
       count(*) FILTER (arrival <= run_number) AS total_rows,
       max(msg_offset) FILTER (arrival <= run_number) AS last_offset
FROM (SELECT *, unnest([1, 2, 3]) AS run_number FROM arrivals)
GROUP BY ALL
"""

RECOVERED_PARTITIONS = """
WITH stored AS (SELECT kafka_partition, kafka_offset FROM bronze_events),
offered AS (
    SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset FROM topic_messages),
fates AS (
    SELECT *, 'stored' AS fate FROM stored
    UNION ALL
    SELECT *, 'skipped' FROM offered SEMI JOIN stored USING (kafka_partition, kafka_offset)
    UNION ALL
    SELECT *, 'appended' FROM offered ANTI JOIN stored USING (kafka_partition, kafka_offset))
SELECT kafka_partition, count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_messages,
       count(*) FILTER (fate = 'appended') AS appended_messages,
       count(*) FILTER (fate <> 'skipped') AS total_rows,
       max(kafka_offset) AS last_offset
FROM fates GROUP BY ALL
"""

REPARSED_PAYLOADS = f"""
WITH payloads AS (
    SELECT kafka_partition, kafka_offset, event_id, {json_object("event_raw")} AS body,
           price AS old_price, quantity AS old_quantity, event_ts AS old_ts
    FROM bronze_events)
SELECT kafka_partition, kafka_offset, event_id,
       CAST(coalesce({_extract_typed_value("price", "DOUBLE", "BIGINT", "UBIGINT")},
                     {_extract_numeric_text("price", "-?[0-9]+([.][0-9]+)?")}) AS DOUBLE) AS price,
       try_cast({_extract_numeric_text("quantity")} AS BIGINT) AS quantity,
       try_cast({_extract_numeric_text("event_ts")} AS BIGINT) AS event_ts,
       {_extract_typed_value("coupon", "VARCHAR", "BIGINT", "UBIGINT")} AS coupon,
       {_extract_typed_value("client.app", "VARCHAR", "BIGINT", "UBIGINT")} AS client_app,
       try_cast({_extract_numeric_text("client.build")} AS BIGINT) AS client_build,
       (price IS NOT NULL AND old_price IS NULL) OR (event_ts IS NOT NULL AND old_ts IS NULL)
           OR (quantity IS NOT NULL AND old_quantity IS NULL) AS recovered
FROM payloads
"""

STATS_PER_LOAD_DAY = """
SELECT ingest_date, count(*) AS row_count,
       count(DISTINCT (kafka_partition, kafka_offset)) AS message_count,
       CAST(coalesce(sum(strlen(event_raw)), 0) AS BIGINT) AS raw_bytes
FROM bronze_events GROUP BY ALL
"""

FILES_PER_LOAD_DAY = """
SELECT ingest_date, count(DISTINCT epoch_us(bronze_load_ts) // 3600000000) AS files_before,
       1 AS files_after
FROM bronze_events GROUP BY ingest_date
"""
