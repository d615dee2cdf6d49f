"""DuckDB SQL equivalents of the monitoring reports."""

from assayline.plans.bronze_sql import PARSED_FIELDS, json_object
from assayline.plans.common_sql import (
    EVENT_DATE,
    HAS_VALID_TIME,
    IS_VALID,
    rounded_ratio,
    to_utc,
)
from assayline.schemas import EVENT_SCHEMA, STRING

DAILY_RECONCILIATION = f"""
SELECT ingest_date, count(*) AS bronze_rows, count(*) FILTER (NOT valid) AS quarantined_rows,
       count(*) FILTER (valid AND copy > 1) AS duplicate_rows,
       count(*) FILTER (valid AND copy = 1 AND known) AS already_stored_rows,
       count(*) FILTER (valid AND copy = 1 AND NOT known) AS inserted_rows,
       {rounded_ratio("100 * quarantined_rows", "bronze_rows", 2)} AS quarantine_rate_pct
FROM (SELECT ingest_date, {IS_VALID} AS valid,
             event_id IN (SELECT event_id FROM silver_history) AS known,
             row_number() OVER (PARTITION BY event_id, valid
                                ORDER BY kafka_offset, kafka_partition, bronze_load_ts) AS copy
      FROM bronze_events)
GROUP BY ingest_date
"""

DUPLICATE_EVENTS = f"""
SELECT event_id, count(*) AS row_count,
       count(DISTINCT (kafka_partition, kafka_offset)) AS message_count,
       count(DISTINCT kafka_partition) AS partition_count,
       count(DISTINCT event_raw) AS payload_count,
       min({to_utc("kafka_ingest_ts")}) AS first_seen, max({to_utc("kafka_ingest_ts")}) AS last_seen,
       epoch_us(last_seen) - epoch_us(first_seen) > 3600000000 AS beyond_watermark
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

OFFSET_GAPS = f"""
SELECT kafka_partition, lag(kafka_offset) OVER by_offset + 1 AS gap_start,
       kafka_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing_count,
       lag(seen) OVER by_offset AS seen_before, seen AS seen_after
FROM (SELECT kafka_partition, kafka_offset, min({to_utc("kafka_ingest_ts")}) AS seen
      FROM bronze_events GROUP BY ALL)
WINDOW by_offset AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
"""

ROWS_PER_ID = """
SELECT name AS column_name, value AS key_value, count(*) AS exact_rows
FROM (UNPIVOT bronze_events ON event_id, user_id, session_id, product_id) GROUP BY ALL
"""

LAGS_PER_DAY = f"""
SELECT ingest_date, 'to_broker' AS stage,
       list((epoch_us(kafka_ingest_ts) - event_ts * 1000) / 1000) AS lags
FROM bronze_events WHERE {HAS_VALID_TIME} GROUP BY ingest_date
UNION ALL
SELECT ingest_date, 'to_bronze', list((epoch_us(bronze_load_ts) - epoch_us(kafka_ingest_ts)) / 1000)
FROM bronze_events GROUP BY ingest_date
"""

PENDING_MESSAGES = f"""
WITH loaded AS (SELECT DISTINCT kafka_partition, kafka_offset, true AS held FROM bronze_events),
ends AS (SELECT kafka_partition, max(kafka_offset) AS last_offset FROM loaded GROUP BY 1)
SELECT kafka_partition, count(*) AS topic_messages,
       count(*) FILTER (held IS NULL) AS waiting_messages,
       count(*) FILTER (held IS NULL AND kafka_offset < last_offset) AS overtaken_messages,
       min({to_utc("msg_timestamp")}) FILTER (held IS NULL) AS oldest_waiting,
       (max(epoch_us(msg_timestamp)) - epoch_us(oldest_waiting)) / 1000000 AS wait_seconds
FROM (SELECT msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp
      FROM topic_messages)
LEFT JOIN loaded USING (kafka_partition, kafka_offset) LEFT JOIN ends USING (kafka_partition)
GROUP BY kafka_partition
"""

LOOKBACK_MISSES = f"""
WITH resent AS (
    SELECT max(copy.ingest_date - stored.ingest_date) AS gap
    FROM (SELECT * FROM bronze_events WHERE {IS_VALID}) AS copy
    JOIN silver_history AS stored USING (event_id) GROUP BY event_id)
SELECT lookback_days, (SELECT count(*) FROM resent) AS resent_events,
       (SELECT count(*) FROM resent WHERE gap > lookback_days) AS missed_events,
       (SELECT CAST(max(gap) AS INT) FROM resent) AS longest_gap_days
FROM (SELECT unnest([0, 1, 3, 7, 14, 30, 90]) AS lookback_days)
"""

ORDERS_BY_LOAD_DELAY = f"""
SELECT *, sum(orders) OVER (PARTITION BY event_date ORDER BY days_later)
          / sum(orders) OVER (PARTITION BY event_date) AS settled_share
FROM (SELECT {EVENT_DATE} AS event_date, CAST(ingest_date - {EVENT_DATE} AS INT) AS days_later,
             count(*) AS orders,
             sum(IF(isfinite(price * quantity), price * quantity, 0)) AS revenue
      FROM silver_history WHERE event_type = 'purchase' AND {HAS_VALID_TIME} GROUP BY ALL)
"""

WATERMARK_LOSSES = f"""
WITH fronts AS (
    SELECT event_id, event_ts, max(event_ts) OVER (
               ORDER BY epoch_us(bronze_load_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS front
    FROM bronze_events WHERE {IS_VALID} AND {HAS_VALID_TIME}),
delays AS (SELECT unnest([5, 15, 60, 240, 1440, 4320]) AS delay_minutes),
per_event AS (
    SELECT delay_minutes, count(*) AS copies,
           count(*) FILTER (event_ts <= front - delay_minutes * 60000) AS late
    FROM (SELECT *, unnest((SELECT list(delay_minutes) FROM delays)) AS delay_minutes FROM fronts)
    GROUP BY delay_minutes, event_id)
SELECT delay_minutes, CAST(coalesce(sum(copies), 0) AS BIGINT) AS considered_rows,
       CAST(coalesce(sum(late), 0) AS BIGINT) AS late_rows,
       count(*) FILTER (late = copies) AS lost_events
FROM delays LEFT JOIN per_event USING (delay_minutes) GROUP BY delay_minutes
"""

PAYLOAD_FIELDS = f"""
WITH payloads AS (
    SELECT msg_partition, msg_offset, {to_utc("msg_timestamp")} AS seen,
           {json_object("decode(msg_value)")} AS body
    FROM topic_messages),
members AS (
    SELECT member.key AS field_name, arg_max(member.type, member.id) AS kind, seen
    FROM payloads, json_each(body) AS member
    GROUP BY msg_partition, msg_offset, seen, member.key
    UNION ALL SELECT NULL, 'UNREADABLE', seen FROM payloads WHERE body IS NULL)
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(seen) AS first_seen, max(seen) AS last_seen,
       coalesce(field_name IN {tuple(EVENT_SCHEMA.names)}, false) AS declared
FROM members GROUP BY 1, 2
"""


def _column_profile_sql(column: str) -> str:
    is_string = EVENT_SCHEMA[column].dataType == STRING
    value_expr = "NULL" if is_string else f"IF(isnan({column}), NULL, {column})"
    numeric_expr = f"CAST({value_expr} AS DOUBLE)"
    length_expr = f"length({column})" if is_string else "NULL"
    return f"""
SELECT ingest_date, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
       CAST(max({length_expr}) AS INT) AS max_length
FROM bronze_events GROUP BY ingest_date
"""


COLUMN_PROFILES = "UNION ALL".join(map(_column_profile_sql, EVENT_SCHEMA.names))


def _categorical_drift_sql(column: str) -> str:
    return f"""
SELECT ingest_date, '{column}' AS column_name, CAST(sum(seen) AS BIGINT) AS row_count,
       (sum(abs(share - coalesce(usual, 0))) + 1 - sum(coalesce(usual, 0))) / 2 AS distance,
       count(*) FILTER (usual IS NULL) AS new_values, round(distance, 12) > 0.1 AS drifted
FROM (SELECT ingest_date, {column} AS value, count(*) AS seen,
             count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share
      FROM bronze_events GROUP BY 1, 2)
LEFT JOIN (SELECT {column} AS known, count(*) / sum(count(*)) OVER () AS usual
           FROM silver_history GROUP BY 1) ON value IS NOT DISTINCT FROM known
GROUP BY ingest_date
"""


CATEGORICAL_DRIFT = "UNION ALL".join(
    map(_categorical_drift_sql, ["event_type", "category", "country", "device"])
)

PRICE_DRIFT = """
WITH prices AS (
    SELECT * FROM (SELECT category, price, true AS old FROM silver_history
                   UNION ALL SELECT category, price, false FROM bronze_events)
    WHERE isfinite(price) AND price >= 0),
shares AS (
    SELECT *, count(*) FILTER (old) OVER up_to / count(*) FILTER (old) OVER whole AS old_share,
           count(*) FILTER (NOT old) OVER up_to / count(*) FILTER (NOT old) OVER whole AS new_share
    FROM prices
    WINDOW whole AS (PARTITION BY category), up_to AS (PARTITION BY category ORDER BY price))
SELECT category, count(*) FILTER (old) AS baseline_rows, count(*) FILTER (NOT old) AS current_rows,
       max(abs(old_share - new_share)) AS distance,
       min(price) FILTER (old_share >= 0.5) AS baseline_median,
       min(price) FILTER (new_share >= 0.5) AS current_median
FROM shares GROUP BY category HAVING baseline_rows > 0 AND current_rows > 0
"""

CATALOG_MISMATCHES = """
SELECT event_id, sale.product_id, sale.category, known.category AS catalog_category,
       CASE WHEN sale.product_id IS NULL THEN 'missing_product_id'
            WHEN known.product_id IS NULL THEN 'unknown_product'
            WHEN sale.category <> known.category THEN 'category_mismatch' END AS problem,
       price * quantity AS amount
FROM silver_history AS sale LEFT JOIN product_catalog AS known ON sale.product_id = known.product_id
WHERE event_type = 'purchase' AND problem IS NOT NULL
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT event_id, product_id, price FROM silver_history
    WHERE product_id IS NOT NULL AND isfinite(price)),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT event_id, product_id, price, median_price,
       IF(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND (price > 8 * median_price OR price < median_price / 8)
"""

PARSE_DIFFERENCES = f"""
WITH compared AS (
    SELECT stored, {PARSED_FIELDS}
    FROM (SELECT stored, {json_object("event_raw")} AS body FROM bronze_events AS stored))
""" + "UNION ALL".join(
    f"""
SELECT stored.ingest_date, '{name}' AS column_name, count(*) AS row_count,
       count({name}) FILTER (stored.{name} IS NULL) AS gained_rows,
       count(stored.{name}) FILTER ({name} IS NULL) AS lost_rows,
       count(*) FILTER (stored.{name} <> {name}) AS changed_rows
FROM compared GROUP BY 1
""" for name in EVENT_SCHEMA.names
)

TIMESTAMP_ANOMALIES = f"""
SELECT ingest_date,
       CASE WHEN event_ts IS NULL THEN 'missing'
            WHEN event_ts::HUGEINT * 1000 BETWEEN earliest AND latest THEN 'in_seconds'
            WHEN event_ts BETWEEN earliest * 1000 AND latest * 1000 THEN 'in_microseconds'
            WHEN NOT {HAS_VALID_TIME} THEN 'out_of_range'
            WHEN event_ts < earliest THEN 'long_past' ELSE 'ahead' END AS fault,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, epoch_ms(kafka_ingest_ts) - 604800000 AS earliest,
             epoch_ms(kafka_ingest_ts) + 3600000 AS latest
      FROM bronze_events)
WHERE (event_ts BETWEEN earliest AND latest) IS NOT TRUE GROUP BY ALL
"""
