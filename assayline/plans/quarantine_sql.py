"""DuckDB SQL equivalents of the Quarantine queries, excluding write timestamps."""

from assayline.plans.common_sql import (
    EVENT_TIME,
    QUARANTINED_MESSAGES,
    REJECT_REASONS,
    IS_VALID,
    to_utc,
)

STORED_AND_REJECTED_ROWS = f"""
SELECT * EXCLUDE (quarantined_ts) FROM quarantine_history
UNION ALL SELECT *, {REJECT_REASONS}, false FROM bronze_events WHERE NOT {IS_VALID}
"""

STORED_AND_STREAMED_REJECTS = f"""
SELECT * EXCLUDE (quarantined_ts), CAST(NULL AS TIMESTAMP) AS event_time FROM quarantine_history
UNION ALL SELECT *, {REJECT_REASONS}, false, {EVENT_TIME} FROM bronze_events WHERE NOT {IS_VALID}
"""

LATE_ROWS = f"""
SELECT event_id, kafka_partition, kafka_offset, event_time,
       micros_late // 60000000 AS minutes_late, ['late_event'] AS _reject_reasons
FROM (SELECT *, {EVENT_TIME} AS event_time,
             epoch_us(bronze_load_ts) - epoch_us(event_time) AS micros_late
      FROM bronze_events WHERE {IS_VALID})
WHERE micros_late > 3600000000
"""

LATEST_REJECTS_PER_REASON = f"""
SELECT reason, CAST(row_number() OVER (
           PARTITION BY reason ORDER BY kafka_ingest_ts DESC, kafka_partition, kafka_offset
       ) AS INT) AS place,
       kafka_partition, kafka_offset, event_id, event_type, user_id, price, _reject_reasons
FROM (SELECT *, unnest(list_distinct(_reject_reasons)) AS reason FROM {QUARANTINED_MESSAGES})
QUALIFY place <= 8
"""

DEDUPLICATED_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, event_id, {to_utc("bronze_load_ts")} AS bronze_load_ts,
       _reject_reasons, false AS is_new
FROM {QUARANTINED_MESSAGES}
UNION ALL
SELECT kafka_partition, kafka_offset, event_id, {to_utc("bronze_load_ts")}, {REJECT_REASONS}, true
FROM bronze_events ANTI JOIN quarantine_history USING (kafka_partition, kafka_offset)
WHERE NOT {IS_VALID}
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY bronze_load_ts) = 1
"""

REPLAY_OUTCOMES = f"""
WITH owners AS (
    SELECT session_id, min(user_id) AS owner FROM silver_history
    GROUP BY session_id HAVING count(DISTINCT user_id) = 1),
repaired AS (
    SELECT kafka_partition, kafka_offset, event_id, price, quantity,
           translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS event_type,
           coalesce(user_id, owner) AS user_id
    FROM {QUARANTINED_MESSAGES} LEFT JOIN owners USING (session_id))
SELECT kafka_partition, kafka_offset, event_id, event_type, user_id,
       CASE WHEN NOT valid THEN 'still_invalid'
            WHEN event_id IN (SELECT event_id FROM silver_history) THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY event_id, valid ORDER BY kafka_offset, kafka_partition) = 1
                THEN 'inserted'
            ELSE 'duplicate' END AS outcome
FROM (SELECT *, {IS_VALID} AS valid FROM repaired)
"""

EXPIRED_ROWS_PER_DAY = f"""
SELECT CAST(written AS DATE) AS quarantined_date, count(*) AS rows_before,
       count(*) FILTER (expired) AS rows_removed, count(*) FILTER (NOT expired) AS rows_kept
FROM (SELECT written, written < max(written) OVER () - INTERVAL 4320 HOUR AS expired
      FROM (SELECT {to_utc("quarantined_ts")} AS written FROM quarantine_history))
GROUP BY ALL
"""

LOST_ORDERS = """
WITH purchases AS (
    SELECT *, coalesce(price * quantity > 0 AND isfinite(price * quantity), false) AS valued,
           (event_id IN (SELECT event_id FROM silver_history)) IS NOT TRUE AS lost
    FROM quarantine_history
    WHERE regexp_full_match(event_type, ' *[pP][uU][rR][cC][hH][aA][sS][eE] *')
    QUALIFY row_number() OVER (
        PARTITION BY kafka_partition, kafka_offset ORDER BY quarantined_ts, bronze_load_ts) = 1)
SELECT ingest_date, _reject_reasons[1] AS reason, count(*) AS rejected_messages,
       count(*) FILTER (lost) AS lost_messages,
       sum(IF(lost AND valued AND (event_id IS NULL OR nth = 1), price * quantity, 0)) AS lost_value
FROM (SELECT *, row_number() OVER (
          PARTITION BY event_id, valued ORDER BY kafka_offset, kafka_partition) AS nth
      FROM purchases)
GROUP BY ALL
"""
