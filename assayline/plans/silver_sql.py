"""Expected results of the Silver queries in DuckDB SQL, excluding columns that vary across runs."""

from assayline.plans.common_sql import (
    EVENT_COLUMNS,
    EVENT_TIME,
    HAS_VALID_TIME,
    NEW_EVENTS,
    IS_VALID,
    deduplicated_events_sql,
)

DEDUPLICATED_EVENTS = f"SELECT * FROM {deduplicated_events_sql('bronze_events')}"

MERGED_EVENTS = f"""
SELECT * EXCLUDE (silver_load_ts) FROM silver_history UNION ALL SELECT * FROM {NEW_EVENTS}
"""

BACKFILLED_EVENTS = f"""
SELECT {EVENT_COLUMNS}, kafka_partition, kafka_offset, ingest_date
FROM {deduplicated_events_sql("bronze_events", "ingest_date, kafka_offset, kafka_partition, bronze_load_ts")}
ANTI JOIN silver_history USING (event_id)
"""

STORED_AND_NEW_IDS = f"""
SELECT event_id, false AS is_new FROM silver_history
UNION ALL SELECT event_id, true FROM {NEW_EVENTS}
"""

_STREAMED_COLUMNS = (
    f"{EVENT_COLUMNS}, kafka_partition, kafka_offset, ingest_date, {EVENT_TIME}"
)

STORED_AND_VALID_INCOMING_ROWS = f"""
SELECT {_STREAMED_COLUMNS} AS event_time, false AS is_new FROM silver_history
UNION ALL SELECT {_STREAMED_COLUMNS}, true FROM bronze_events WHERE {IS_VALID}
"""

STREAMED_ROWS_PER_DAY = f"""
WITH judged AS (
    SELECT ingest_date, event_id, {IS_VALID} AS valid, IF({HAS_VALID_TIME}, event_ts, NULL) AS clock
    FROM bronze_events),
marks AS (
    SELECT ingest_date, max(max(clock) FILTER (valid)) OVER (
               ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 3600000 AS watermark
    FROM judged GROUP BY ingest_date),
timed AS (
    SELECT *, valid AND coalesce(clock <= watermark, false) AS late
    FROM judged JOIN marks USING (ingest_date)),
firsts AS (
    SELECT *, min(ingest_date) FILTER (valid AND NOT late) OVER (PARTITION BY event_id) AS first_day
    FROM timed),
days AS (
    SELECT ingest_date, count(*) AS input_rows, count(*) FILTER (NOT valid) AS quarantined_rows,
           count(*) FILTER (late) AS late_rows,
           count(DISTINCT event_id) FILTER (first_day = ingest_date) AS inserted_rows
    FROM firsts GROUP BY ingest_date)
SELECT *, input_rows - quarantined_rows - late_rows - inserted_rows AS duplicate_rows,
       CAST(sum(inserted_rows) OVER (ORDER BY ingest_date) AS BIGINT) AS silver_rows
FROM days
"""

_BATCH_BEFORE_STREAM = """ingest_date = (SELECT max(ingest_date) FROM bronze_events),
    kafka_offset, kafka_partition, bronze_load_ts"""

STORED_ROWS_AFTER_HANDOVER = f"""
SELECT ingest_date, count(*) FILTER (in_silver) AS silver_rows,
       count(*) FILTER (in_quarantine) AS quarantine_rows
FROM (SELECT ingest_date, false AS in_silver, NOT {IS_VALID} AS in_quarantine FROM bronze_events
      UNION ALL
      SELECT ingest_date, true, false FROM {deduplicated_events_sql("bronze_events", _BATCH_BEFORE_STREAM)})
GROUP BY ALL
"""

MESSAGE_KEYS_AND_SIZES = f"""
SELECT event_id, IF(user_id = '', 'unknown', user_id) AS msg_key,
       list_count([{EVENT_COLUMNS.replace(",", "::VARCHAR,")}::VARCHAR]) AS member_count
FROM silver_history
"""

MERGE_OUTCOMES = f"""
SELECT event_id, kafka_partition, kafka_offset, ingest_date, stored_date,
       CASE WHEN stored_date IS NULL THEN 'inserted'
            WHEN stored_date + 2 > (SELECT max(ingest_date) FROM silver_history)
                THEN 'stored_recent'
            ELSE 'stored_older' END AS outcome
FROM {deduplicated_events_sql("bronze_events")}
LEFT JOIN (SELECT event_id, ingest_date AS stored_date FROM silver_history) USING (event_id)
"""

EVENTS_WITH_TIMES = f"SELECT *, {EVENT_TIME} AS event_time FROM silver_history"
