"""DuckDB SQL equivalents of the row-level quality rules and table-level expectations."""

from assayline.plans.common_sql import (
    REJECT_REASONS,
    IS_VALID,
    suite_results_sql,
    to_utc,
)

ROW_FLAGS = f"""
SELECT kafka_partition, kafka_offset, event_id, {REJECT_REASONS} AS _reject_reasons, {IS_VALID} AS _is_valid
FROM bronze_events
"""

STRICT_REJECTS = f"""
SELECT kafka_partition, kafka_offset, event_id,
       {REJECT_REASONS} || IF(event_type IS NULL, ['missing_event_type'], [])
                 || IF(session_id IS NULL, ['missing_session_id'], [])
                 || IF(event_ts IS NULL, ['missing_event_ts'], []) AS _reject_reasons,
       {IS_VALID} AS strict_only
FROM bronze_events WHERE len(_reject_reasons) > 0
"""

REASONS_PER_DAY = f"""
SELECT ingest_date, reason, count(*) AS rejected_rows,
       count(*) FILTER (len(reasons) = 1) AS sole_reason_rows,
       count(*) / any_value(day_rows) AS share_of_day
FROM (SELECT *, unnest(reasons) AS reason
      FROM (SELECT ingest_date, {REJECT_REASONS} AS reasons,
                   count(*) OVER (PARTITION BY ingest_date) AS day_rows
            FROM bronze_events))
GROUP BY ingest_date, reason
"""

HOURLY_REJECT_RATES = f"""
WITH hours AS (
    SELECT date_trunc('hour', {to_utc("kafka_ingest_ts")}) AS hour_start, count(*) AS row_count,
           count(*) FILTER (NOT {IS_VALID}) AS rejected_rows
    FROM bronze_events GROUP BY 1)
SELECT *, rejected_rows / row_count AS reject_rate,
       sum(rejected_rows) OVER prior / sum(row_count) OVER prior AS baseline_rate,
       coalesce(rejected_rows >= 5 AND reject_rate > 4 * baseline_rate, false) AS alert
FROM hours
WINDOW prior AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""

SILVER_VALIDATION_RESULTS = f"""
SELECT expectation, column_name, element_count, considered_count, unexpected_count,
       100 * unexpected_count / nullif(considered_count, 0) AS unexpected_percent,
       success, bool_and(success) OVER () AS suite_passed
FROM {suite_results_sql("silver_history")}
"""

SILVER_VALIDATION_RESULTS_PER_DAY = f"""
SELECT grp AS ingest_date, expectation, column_name, considered_count, unexpected_count, success
FROM {suite_results_sql("silver_history", "ingest_date")}
"""

BRONZE_VALIDATION_RESULTS = f"""
SELECT expectation, column_name, considered_count, unexpected_count, success
FROM {suite_results_sql("bronze_events")}
"""

TOP_UNEXPECTED_VALUES = """
WITH offenders AS (
    SELECT 'unique' AS expectation, 'event_id' AS column_name, event_id AS text_value,
           CAST(NULL AS DOUBLE) AS number_value, count(*) AS occurrences
    FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
    UNION ALL
    SELECT 'in_set', 'event_type', event_type, NULL, count(*) FROM bronze_events
    WHERE event_type NOT IN ('page_view', 'add_to_cart', 'purchase') GROUP BY event_type
    UNION ALL
    SELECT 'between', 'price', NULL, price, count(*) FROM bronze_events
    WHERE NOT isnan(price) AND price NOT BETWEEN 0 AND 100000 GROUP BY price
    UNION ALL
    SELECT 'between', 'quantity', NULL, quantity, count(*) FROM bronze_events
    WHERE quantity NOT BETWEEN 1 AND 50 GROUP BY quantity)
SELECT expectation, column_name, CAST(row_number() OVER (
           PARTITION BY column_name ORDER BY occurrences DESC, text_value, number_value
       ) AS INT) AS place, text_value, number_value, occurrences
FROM offenders QUALIFY place <= 20
"""

ORDER_LINE_VALIDATION_RESULTS = """
WITH breaks AS (
    SELECT l_shipdate IS NULL AS ship_date_present,
           IF(l_linenumber IS NULL, NULL,
              count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1) AS line_unique,
           l_returnflag NOT IN ('A', 'N', 'R') AS flag_known,
           IF(isnan(l_quantity), NULL, l_quantity NOT BETWEEN 1 AND 50) AS quantity_range,
           IF(isnan(l_extendedprice), NULL,
              l_extendedprice NOT BETWEEN 0 AND 100000) AS price_range,
           l_orderkey NOT IN (SELECT o_orderkey FROM orders) AS order_exists
    FROM lineitem),
tallies AS (
    SELECT {'considered': count(COLUMNS(*)), 'unexpected': count(nullif(COLUMNS(*), false))}
    FROM breaks)
SELECT check_name, tally.considered AS considered_count, tally.unexpected AS unexpected_count,
       100 * unexpected_count <= IF(check_name LIKE '%range', considered_count, 0) AS success
FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME check_name VALUE tally)
"""
