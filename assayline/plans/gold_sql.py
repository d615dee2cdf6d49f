"""DuckDB SQL for the Gold queries' expected results."""

from assayline.plans.bronze_sql import PARSED_MESSAGES, REPARSED_PAYLOADS
from assayline.plans.common_sql import (
    EVENT_DATE,
    NEW_EVENTS,
    FUNNEL_STEP_COUNTS,
    IS_VALID,
    rounded_ratio,
    suite_results_sql,
    deduplicated_events_sql,
)


def _daily_sales_sql(source: str) -> str:
    revenue_micros = "sum(try_cast(round(price * 1e6) AS HUGEINT) * quantity)"
    return f"""
SELECT {EVENT_DATE} AS event_date, category, sum(price * quantity) AS revenue, count(*) AS orders,
       count(DISTINCT user_id) AS distinct_buyers,
       IF(isfinite(revenue), {rounded_ratio(revenue_micros, "(1000000 * count(*))", 2)}, revenue)
           AS avg_order_value
FROM {source} WHERE event_type = 'purchase' GROUP BY 1, 2
"""


def _gold_metrics_sql(source: str) -> str:
    return f"""
    (SELECT count(*) FROM {source}) AS silver_rows,
    (SELECT CAST(count(*) AS INT) FROM {suite_results_sql(source)} WHERE NOT success) AS failed_checks,
    (SELECT count(*) FROM (SELECT DISTINCT {EVENT_DATE} FROM {source})) AS funnel_rows,
    (SELECT count(*) FROM ({_daily_sales_sql(source)})) AS sales_rows,
    (SELECT count(*) FROM {source} WHERE event_type = 'purchase') AS orders"""


DAILY_SALES = _daily_sales_sql("silver_history")

DAILY_FUNNEL = f"""
SELECT *, {rounded_ratio("add_to_carts", "page_views", 4)} AS view_to_cart_rate,
       {rounded_ratio("purchases", "add_to_carts", 4)} AS cart_to_purchase_rate,
       {rounded_ratio("purchases", "page_views", 4)} AS overall_conversion_rate
FROM (SELECT {EVENT_DATE} AS event_date, {FUNNEL_STEP_COUNTS} FROM silver_history GROUP BY 1)
"""

QUALITY_GATE_ATTEMPTS = f"""
WITH complete AS (
    SELECT * FROM silver_history WHERE event_ts IS NOT NULL AND product_id IS NOT NULL),
attempts AS (
    SELECT 1 AS attempt, {_gold_metrics_sql("complete")}
    UNION ALL SELECT 2, {_gold_metrics_sql("silver_history")})
SELECT attempt, silver_rows, failed_checks, failed_checks = 0 AS refreshed,
       coalesce(arg_max(funnel_rows, attempt) FILTER (refreshed) OVER so_far, 0) AS funnel_rows,
       coalesce(arg_max(sales_rows, attempt) FILTER (refreshed) OVER so_far, 0) AS sales_rows,
       coalesce(arg_max(orders, attempt) FILTER (refreshed) OVER so_far, 0) AS orders
FROM attempts WINDOW so_far AS (ORDER BY attempt)
"""

SALES_AFTER_MERGE = f"""
SELECT event_date, category, sum(price * quantity) AS revenue, count(*) AS orders,
       count(DISTINCT user_id) AS distinct_buyers,
       bool_or(bool_or(silver_load_ts IS NULL)) OVER (PARTITION BY event_date) AS rewritten
FROM (SELECT *, {EVENT_DATE} AS event_date
      FROM (SELECT * FROM silver_history UNION ALL BY NAME SELECT * FROM {NEW_EVENTS}))
WHERE event_type = 'purchase' GROUP BY event_date, category
"""

BATCH_RUN_SUMMARY = f"""
WITH silver AS {deduplicated_events_sql("bronze_events")},
figures AS (
    SELECT count(*) AS bronze_rows, count(*) FILTER (NOT {IS_VALID}) AS quarantined_rows,
           {_gold_metrics_sql("silver")}
    FROM bronze_events)
SELECT bronze_rows, quarantined_rows, silver_rows,
       {rounded_ratio("100 * quarantined_rows", "bronze_rows", 2)} AS quarantine_rate_pct,
       failed_checks, funnel_rows, sales_rows, orders,
       (SELECT sum(price * quantity) FROM silver WHERE event_type = 'purchase') AS revenue
FROM figures
"""

VALIDATED_SALES_FROM_TOPIC = f"""
WITH bronze AS ({PARSED_MESSAGES}),
silver AS {deduplicated_events_sql("bronze", "kafka_offset, kafka_partition")}
SELECT * FROM ({_daily_sales_sql("silver")}) WHERE (SELECT bool_and(success) FROM {suite_results_sql("silver")})
"""

BLOCKING_ROWS = f"""
WITH breaches AS (
    SELECT event_id, kafka_partition, kafka_offset, unnest([
        IF(event_id IS NULL, 'not_null event_id', NULL),
        IF(user_id IS NULL, 'not_null user_id', NULL),
        IF(event_ts IS NULL, 'not_null event_ts', NULL),
        IF(product_id IS NULL, 'not_null product_id', NULL),
        IF(count(event_id) OVER (PARTITION BY event_id) > 1, 'unique event_id', NULL),
        IF(event_type NOT IN ('page_view', 'add_to_cart', 'purchase'), 'in_set event_type', NULL),
        IF(NOT isnan(price) AND price NOT BETWEEN 0 AND 100000, 'between price', NULL),
        IF(quantity NOT BETWEEN 1 AND 50, 'between quantity', NULL)
    ]) AS breach, event_type, price, quantity
    FROM bronze_events)
SELECT expectation, column_name, event_id, kafka_partition, kafka_offset,
       CASE expectation WHEN 'unique' THEN event_id WHEN 'in_set' THEN event_type END AS text_value,
       CASE column_name WHEN 'price' THEN price WHEN 'quantity' THEN quantity END AS number_value,
       considered_count, unexpected_count
FROM breaches JOIN {suite_results_sql("bronze_events")} ON breach = expectation || ' ' || column_name
WHERE NOT success
"""

RESTATED_DAYS = f"""
WITH bronze_events AS (SELECT * FROM silver_history),
gains AS (
    SELECT s.*, IF(s.price IS NULL, r.price, NULL) AS new_price,
           IF(s.quantity IS NULL, try_cast(r.quantity AS INT), NULL) AS new_quantity,
           IF(s.event_ts IS NULL, r.event_ts, NULL) AS new_ts,
           coalesce(new_price, new_quantity, new_ts) IS NOT NULL
               AND (new_price < 0 OR new_quantity < 1) IS NOT TRUE AS corrected
    FROM silver_history s JOIN ({REPARSED_PAYLOADS}) r USING (event_id)),
states AS (
    SELECT false AS later, false AS corrected, event_type, price * quantity AS amount, event_ts
    FROM gains
    UNION ALL
    SELECT true, corrected, event_type,
           IF(corrected, coalesce(price, new_price) * coalesce(quantity, new_quantity),
              price * quantity),
           IF(corrected, coalesce(event_ts, new_ts), event_ts)
    FROM gains),
steps AS (SELECT *, event_type IN ('page_view', 'add_to_cart', 'purchase') AS counts FROM states)
SELECT {EVENT_DATE} AS event_date, count(*) FILTER (corrected) AS corrected_rows,
       count(*) FILTER (counts AND NOT later) AS events_before,
       count(*) FILTER (counts AND later) AS events_after,
       sum(amount) FILTER (event_type = 'purchase' AND NOT later) AS revenue_before,
       sum(amount) FILTER (event_type = 'purchase' AND later) AS revenue_after
FROM steps GROUP BY 1
"""

MIGRATED_TABLE_STATS = f"""
WITH layers AS (
    SELECT 'bronze' AS table_name, true AS copied, * FROM bronze_events
    UNION ALL BY NAME SELECT 'silver' AS table_name, true AS copied, * FROM silver_history
    UNION ALL BY NAME SELECT 'quarantine' AS table_name, true AS copied, * FROM quarantine_history
    UNION ALL BY NAME SELECT 'silver' AS table_name, * FROM {NEW_EVENTS}
    UNION ALL BY NAME SELECT 'quarantine' AS table_name, * FROM bronze_events WHERE NOT {IS_VALID}),
silver AS (SELECT * FROM layers WHERE table_name = 'silver')
SELECT table_name, ingest_date AS row_date, count(copied) AS copied_rows, count(*) AS final_rows,
       CAST(coalesce(sum(strlen(event_raw)), 0) AS BIGINT) AS raw_bytes,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM layers GROUP BY 1, 2
UNION ALL
SELECT 'gold_sales', event_date, 0, count(*), 0, CAST(sum(orders) AS BIGINT)
FROM ({_daily_sales_sql("silver")}) GROUP BY 2
UNION ALL
SELECT 'gold_funnel', {EVENT_DATE}, 0, 1, 0, count(*) FILTER (event_type = 'purchase')
FROM silver GROUP BY 2
"""
