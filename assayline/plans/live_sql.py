"""DuckDB SQL for the streaming jobs' expected final results."""

from assayline.plans.common_sql import (
    EVENT_TIME,
    HAS_VALID_TIME,
    FUNNEL_STEP_COUNTS,
    rounded_ratio,
)

FIRST_EMISSIONS = f"""
WITH clocks AS (
    SELECT event_id, ingest_date, IF({HAS_VALID_TIME}, event_ts, NULL) AS clock
    FROM bronze_events WHERE event_id IS NOT NULL),
marks AS (
    SELECT ingest_date, max(max(clock)) OVER (
               ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 3600000 AS watermark
    FROM clocks GROUP BY ingest_date)
SELECT event_id, min(ingest_date) FILTER (on_time) AS first_date,
       IF(count(clock) = count(*) AND max(clock) - min(clock) <= 3600000, 1,
          count(DISTINCT ingest_date) FILTER (on_time)) AS most_emissions
FROM (SELECT *, coalesce(clock > watermark, true) AS on_time
      FROM clocks JOIN marks USING (ingest_date))
GROUP BY event_id HAVING bool_or(on_time)
"""

HOURLY_SALES = f"""
SELECT date_trunc('hour', {EVENT_TIME}) AS hour_start, category, count(*) AS orders,
       count(DISTINCT user_id) AS distinct_buyers, sum(price * quantity) AS revenue
FROM silver_history WHERE event_type = 'purchase' AND {HAS_VALID_TIME} GROUP BY 1, 2
"""

SLIDING_FUNNEL = f"""
SELECT epoch_ms(quarter - earlier * 900000) AS window_start, device, {FUNNEL_STEP_COUNTS},
       {rounded_ratio("purchases", "page_views", 4)} AS overall_conversion_rate
FROM (SELECT device, event_type, event_ts - (event_ts % 900000 + 900000) % 900000 AS quarter,
             unnest([0, 1, 2, 3]) AS earlier
      FROM silver_history WHERE {HAS_VALID_TIME})
GROUP BY 1, 2
"""

USER_PROFILES = f"""
WITH latest AS (
    SELECT user_id, min(event_ts) OVER (PARTITION BY user_id) AS first_ts, event_ts AS last_ts,
           device AS last_device, country AS last_country
    FROM silver_history WHERE {HAS_VALID_TIME}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1),
totals AS (
    SELECT user_id, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS orders,
           sum(IF(event_type = 'purchase' AND isfinite(price * quantity), price * quantity, 0))
               AS revenue
    FROM silver_history GROUP BY user_id)
SELECT * FROM totals LEFT JOIN latest USING (user_id)
"""

USER_VISITS = f"""
WITH pauses AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (
                  PARTITION BY user_id ORDER BY event_ts) > 1800000, true) AS opens
    FROM silver_history WHERE {HAS_VALID_TIME})
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
      FROM pauses)
GROUP BY user_id, visit
"""

CHECKOUTS = f"""
WITH steps AS MATERIALIZED (SELECT * FROM silver_history WHERE {HAS_VALID_TIME})
SELECT cart.event_id AS cart_event_id, sale.event_id AS purchase_event_id, session_id, product_id,
       sale.event_ts - cart.event_ts AS lag_ms
FROM steps AS cart JOIN steps AS sale USING (session_id, product_id)
WHERE cart.event_type = 'add_to_cart' AND sale.event_type = 'purchase'
  AND lag_ms BETWEEN 0 AND 3600000
"""
