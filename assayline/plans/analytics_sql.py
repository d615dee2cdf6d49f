"""DuckDB SQL for the expected results of the sales and user behaviour reports."""

from assayline.plans.common_sql import (
    EVENT_DATE,
    EVENT_WEEK,
    HAS_VALID_TIME,
    FUNNEL_STEP_COUNTS,
    rounded_ratio,
)
from assayline.plans.gold_sql import DAILY_FUNNEL

AVERAGE_RATES = f"""
SELECT count(*) AS day_count, avg(view_to_cart_rate) AS avg_view_to_cart_rate,
       avg(cart_to_purchase_rate) AS avg_cart_to_purchase_rate,
       count(*) FILTER (view_to_cart_rate > 1 OR cart_to_purchase_rate > 1) AS days_above_one
FROM ({DAILY_FUNNEL})
"""

SEGMENTED_FUNNEL = "UNION ALL".join(
    f"""
SELECT {EVENT_DATE} AS event_date, '{level}' AS segment_level,
       CAST({country} AS VARCHAR) AS country, CAST({device} AS VARCHAR) AS device, {FUNNEL_STEP_COUNTS},
       count(DISTINCT user_id) AS distinct_users,
       {rounded_ratio("purchases", "page_views", 4)} AS overall_conversion_rate
FROM silver_history GROUP BY 1, 3, 4
"""
    for level, country, device in [
        ("all", "NULL", "NULL"),
        ("country", "country", "NULL"),
        ("device", "NULL", "device"),
        ("country_device", "country", "device"),
    ]
)

SESSION_FUNNEL = f"""
WITH steps AS (SELECT * FROM silver_history WHERE session_id IS NOT NULL AND {HAS_VALID_TIME}),
views AS (
    SELECT session_id, min(event_ts) AS viewed FROM steps
    WHERE event_type = 'page_view' GROUP BY ALL),
carts AS (
    SELECT session_id, min(event_ts) AS carted FROM steps JOIN views USING (session_id)
    WHERE event_type = 'add_to_cart' AND event_ts >= viewed GROUP BY ALL),
purchases AS (
    SELECT session_id, min(event_ts) AS purchased FROM steps JOIN carts USING (session_id)
    WHERE event_type = 'purchase' AND event_ts >= carted GROUP BY ALL)
SELECT CAST(epoch_ms(viewed) AS DATE) AS event_date, count(*) AS sessions_viewed,
       count(carted) AS sessions_carted, count(purchased) AS sessions_purchased,
       avg(purchased - viewed) / 1000 AS avg_seconds_to_purchase
FROM views LEFT JOIN carts USING (session_id) LEFT JOIN purchases USING (session_id) GROUP BY 1
"""

ROLLING_REVENUE = f"""
WITH daily AS (
    SELECT {EVENT_DATE} AS event_date, category,
           sum(IF(isfinite(price * quantity), price * quantity, 0)) AS revenue
    FROM silver_history WHERE event_type = 'purchase' AND {HAS_VALID_TIME} GROUP BY 1, 2)
SELECT day.event_date, day.category, day.revenue,
       sum(IF(day.event_date - past.event_date < 7, past.revenue, 0)) AS revenue_7d,
       sum(IF(day.event_date - past.event_date >= 7, past.revenue, 0)) AS previous_7d,
       revenue_7d / nullif(previous_7d, 0) AS week_ratio
FROM daily AS day JOIN daily AS past
  ON day.category IS NOT DISTINCT FROM past.category
 AND day.event_date - past.event_date BETWEEN 0 AND 13
GROUP BY 1, 2, 3
"""

EXACT_SALES_WITH_SUBTOTALS = f"""
SELECT ['date_category', 'date', 'category', 'all'][grouping(event_date, category) + 1]
           AS total_level,
       event_date, category, count(*) AS orders, sum(price * quantity) AS revenue,
       count(DISTINCT user_id) AS approx_buyers
FROM (SELECT *, {EVENT_DATE} AS event_date FROM silver_history WHERE event_type = 'purchase')
GROUP BY CUBE (event_date, category) HAVING count(*) > 0
"""

BEST_SELLERS = f"""
SELECT week_start, weekly.category, CAST(row_number() OVER (
           PARTITION BY week_start, weekly.category ORDER BY units DESC, product_id
       ) AS INT) AS place, product_id, title, orders, units, revenue
FROM (SELECT {EVENT_WEEK} AS week_start, category, product_id, count(*) AS orders,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, sum(price * quantity) AS revenue
      FROM silver_history WHERE event_type = 'purchase' AND product_id IS NOT NULL AND {HAS_VALID_TIME}
      GROUP BY 1, 2, 3) AS weekly
LEFT JOIN product_catalog USING (product_id)
QUALIFY place <= 10
"""

ABANDONED_CARTS = f"""
WITH steps AS MATERIALIZED (
    SELECT * FROM silver_history WHERE product_id IS NOT NULL AND {HAS_VALID_TIME})
SELECT event_id, user_id, product_id, event_ts, price * quantity AS cart_value
FROM steps AS cart
WHERE event_type = 'add_to_cart'
  AND event_ts <= (SELECT epoch_us(max(kafka_ingest_ts)) // 1000 - 86400000 FROM silver_history)
  AND NOT EXISTS (
      SELECT 1 FROM steps AS sale
      WHERE sale.event_type = 'purchase' AND sale.user_id = cart.user_id
        AND sale.product_id = cart.product_id
        AND sale.event_ts - cart.event_ts BETWEEN 0 AND 86400000)
"""

ATTRIBUTED_PURCHASES = f"""
WITH steps AS MATERIALIZED (SELECT * FROM silver_history WHERE {HAS_VALID_TIME})
SELECT sale.event_id, sale.user_id, sale.product_id, seen.event_id AS view_event_id,
       seen.device AS view_device, sale.event_ts - seen.event_ts AS lag_ms
FROM (SELECT * FROM steps WHERE event_type = 'purchase') AS sale
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'page_view') AS seen
  ON seen.user_id = sale.user_id AND seen.product_id = sale.product_id
 AND seen.event_ts BETWEEN sale.event_ts - 604800000 AND sale.event_ts
QUALIFY row_number() OVER (
    PARTITION BY sale.event_id ORDER BY seen.event_ts DESC, seen.event_id DESC) = 1
"""

ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT {EVENT_DATE} AS day, user_id FROM silver_history WHERE {HAS_VALID_TIME})
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (event_date - day < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON event_date - day BETWEEN 0 AND 27
GROUP BY event_date
"""

WEEKLY_RETENTION = f"""
WITH activity AS (
    SELECT user_id, event_type, {EVENT_WEEK} AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM silver_history WHERE {HAS_VALID_TIME}),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_number, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       active_users / cohort_users AS retention
FROM activity JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
"""

EXACT_WEEKLY_REACH = f"""
SELECT week_start, category, count(*) AS event_count, count(DISTINCT user_id) AS approx_users,
       CAST(sum(count(DISTINCT user_id) FILTER (week_start = first_week)) OVER (
           PARTITION BY category ORDER BY week_start) AS BIGINT) AS approx_users_to_date
FROM (SELECT category, user_id, {EVENT_WEEK} AS week_start,
             min(week_start) OVER (PARTITION BY category, user_id) AS first_week
      FROM silver_history WHERE {HAS_VALID_TIME})
GROUP BY week_start, category
"""

IDENTITY_GROUPS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, user_id FROM silver_history WHERE session_id <> ''),
links AS (
    SELECT DISTINCT one.user_id AS reached, other.user_id AS neighbour
    FROM members AS one JOIN members AS other USING (session_id)),
reach (user_id, reached) AS (
    SELECT DISTINCT user_id, user_id FROM silver_history
    UNION SELECT user_id, neighbour FROM reach JOIN links USING (reached))
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""

BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT session_id, product_id FROM silver_history
          WHERE event_type = 'purchase' AND product_id IS NOT NULL AND session_id <> ''))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
"""

CONSECUTIVE_VIEWS = f"""
SELECT lag(product_id) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS origin,
       product_id AS target
FROM silver_history
WHERE event_type = 'page_view' AND product_id IS NOT NULL AND session_id <> '' AND {HAS_VALID_TIME}
"""
