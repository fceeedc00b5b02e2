"""Reference SQL for the expected output of each streaming job after all input has been processed."""

from leaktrace.plans.blame.sql import POSTERIOR_BY_SELLER_ID
from leaktrace.plans.flow.sql import TRAILING_PEAK_CTE, SOURCE_SELLER_TURNOVER
from leaktrace.plans.sql import (
    PULLS_CTE,
    SERIES_CTE,
    LOCATION_REPORTS_CTE,
    date_of,
    growth,
    percent,
)

EVENT_LANDING = f"""
SELECT ds, CASE WHEN coalesce(dst_addr, '') = '' THEN 'no_address'
                WHEN event_type IS NULL OR dest_type IS NULL THEN 'no_type' ELSE 'landed' END AS status,
       count(*) AS events, count(*) FILTER (event_time::DATE < {date_of("ds")}) AS late_events,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM (SELECT DISTINCT * FROM order_events) GROUP BY ALL
"""

DEVICE_CITY_PAIRS = f"""
WITH {LOCATION_REPORTS_CTE} SELECT DISTINCT event_day, cuid, city FROM sightings WHERE event_product = 'lbs'
"""

SOURCE_LEVEL_ALERTS = f"""
WITH {PULLS_CTE},
counted AS (
    SELECT *, 'orders' AS measure, 5000 AS level, order_id AS id FROM pulls
    UNION ALL SELECT *, 'owners', 800, owner_id FROM pulls
    UNION ALL SELECT *, 'mismatch', 100, order_id FROM pulls WHERE is_foreign),
running AS (
    SELECT *, count(DISTINCT id) OVER (PARTITION BY src_ip, ds, measure ORDER BY event_time) AS so_far
    FROM counted WHERE event_time IS NOT NULL)
SELECT src_ip, ds, measure, max(so_far) AS final_count, min(event_time) AS crossed_at
FROM running WHERE so_far >= level GROUP BY ALL
"""

NEW_SELLER_ALERTS = f"""
SELECT src_ip, ds, sellers AS owner_id_cnt, new_sellers AS new_owner_cnt,
       {percent("new_sellers", "sellers")} AS new_owner_ratio
FROM ({SOURCE_SELLER_TURNOVER}) WHERE new_sellers >= 50
"""

BASELINE_BREACHES = f"""
WITH {SERIES_CTE}, {TRAILING_PEAK_CTE}
SELECT *, {growth("order_cnt", "baseline")} AS diff_ratio
FROM (SELECT src_ip, event_date, max(order_cnt) AS order_cnt, baseline FROM peaked GROUP BY ALL)
WHERE src_ip IS NOT NULL AND order_cnt > baseline
"""

SOURCE_SESSIONS = f"""
WITH {PULLS_CTE},
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time) AS gap
    FROM pulls WHERE event_time IS NOT NULL),
numbered AS (
    SELECT *, sum(if(gap > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY src_ip ORDER BY event_time) AS number
    FROM gaps)
SELECT src_ip, min(event_time) AS session_start, max(event_time) AS session_end, count(DISTINCT event_id) AS pulls,
       count(DISTINCT order_id) AS orders, count(DISTINCT owner_id) AS owners
FROM numbered GROUP BY src_ip, number
"""

APP_WINDOW_ALERTS = """
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, gmt_create) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM case_calls WHERE gmt_create IS NOT NULL AND appkey IS NOT NULL AND order_id IS NOT NULL),
totals AS (SELECT window_start, count(DISTINCT order_id) AS total_orders FROM windowed GROUP BY ALL)
SELECT window_start, appkey, count(DISTINCT order_id) AS app_orders, total_orders, count(DISTINCT seller_id) AS sellers
FROM windowed JOIN totals USING (window_start) WHERE appkey <> '900000001'
GROUP BY ALL HAVING sellers >= 100 OR 5 * app_orders >= total_orders
"""

SELLER_TOP_SUSPECTS = f"""
SELECT event_date, seller_id, appkey, posterior, count(*) OVER seller_day AS apps
FROM ({POSTERIOR_BY_SELLER_ID}) WINDOW seller_day AS (PARTITION BY event_date, seller_id)
QUALIFY row_number() OVER (seller_day ORDER BY weight DESC, appkey) = 1
"""

CASE_PULL_MATCHES = f"""
WITH {PULLS_CTE}
SELECT DISTINCT event_id, gmt_create, order_id, src_ip, user_id, event_time,
       date_diff('second', gmt_create, event_time) AS delay_seconds
FROM pulls JOIN case_calls USING (order_id)
WHERE is_foreign AND event_time BETWEEN gmt_create AND gmt_create + INTERVAL 72 HOUR
"""
