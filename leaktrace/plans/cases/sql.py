"""Reference SQL for the expected output of the case order jobs."""

from leaktrace.plans.sql import date_of, day_of

CASE_EVIDENCE = """
WITH orders AS (SELECT order_id, min(ds) AS reported_ds FROM case_calls GROUP BY ALL),
steps AS (
    SELECT order_id, 'read' AS kind, event_time AS step_time, dst_addr AS reader, event_id, event_type, user_id, url
    FROM order_events
    UNION SELECT order_id, 'call', call_time, appkey, NULL, NULL, NULL, NULL FROM case_calls)
SELECT order_id, reported_ds, (row_number() OVER trail)::INT AS step_no, steps.* EXCLUDE (order_id),
       date_diff('second', lag(step_time) OVER trail, step_time) AS gap_seconds
FROM orders JOIN steps USING (order_id)
WINDOW trail AS (PARTITION BY order_id ORDER BY step_time NULLS LAST, kind, reader NULLS LAST, event_id)
"""

SELLER_LEAK_SCREENING = """
WITH sellers AS (
    SELECT owner_id AS seller_id, count(DISTINCT order_id) AS n,
           count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM case_calls)) AS k
    FROM order_events WHERE owner_id IS NOT NULL AND order_id IS NOT NULL GROUP BY owner_id),
terms AS (SELECT *, (SELECT sum(k) / sum(n) FROM sellers) AS rate, unnest(generate_series(k, n)) AS j FROM sellers),
tested AS MATERIALIZED (
    SELECT seller_id, n, k, rate, CASE WHEN k = 0 OR rate = 1 THEN 1 ELSE sum(exp(
        lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(nullif(rate, 0)) + (n - j) * ln(nullif(1 - rate, 0))
    ) ORDER BY j) END AS chance, CASE WHEN chance < 1e-200 THEN 0 ELSE chance END AS p
    FROM terms GROUP BY seller_id, n, k, rate)
SELECT seller_id, n AS orders, k AS case_orders, n * rate AS expected_cases, p AS p_value,
       min(adjusted) OVER (ORDER BY p DESC) AS q_value, q_value <= 0.05 AS flagged
FROM (SELECT *, p / cume_dist() OVER (ORDER BY p) AS adjusted FROM tested)
"""

CASE_COUNT_NOWCAST = f"""
WITH cases AS (
    SELECT appkey, {day_of("gmt_create")} AS event_date, (DATE '2014-10-27' - gmt_create::DATE)::INT AS age_days,
           order_id, min({date_of("ds")} - gmt_create::DATE) AS delay
    FROM case_calls
    WHERE ds BETWEEN {day_of("gmt_create")} AND '20141027' AND appkey IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL),
factors AS (
    SELECT k, count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0) AS factor
    FROM (SELECT DISTINCT delay - 1 AS k FROM cases) JOIN cases ON age_days > k GROUP BY k),
reported AS (SELECT appkey, event_date, age_days, count(*) AS reported_orders FROM cases GROUP BY ALL)
SELECT *, reported_orders / completeness AS expected_orders
FROM (SELECT *, 1 / coalesce((SELECT product(factor) FROM factors WHERE k >= age_days), 1) AS completeness
      FROM reported)
"""
