"""Reference SQL queries equivalent to the app jobs."""

from leaktrace.plans.sql import APP_REPORTS_CTE, date_of, day_of, ratio

_REASONS_CTES = f"""{APP_REPORTS_CTE},
aged AS (
    SELECT *, {date_of("ds")} - {date_of("event_date")} AS age FROM reports
    WHERE appkey IS NOT NULL AND title IS NOT NULL),
rises AS (
    SELECT ds, appkey, title, {ratio("b.nano - a.nano", "a.nano", 2)} AS rise
    FROM aged a JOIN aged b USING (ds, appkey, title)
    WHERE a.age = 2 AND b.age = 1 AND a.share >= 15 AND b.share >= 15),
reasons AS (
    SELECT ds, appkey, title, 'sellers' AS reason, total_seller_day::DOUBLE AS measure
    FROM aged WHERE age = 2 AND total_seller_day >= 100
    UNION ALL SELECT ds, appkey, title, 'share', share::DOUBLE FROM aged WHERE age = 2 AND share >= 20
    UNION ALL SELECT ds, appkey, title, 'growth', rise::DOUBLE FROM rises WHERE rise >= 0.2)"""

APP_ALERT_BACKFILL = f"""
WITH {_REASONS_CTES}
SELECT * FROM app_day_reports SEMI JOIN reasons USING (ds, appkey, title) WHERE appkey <> '900000001'
"""

APP_CASE_ALERT = f"""
SELECT * EXCLUDE (ds) FROM ({APP_ALERT_BACKFILL}) WHERE ds = '20141027'
"""

APP_ALERT_REASONS = f"""
WITH {_REASONS_CTES}
SELECT appkey, title, reason, max(measure) AS measure FROM reasons WHERE ds = '20141027' GROUP BY ALL
"""

APP_LEVEL_FLAGS = f"""
WITH {_REASONS_CTES}
SELECT DISTINCT appkey, title FROM reasons WHERE ds = '20141027' AND reason <> 'growth'
"""

APP_GROWTH_FLAGS = f"""
WITH {_REASONS_CTES}
SELECT appkey, title, max(rise) AS raise_ratio FROM rises WHERE ds = '20141027' AND rise >= 0.2 GROUP BY ALL
"""

APP_SHARE_GROWTH_FULL = f"""
WITH {APP_REPORTS_CTE},
high AS (SELECT * FROM reports WHERE ds = '20141027' AND appkey IS NOT NULL AND title IS NOT NULL AND share >= 15),
grown AS (
    SELECT appkey, title, a.share::DOUBLE AS share_before, b.share::DOUBLE AS share_after,
           {ratio("coalesce(b.nano, a.nano) - a.nano", "a.nano", 2)} AS raise_ratio, a.share IS NULL AS unbounded
    FROM (SELECT * FROM high WHERE event_date = '20141025') a
    FULL JOIN (SELECT * FROM high WHERE event_date = '20141026') b USING (appkey, title))
SELECT *, unbounded OR raise_ratio >= 0.2 AS flagged FROM grown
"""


def _time_of_day_sql(seconds: str) -> str:
    return f"(TIME '00:00:00' + to_seconds(floor({seconds})::BIGINT))::VARCHAR"


APP_DAY_REPORT = f"""
WITH calls AS (
    SELECT *, {day_of("gmt_create")} AS event_date FROM case_calls
    WHERE ds <= '20141027' AND gmt_create IS NOT NULL AND appkey IS NOT NULL AND order_id IS NOT NULL),
totals AS (SELECT event_date, count(DISTINCT order_id) AS total FROM calls GROUP BY ALL),
apps AS (
    SELECT event_date, appkey, title, count(DISTINCT order_id) AS n, count(DISTINCT seller_id) AS sellers
    FROM calls GROUP BY ALL),
times AS (
    SELECT event_date, appkey, title, min(s) AS earliest, avg(s) AS mean, median(s) AS middle
    FROM (SELECT DISTINCT event_date, appkey, title, order_id, call_time, epoch(call_time::TIME) AS s FROM calls)
    GROUP BY ALL)
SELECT a.event_date, a.appkey, a.title, n AS appkey_total_order_day, total AS total_order_day,
       {ratio("100 * n", "total", 2)}::VARCHAR || '%' AS caseo_ratio, sellers AS total_seller_day,
       {_time_of_day_sql("earliest")} AS earliest_call_time, {_time_of_day_sql("mean")} AS avg_call_time,
       {_time_of_day_sql("middle")} AS median_call_time
FROM apps a JOIN totals USING (event_date)
JOIN times t ON t.event_date = a.event_date AND t.appkey = a.appkey AND t.title IS NOT DISTINCT FROM a.title
"""

APP_REPORT_SNAPSHOT_DIFF = """
WITH steps AS (
    SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous FROM (SELECT DISTINCT ds FROM app_day_reports)
    QUALIFY previous IS NOT NULL),
keyed AS (
    SELECT ds AS snapshot, event_date, appkey, title, max(appkey_total_order_day) AS n, max(total_seller_day) AS s
    FROM app_day_reports WHERE event_date IS NOT NULL AND appkey IS NOT NULL AND title IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT ds, event_date, appkey, title,
           CASE WHEN a.snapshot IS NULL THEN 'added' WHEN b.snapshot IS NULL THEN 'removed'
                WHEN a.n IS DISTINCT FROM b.n OR a.s IS DISTINCT FROM b.s THEN 'changed' END AS change_type,
           a.n AS old_orders, b.n AS new_orders, a.s AS old_sellers, b.s AS new_sellers
    FROM (SELECT * FROM keyed JOIN steps ON snapshot = previous) a
    FULL JOIN (SELECT * FROM keyed JOIN steps ON snapshot = ds) b USING (ds, event_date, appkey, title))
SELECT * FROM compared WHERE change_type IS NOT NULL
"""

APP_LEAK_ONSET = f"""
WITH {APP_REPORTS_CTE},
series AS (
    SELECT appkey, event_date, max(nano) AS v FROM reports
    WHERE ds = '20141031' AND event_date IS NOT NULL AND appkey IS NOT NULL AND share IS NOT NULL GROUP BY ALL),
cuts AS (
    SELECT appkey, c.event_date AS onset_date,
           count(*) FILTER (s.event_date < c.event_date) AS n1, sum(s.v) FILTER (s.event_date < c.event_date) AS s1,
           count(*) FILTER (s.event_date >= c.event_date) AS n2, sum(s.v) FILTER (s.event_date >= c.event_date) AS s2
    FROM series c JOIN series s USING (appkey) GROUP BY ALL),
splits AS (SELECT *, s2 * n1 - s1 * n2 AS d FROM cuts WHERE n1 >= 3 AND n2 >= 3 AND s2 * n1 > s1 * n2)
SELECT appkey, onset_date, s1 / 1e9 / n1 AS mean_before, s2 / 1e9 / n2 AS mean_after,
       n1 * n2 / (n1 + n2) * pow(d / 1e9 / n1 / n2, 2) AS gain
FROM splits a
WHERE NOT EXISTS (
    SELECT 1 FROM splits b WHERE b.appkey = a.appkey AND b.d * b.d * a.n1 * a.n2 > a.d * a.d * b.n1 * b.n2)
QUALIFY row_number() OVER (PARTITION BY appkey ORDER BY onset_date) = 1
"""

APP_ALERT_CHANGES = f"""
SELECT appkey, title, CASE WHEN min(ds) = '20141027' THEN 'raised'
                           WHEN max(ds) = '20141026' THEN 'cleared' ELSE 'continued' END AS alert_state
FROM ({APP_ALERT_BACKFILL}) WHERE ds IN ('20141026', '20141027') GROUP BY ALL
"""
