"""Reference SQL for the feed quality checks."""

from leaktrace.plans.sql import APP_REPORTS_CTE, SERIES_CTE, date_of, day_of

APP_REPORT_VALIDATION = f"""
WITH {APP_REPORTS_CTE}
SELECT ds, event_date, appkey, title, caseo_ratio, CASE
    WHEN event_date IS NULL OR appkey IS NULL OR title IS NULL THEN 'missing_key'
    WHEN share IS NULL THEN 'bad_ratio'
    WHEN coalesce(appkey_total_order_day, -1) < 0 OR coalesce(total_order_day, 0) <= 0
      OR coalesce(total_seller_day, -1) < 0 OR appkey_total_order_day > total_order_day THEN 'bad_counts'
    WHEN abs(nano * total_order_day - 100000000000 * appkey_total_order_day::HUGEINT)
       > 50000000 * total_order_day::HUGEINT THEN 'ratio_mismatch'
    WHEN count(*) OVER (PARTITION BY ds, event_date, appkey, title) > 1 THEN 'repeated_key' END AS reason
FROM reports QUALIFY reason IS NOT NULL
"""

FLOW_FEED_RECONCILIATION = f"""
WITH {SERIES_CTE},
m AS (SELECT src_ip, ds, count(*) AS n, max(order_id_cnt_uv) AS cnt FROM source_day_monitor GROUP BY ALL),
s AS (SELECT src_ip, event_date AS ds, count(*) AS n, max(order_cnt) AS cnt FROM series GROUP BY ALL)
SELECT * FROM (
    SELECT src_ip, ds, CASE
        WHEN s.n IS NULL THEN 'monitor_only' WHEN m.n IS NULL THEN 'series_only' WHEN m.n + s.n > 2 THEN 'repeated'
        WHEN m.cnt IS NULL OR s.cnt IS NULL THEN 'no_count' WHEN m.cnt <> s.cnt THEN 'differs' END AS problem,
        coalesce(m.n, 0) AS monitor_rows, coalesce(s.n, 0) AS series_rows, m.cnt AS monitor_cnt, s.cnt AS series_cnt
    FROM m FULL JOIN s USING (src_ip, ds))
WHERE src_ip IS NOT NULL AND problem IS NOT NULL
"""

CASE_KEY_CONFLICTS = """
SELECT * FROM (
    SELECT 'seller_nicks' AS kind, seller_id::VARCHAR AS key_value, count(DISTINCT [seller_nick]) AS variants,
           count(*) AS row_count, min(ds) AS first_ds, max(ds) AS last_ds
    FROM case_calls GROUP BY seller_id
    UNION ALL SELECT 'app_titles', appkey, count(DISTINCT [title]), count(*), min(ds), max(ds)
    FROM case_calls GROUP BY appkey
    UNION ALL SELECT 'order_sellers', order_id::VARCHAR, count(DISTINCT seller_id), count(*), min(ds), max(ds)
    FROM case_calls GROUP BY order_id)
WHERE key_value IS NOT NULL AND variants >= 2
"""

LATE_ARRIVAL_PROFILE = f"""
WITH logs AS (
    SELECT 'order_events' AS feed, event_time AS happened, ds FROM order_events
    UNION ALL SELECT 'case_calls', gmt_create, ds FROM case_calls
    UNION ALL SELECT 'device_locations', event_time, event_day FROM device_locations),
lags AS (
    SELECT feed, {day_of("happened")} AS event_date, ({date_of("ds")} - happened::DATE)::INT AS lag_days
    FROM logs WHERE happened IS NOT NULL)
SELECT feed, event_date, lag_days, count(*) AS row_count, arrived_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed, event_date ORDER BY lag_days) AS arrived_share FROM lags)
GROUP BY ALL
"""

FEED_VOLUMES = f"""
WITH delivered(feed, ds, n) AS (
    SELECT 'order_events', ds, count(*) FROM order_events GROUP BY ALL
    UNION ALL SELECT 'case_calls', ds, count(*) FROM case_calls GROUP BY ALL
    UNION ALL SELECT 'app_day_reports', ds, count(*) FROM app_day_reports GROUP BY ALL
    UNION ALL SELECT 'source_day_monitor', ds, count(*) FROM source_day_monitor GROUP BY ALL
    UNION ALL SELECT 'source_day_series', event_date, count(*) FROM source_day_series GROUP BY ALL
    UNION ALL SELECT 'device_locations', event_day, count(*) FROM device_locations GROUP BY ALL),
dated AS (SELECT feed, {date_of("ds")} AS date, n FROM delivered),
due(feed, date) AS (
    SELECT unnest(['order_events', 'case_calls', 'app_day_reports', 'source_day_monitor', 'source_day_series']),
           DATE '2014-10-31'
    UNION ALL SELECT 'device_locations', DATE '2014-12-31' UNION ALL SELECT feed, date FROM dated),
calendar AS (
    SELECT feed, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM due GROUP BY feed),
compared AS (
    SELECT feed, {day_of("date")} AS ds, coalesce(n, 0) AS row_count,
           (SELECT median(e.n) FROM dated e WHERE e.feed = c.feed AND c.date - e.date BETWEEN 1 AND 7) AS usual_rows
    FROM calendar c LEFT JOIN dated USING (feed, date))
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 3 * row_count < usual_rows THEN 'low'
               WHEN row_count > 3 * usual_rows THEN 'high' ELSE 'usual' END AS status
FROM compared
"""
