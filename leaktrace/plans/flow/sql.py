"""Reference SQL queries that define the expected output of the order-flow jobs."""

from leaktrace.plans.sql import PULLS_CTE, SERIES_CTE, date_of, day_of, growth, percent

_NEW_OWNERS_CTE = """new_owners AS (
    SELECT src_ip, ds, count(DISTINCT owner_id) AS new_owner_cnt FROM pulls t
    WHERE NOT EXISTS (
        SELECT 1 FROM pulls y WHERE y.date = t.date - 1 AND y.src_ip = t.src_ip AND y.owner_id = t.owner_id)
    GROUP BY ALL)"""

TRAILING_PEAK_CTE = """peaked AS (
    SELECT *, (SELECT coalesce(max(e.order_cnt), 0) FROM series e
               WHERE e.src_ip = s.src_ip AND s.date - e.date BETWEEN 1 AND 7) AS baseline
    FROM series s)"""

_NEW_OWNER_RATIO = f"""CASE WHEN new_owner_cnt IS NULL OR owner_id_cnt = 0 THEN 'MISS_OWNER_INFO'
    ELSE {percent("new_owner_cnt", "owner_id_cnt")} END"""

_THRESHOLD_FILTER = (
    "order_id_cnt_uv >= 5000 OR owner_id_cnt >= 800 OR diff_owner_cnt >= 100"
)

ORDER_FLOW_BACKFILL = f"""
WITH {PULLS_CTE}, {SERIES_CTE}, {_NEW_OWNERS_CTE}, {TRAILING_PEAK_CTE}
SELECT ds::BIGINT AS event_date, m.src_ip, city, order_id_cnt_uv, owner_id_cnt, new_owner_cnt,
       {_NEW_OWNER_RATIO} AS new_owner_ratio, diff_owner_cnt, max_order_url,
       order_cnt - baseline AS diff_order_cnt_uv, {growth("order_cnt", "baseline")} AS diff_ratio
FROM source_day_monitor m LEFT JOIN new_owners USING (src_ip, ds)
JOIN peaked p ON p.src_ip = m.src_ip AND p.event_date = m.ds
WHERE {_THRESHOLD_FILTER} OR new_owner_cnt >= 50
"""

ORDER_FLOW_REPORT = f"""
SELECT * FROM ({ORDER_FLOW_BACKFILL}) WHERE event_date = 20141027
"""

SOURCE_TRAILING_PEAK = f"""
WITH {SERIES_CTE}, {TRAILING_PEAK_CTE} SELECT src_ip, order_cnt, baseline FROM peaked WHERE event_date = '20141027'
"""

SOURCE_GROWTH_VS_BASELINE = f"""
SELECT *, order_cnt - baseline AS diff_order_cnt_uv, {growth("order_cnt", "baseline")} AS diff_ratio
FROM ({SOURCE_TRAILING_PEAK})
"""

SOURCE_NEW_OWNER_COUNTS = f"""
WITH {PULLS_CTE}, {_NEW_OWNERS_CTE} SELECT src_ip, new_owner_cnt FROM new_owners WHERE ds = '20141027'
"""

SOURCE_NEW_OWNER_RATIOS = f"""
WITH {PULLS_CTE}, {_NEW_OWNERS_CTE}
SELECT src_ip, owner_id_cnt, new_owner_cnt, {_NEW_OWNER_RATIO} AS new_owner_ratio
FROM source_day_monitor LEFT JOIN new_owners USING (src_ip, ds) WHERE ds = '20141027' AND src_ip IS NOT NULL
"""

NEW_SOURCE_SELLER_PAIRS = """
WITH web AS (
    SELECT * FROM order_events
    WHERE (event_type, dest_type, src_channel, ext_type) = ('order_id', 'IP', 'WEB_A', 'WEB_A_URL'))
SELECT dst_addr AS src_ip, owner_id, count(DISTINCT order_id) AS orders FROM web t
WHERE ds = '20141027' AND NOT EXISTS (
    SELECT 1 FROM web y WHERE y.ds = '20141026' AND y.dst_addr = t.dst_addr AND y.owner_id = t.owner_id)
GROUP BY ALL
"""

SOURCE_SELLER_TURNOVER = f"""
WITH {PULLS_CTE},
today AS (SELECT DISTINCT src_ip, owner_id, date, 1 AS t FROM pulls WHERE owner_id IS NOT NULL),
yesterday AS (SELECT src_ip, owner_id, date + 1 AS date, 1 AS y FROM today)
SELECT src_ip, {day_of("date")} AS ds, count(t) AS sellers, count(*) - count(y) AS new_sellers,
       count(t + y) AS kept_sellers, count(*) - count(t) AS lost_sellers
FROM today FULL JOIN yesterday USING (src_ip, owner_id, date)
WHERE {day_of("date")} <= (SELECT max(ds) FROM order_events) GROUP BY ALL
"""

SELLER_NEW_SOURCE_ALERT = f"""
WITH {PULLS_CTE},
week AS (SELECT * FROM pulls WHERE ds BETWEEN '20141020' AND '20141026' AND owner_id IS NOT NULL),
today AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM week w WHERE w.src_ip = t.src_ip AND w.owner_id = t.owner_id) AS fresh
    FROM pulls t WHERE ds = '20141027' AND owner_id IS NOT NULL)
SELECT owner_id, count(DISTINCT src_ip) AS sources, count(DISTINCT src_ip) FILTER (fresh) AS new_sources,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (fresh) AS new_source_orders,
       count(DISTINCT order_id) FILTER (fresh AND is_foreign) AS foreign_new_orders,
       owner_id IN (SELECT owner_id FROM week) AS had_history
FROM today GROUP BY owner_id HAVING bool_or(fresh)
"""

_DAILY_CTE = """daily AS (
    SELECT src_ip, ds, min(city) AS city, count(DISTINCT order_id) AS order_id_cnt_uv,
           count(DISTINCT owner_id) AS owner_id_cnt, count(DISTINCT order_id) FILTER (is_foreign) AS diff_owner_cnt
    FROM pulls GROUP BY ALL)"""

SOURCE_MONITOR = f"""
WITH {PULLS_CTE}, {_DAILY_CTE},
pages AS (SELECT src_ip, ds, url, count(DISTINCT order_id) AS n FROM pulls WHERE url IS NOT NULL GROUP BY ALL)
SELECT * FROM daily
LEFT JOIN (SELECT src_ip, ds, first(url ORDER BY n DESC, url) AS max_order_url FROM pages GROUP BY ALL)
USING (src_ip, ds)
"""

ORDER_FLOW_FROM_EVENTS = f"""
WITH {PULLS_CTE}, {_DAILY_CTE}, {_NEW_OWNERS_CTE},
flow AS (
    SELECT d.*, coalesce(n.new_owner_cnt, 0) AS new_owner_cnt,
           (SELECT coalesce(max(e.order_id_cnt_uv), 0) FROM daily e
            WHERE e.src_ip = d.src_ip AND e.ds BETWEEN '20141020' AND '20141026') AS baseline
    FROM daily d LEFT JOIN new_owners n USING (src_ip, ds) WHERE d.ds = '20141027')
SELECT src_ip, order_id_cnt_uv, owner_id_cnt, diff_owner_cnt, new_owner_cnt, {_NEW_OWNER_RATIO} AS new_owner_ratio,
       baseline, order_id_cnt_uv - baseline AS diff_order_cnt_uv,
       {growth("order_id_cnt_uv", "baseline")} AS diff_ratio
FROM flow WHERE {_THRESHOLD_FILTER} OR new_owner_cnt >= 50
"""

SUBNET_FLOW_ROLLUP = f"""
WITH {PULLS_CTE},
parsed AS (
    SELECT *, len(o) = 4 AND list_has_all((SELECT list(range::VARCHAR) FROM range(256)), o) AS v4
    FROM (SELECT *, string_split(src_ip, '.') AS o FROM pulls)),
levels AS (
    SELECT *, CASE WHEN v4 THEN concat_ws('.', o[1], o[2], o[3], '0/24') ELSE 'other' END AS subnet FROM parsed
    UNION ALL SELECT *, concat_ws('.', o[1], o[2], '0.0/16') FROM parsed WHERE v4
    UNION ALL SELECT *, 'all' FROM parsed)
SELECT ds, subnet, count(DISTINCT src_ip) AS sources, count(DISTINCT order_id) AS orders,
       count(DISTINCT owner_id) AS owners, count(DISTINCT order_id) FILTER (is_foreign) AS foreign_orders
FROM levels GROUP BY ALL
"""

SOURCE_ALERT_EPISODES = f"""
WITH high AS (
    SELECT src_ip, ds, {date_of("ds")} AS date, max(order_id_cnt_uv) AS n
    FROM source_day_monitor WHERE src_ip IS NOT NULL AND ({_THRESHOLD_FILTER}) GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY src_ip ORDER BY ds) AS episode
    FROM (SELECT *, lag(date) OVER (PARTITION BY src_ip ORDER BY ds) IS DISTINCT FROM date - 1 AS starts FROM high))
SELECT src_ip, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS episode_days, episode::INT AS episode_no,
       max(n) AS peak_orders, max(ds) = (SELECT max(ds) FROM source_day_monitor) AS ongoing
FROM numbered GROUP BY src_ip, episode
"""

SOURCE_ROBUST_OUTLIERS = f"""
WITH {SERIES_CTE},
daily AS (
    SELECT src_ip, event_date, date, max(order_cnt) AS order_cnt FROM series
    WHERE src_ip IS NOT NULL AND order_cnt IS NOT NULL GROUP BY ALL),
history AS (
    SELECT d.*, h.order_cnt::DOUBLE AS past,
           median(h.order_cnt::DOUBLE) OVER (PARTITION BY d.src_ip, d.date) AS median_cnt
    FROM daily d JOIN daily h ON h.src_ip = d.src_ip AND d.date - h.date BETWEEN 1 AND 14)
SELECT * FROM (
    SELECT src_ip, event_date, order_cnt, count(*)::INT AS history_days, median_cnt,
           median(abs(past - median_cnt)) AS mad
    FROM history GROUP BY ALL)
WHERE history_days >= 7 AND order_cnt - median_cnt > 5 * greatest(mad, 1)
"""

FLOW_RULE_BACKTEST = f"""
WITH {PULLS_CTE}, {_NEW_OWNERS_CTE},
labels AS (SELECT src_ip, ds, bool_or(abusive) AS bad FROM source_verdicts WHERE abusive IS NOT NULL GROUP BY ALL),
rules(rule_name) AS (VALUES ('orders'), ('owners'), ('mismatch'), ('new_owners'), ('any')),
firings AS (
    SELECT src_ip, ds, 'orders' AS name FROM source_day_monitor WHERE order_id_cnt_uv >= 5000
    UNION SELECT src_ip, ds, 'owners' FROM source_day_monitor WHERE owner_id_cnt >= 800
    UNION SELECT src_ip, ds, 'mismatch' FROM source_day_monitor WHERE diff_owner_cnt >= 100
    UNION SELECT src_ip, ds, 'new_owners' FROM new_owners WHERE new_owner_cnt >= 50),
outcomes AS (
    SELECT rule_name, bad, EXISTS (
        SELECT 1 FROM firings f WHERE f.src_ip = l.src_ip AND f.ds = l.ds AND rule_name IN (f.name, 'any')) AS fired
    FROM rules LEFT JOIN labels l ON true),
tallies AS (
    SELECT rule_name, count(*) FILTER (fired AND bad) AS true_pos, count(*) FILTER (fired AND NOT bad) AS false_pos,
           count(*) FILTER (NOT fired AND bad) AS false_neg, count(*) FILTER (NOT fired AND NOT bad) AS true_neg
    FROM outcomes GROUP BY ALL)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM tallies
"""

FLOW_LEVEL_SWEEP = f"""
WITH {PULLS_CTE}, {_NEW_OWNERS_CTE},
labels AS (SELECT src_ip, ds, bool_or(abusive) AS bad FROM source_verdicts WHERE abusive IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT src_ip, ds, 'orders' AS rule_name, order_id_cnt_uv AS n FROM source_day_monitor
    UNION ALL SELECT src_ip, ds, 'owners', owner_id_cnt FROM source_day_monitor
    UNION ALL SELECT src_ip, ds, 'mismatch', diff_owner_cnt FROM source_day_monitor
    UNION ALL SELECT src_ip, ds, 'new_owners', new_owner_cnt FROM new_owners),
judged AS (SELECT src_ip, ds, rule_name, bad, max(n) AS n FROM labels JOIN counts USING (src_ip, ds) GROUP BY ALL)
SELECT rule_name, level, count(*) FILTER (bad) AS true_pos, count(*) FILTER (NOT bad) AS false_pos,
       true_pos / count(*) AS precision_rate,
       true_pos / (SELECT nullif(count(*), 0) FROM labels WHERE bad) AS recall_rate
FROM (SELECT DISTINCT rule_name, n AS level FROM judged WHERE n > 0) JOIN judged USING (rule_name)
WHERE n >= level GROUP BY rule_name, level
"""

ACCOUNT_FLOW_ALERT = f"""
WITH {PULLS_CTE},
taken AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY user_id, ds, src_ip) AS at_source
    FROM pulls WHERE is_foreign AND order_id IS NOT NULL)
SELECT user_id, ds, count(DISTINCT order_id) AS foreign_orders, count(DISTINCT owner_id) AS sellers,
       count(DISTINCT src_ip) AS sources, bool_and(at_source < 100) AS spread_thin
FROM taken GROUP BY ALL HAVING foreign_orders >= 100
"""

_IS_CASE = "order_id IN (SELECT order_id FROM case_calls WHERE order_id IS NOT NULL)"

SOURCE_CASE_RATE = f"""
WITH reads AS (
    SELECT *, {_IS_CASE} AS is_case FROM order_events
    WHERE event_type = 'order_id' AND dest_type IN ('IP', 'APPKEY') AND dst_addr IS NOT NULL AND order_id IS NOT NULL),
overall AS (SELECT count(DISTINCT order_id) FILTER (is_case) / count(DISTINCT order_id) AS rate FROM reads),
readers AS (
    SELECT dest_type, dst_addr, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (is_case) AS cases
    FROM reads GROUP BY ALL)
SELECT dest_type, dst_addr, n AS orders, cases AS case_orders, cases / n AS case_rate,
       cases / n / nullif(rate, 0) AS lift
FROM readers, overall
"""

CASE_ORDER_LAST_PULL = f"""
WITH {PULLS_CTE},
reported AS (SELECT order_id, min(ds) AS reported_ds FROM case_calls WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT r.order_id, reported_ds, count(DISTINCT event_id) OVER (PARTITION BY r.order_id) AS foreign_pulls,
       event_time AS pull_time, src_ip, user_id
FROM reported r LEFT JOIN pulls p ON p.order_id = r.order_id AND is_foreign AND {day_of("event_time")} <= reported_ds
QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY event_time DESC, event_id DESC) = 1
"""

REPORTED_SOURCE_EXPOSURE = f"""
WITH {PULLS_CTE}
SELECT owner_id, count(DISTINCT src_ip) AS sources, count(DISTINCT user_id) AS accounts,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER ({_IS_CASE}) AS case_orders,
       min(event_time) AS first_pull, max(event_time) AS last_pull
FROM pulls
WHERE is_foreign AND ds BETWEEN '20141021' AND '20141027' AND src_ip IN (SELECT src_ip FROM ({ORDER_FLOW_REPORT}))
GROUP BY owner_id
"""

SOURCE_ORDER_SERIES = f"""
WITH {PULLS_CTE}
SELECT src_ip, event_date, count(*) AS order_id_cnt_uv, min(delivered) AS first_ds, max(delivered) AS revised_ds
FROM (SELECT src_ip, coalesce({day_of("event_time")}, ds) AS event_date, order_id, min(ds) AS delivered
      FROM pulls WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

SOURCE_SELLER_REGISTRY = f"""
WITH {PULLS_CTE}
SELECT src_ip, owner_id, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS active_days,
       bool_or(is_foreign) AS ever_foreign
FROM pulls WHERE owner_id IS NOT NULL GROUP BY ALL
"""

EXACT_WEEKLY_REACH = f"""
WITH {PULLS_CTE}
SELECT d.src_ip, d.ds, count(DISTINCT p.ds), count(DISTINCT owner_id), count(DISTINCT order_id)
FROM (SELECT DISTINCT src_ip, ds, date FROM pulls) d
JOIN pulls p ON p.src_ip = d.src_ip AND d.date - p.date BETWEEN 0 AND 6 GROUP BY ALL
"""

EXACT_READ_COUNTS = """
SELECT *, sum(n) OVER (PARTITION BY ds, dest_type) FROM (
    SELECT ds, dest_type, dst_addr, count(*) AS n FROM order_events
    WHERE event_type = 'order_id' AND dest_type IS NOT NULL AND dst_addr IS NOT NULL GROUP BY ALL)
"""
