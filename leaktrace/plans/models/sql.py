"""Reference SQL for the exactly reproducible parts of the model outputs and for their evaluation baselines."""

from leaktrace.plans.sql import CALLS_CTE, PULLS_CTE, SERIES_CTE

SOURCE_LABELS = "SELECT src_ip, ds, bool_or(abusive) FROM source_verdicts WHERE abusive IS NOT NULL GROUP BY ALL"

SOURCE_PROFILES = f"""
WITH {PULLS_CTE}
SELECT src_ip, ln(1 + count(DISTINCT order_id)), ln(1 + count(DISTINCT owner_id)), avg(is_foreign::INT),
       count(*) FILTER (hour(event_time) < 6) / count(*)
FROM (SELECT DISTINCT * FROM pulls) GROUP BY ALL HAVING count(*) >= 5
"""

OPEN_CANDIDATES = f"""
WITH {CALLS_CTE} SELECT DISTINCT seller_id, appkey FROM calls
WHERE seller_id NOT IN (SELECT seller_id FROM case_verdicts WHERE closed_ds <= '20141029')
"""

DAILY_COUNTS = f"""
WITH {SERIES_CTE} SELECT src_ip, event_date, max(order_cnt) AS n FROM series
WHERE src_ip IS NOT NULL AND order_cnt IS NOT NULL GROUP BY ALL
"""

TRAINING_MEDIANS = f"""
SELECT src_ip, median(n) FROM ({DAILY_COUNTS}) WHERE event_date <= '20141024' GROUP BY ALL HAVING count(*) >= 14
"""

OPEN_ORDERS = """
SELECT order_id, min(ds) AS first_ds,
       order_id IN (SELECT order_id FROM case_calls WHERE ds <= '20141031' AND order_id IS NOT NULL) AS later_case
FROM order_events ANTI JOIN (SELECT order_id FROM case_calls WHERE ds <= '20141025') USING (order_id)
WHERE ds <= '20141025' AND order_id IS NOT NULL GROUP BY order_id
"""
