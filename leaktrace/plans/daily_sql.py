"""Reference SQL for the expected output of the daily run and the catalog setup."""

from leaktrace.plans.apps.sql import APP_ALERT_BACKFILL, APP_CASE_ALERT
from leaktrace.plans.blame.sql import SELLER_APP_POSTERIOR, SELLER_APP_PRIOR
from leaktrace.plans.flow.sql import ORDER_FLOW_BACKFILL, ORDER_FLOW_REPORT
from leaktrace.plans.location.sql import DEVICE_CITY_EXPORT

DAILY_ROW_COUNTS = f"""
SELECT 'device_city_export' AS job, '20141226' AS ds, count(*) AS row_count FROM ({DEVICE_CITY_EXPORT})
UNION ALL SELECT 'app_case_alert', '20141027', count(*) FROM ({APP_CASE_ALERT})
UNION ALL SELECT 'seller_app_prior', '20141027', count(*) FROM ({SELLER_APP_PRIOR})
UNION ALL SELECT 'seller_app_posterior', '20141027', count(*) FROM ({SELLER_APP_POSTERIOR})
UNION ALL SELECT 'order_flow_report', '20141027', count(*) FROM ({ORDER_FLOW_REPORT})
"""

CATALOG_PARTITIONS = f"""
WITH alert_days AS (SELECT ds FROM app_day_reports UNION SELECT '20141027'),
report_days AS (SELECT ds FROM source_day_monitor UNION SELECT '20141027')
SELECT job, job AS table_name, ds, row_count FROM ({DAILY_ROW_COUNTS}) WHERE job <> 'device_city_export'
UNION ALL SELECT 'app_alert_backfill', 'app_case_alert', ds, count(appkey)
FROM alert_days LEFT JOIN ({APP_ALERT_BACKFILL}) USING (ds) GROUP BY ds
UNION ALL SELECT 'order_flow_backfill', 'order_flow_report', ds, count(event_date)
FROM report_days LEFT JOIN ({ORDER_FLOW_BACKFILL}) ON event_date = ds::BIGINT GROUP BY ds
"""
