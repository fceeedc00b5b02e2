"""Reference SQL for the network jobs that can be expressed as short queries."""

from leaktrace.plans.sql import PULLS_CTE

ACCOUNT_RINGS = f"""
WITH RECURSIVE {PULLS_CTE},
links AS (SELECT DISTINCT src_ip, user_id FROM pulls WHERE is_foreign AND src_ip NOT IN ('', 'unknown')),
reached(src_ip, origin) AS (
    SELECT src_ip, src_ip FROM links
    UNION SELECT b.src_ip, origin FROM reached JOIN links a USING (src_ip) JOIN links b USING (user_id)
          WHERE origin < b.src_ip),
named AS (SELECT src_ip, min(origin) AS ring FROM reached GROUP BY ALL),
rings AS (
    SELECT ring, count(DISTINCT src_ip) AS ring_sources, count(DISTINCT user_id) AS ring_accounts
    FROM named JOIN links USING (src_ip) GROUP BY ALL)
SELECT * FROM named JOIN rings USING (ring)
"""

LOOKALIKE_SOURCES = f"""
WITH {PULLS_CTE},
reached AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS n
    FROM (SELECT DISTINCT src_ip, owner_id FROM pulls WHERE owner_id IS NOT NULL AND src_ip NOT IN ('', 'unknown'))
    QUALIFY n >= 10)
SELECT a.src_ip AS src_a, b.src_ip AS src_b, count(*) AS shared_sellers, count(*) / (a.n + b.n - count(*)) AS similarity
FROM reached a JOIN reached b ON a.owner_id = b.owner_id AND a.src_ip < b.src_ip
GROUP BY a.src_ip, b.src_ip, a.n, b.n HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))
"""
