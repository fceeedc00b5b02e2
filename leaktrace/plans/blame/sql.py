"""Reference SQL queries for the expected output of the prior and posterior jobs."""

from leaktrace.plans.apps.sql import APP_CASE_ALERT
from leaktrace.plans.sql import CALLS_CTE, day_of, ratio

HISTORY_FILTER = "ds <= '20141025'"
CURRENT_FILTER = "ds >= '20141026' AND event_date >= '20141026'"
_WEIGHT = "round(case_share::DECIMAL(19,5) * prior::DECIMAL(19,5), 3)::DECIMAL(28,3)"
_POSTERIOR = ratio("weight * 1000", "mass * 1000", 3, 28)

# ``period`` is 'past' for historical calls and the order creation day for current cases.
_NICK_SHARES_CTES = f"""periods AS (
    SELECT *, 'past' AS period FROM case_calls WHERE {HISTORY_FILTER}
    UNION ALL SELECT * FROM (SELECT *, {day_of("gmt_create")} AS event_date FROM case_calls) WHERE {CURRENT_FILTER}),
counts AS (SELECT period, seller_id, seller_nick, appkey, count(DISTINCT order_id) AS n FROM periods GROUP BY ALL),
totals AS (SELECT period, seller_id, seller_nick, sum(n)::BIGINT AS total FROM counts GROUP BY ALL),
shares AS (
    SELECT counts.*, total, {ratio("n", "total", 5)} AS share FROM counts LEFT JOIN totals USING (period, seller_id)),
weights AS (
    SELECT *, {_WEIGHT} AS weight
    FROM (SELECT c.period, c.seller_id, c.seller_nick, c.appkey, c.share AS case_share, coalesce(p.share, 1) AS prior
          FROM shares c LEFT JOIN shares p ON p.period = 'past' AND p.seller_id = c.seller_id AND p.appkey = c.appkey
          WHERE c.period <> 'past'))"""

SELLER_APP_ORDERS = f"""
WITH {_NICK_SHARES_CTES} SELECT seller_id, seller_nick, appkey, n AS orders FROM counts WHERE period = 'past'
"""

SELLER_CALL_TOTALS = f"""
WITH {_NICK_SHARES_CTES} SELECT seller_id, seller_nick, total FROM totals WHERE period = 'past'
"""

SELLER_CASE_SHARES = f"""
WITH {_NICK_SHARES_CTES}
SELECT period AS event_date, seller_id, seller_nick, appkey, n AS orders, total, share AS case_share
FROM shares WHERE period <> 'past'
"""

SELLER_APP_PRIOR = f"""
WITH {_NICK_SHARES_CTES}
SELECT '20141027' AS event_date, seller_id, seller_nick, appkey, share AS app_prior_prob
FROM shares WHERE period = 'past'
"""

SELLER_APP_WEIGHTS = f"""
WITH {_NICK_SHARES_CTES}
SELECT period AS create_date, seller_id, seller_nick, appkey, case_share AS app_base_prob,
       prior AS app_prior_prob, weight AS s_bayes_app_prob
FROM weights
"""

SELLER_APP_POSTERIOR = f"""
WITH {_NICK_SHARES_CTES},
masses AS (SELECT period, seller_id, sum(weight) AS mass FROM weights GROUP BY period, seller_id, seller_nick)
SELECT period AS event_date, seller_id, seller_nick, appkey, weight AS s_bayes_app_prob,
       mass::DECIMAL(28,3) AS s_bayes_prob, {_POSTERIOR} AS app_poster_prob
FROM weights JOIN masses USING (period, seller_id)
"""

_HISTORY_CTE = f"""past AS (
    SELECT *, sum(n) OVER (PARTITION BY seller_id)::BIGINT AS total
    FROM (SELECT seller_id, appkey, count(DISTINCT order_id) AS n FROM calls WHERE {HISTORY_FILTER} GROUP BY ALL))"""

RUNNING_PRIOR = f"""
WITH {CALLS_CTE}, {_HISTORY_CTE}
SELECT seller_id, appkey, n AS app_orders, total AS seller_total, {ratio("n", "total", 5)} AS prior FROM past
"""


def _cases_cte(condition: str) -> str:
    return f"""cases AS (
    SELECT *, sum(n) OVER (PARTITION BY event_date, seller_id) AS total
    FROM (SELECT event_date, seller_id, appkey, count(DISTINCT order_id) AS n
          FROM calls WHERE {condition} GROUP BY ALL))"""


_WEIGHTED_CTE = f"""weighed AS (
    SELECT *, sum(weight) OVER (PARTITION BY event_date, seller_id) AS mass
    FROM (SELECT *, {_WEIGHT} AS weight FROM evidence))"""

POSTERIOR_BY_SELLER_ID = f"""
WITH {CALLS_CTE}, {_HISTORY_CTE}, {_cases_cte(CURRENT_FILTER)},
evidence AS (
    SELECT event_date, seller_id, appkey, {ratio("c.n", "c.total", 5)} AS case_share,
           coalesce({ratio("p.n", "p.total", 5)}, 1) AS prior, p.n IS NULL AS new_app
    FROM cases c LEFT JOIN past p USING (seller_id, appkey)),
{_WEIGHTED_CTE}
SELECT * EXCLUDE (mass), {_POSTERIOR} AS posterior,
       rank() OVER (PARTITION BY event_date, seller_id ORDER BY weight DESC)::INT AS suspect_rank
FROM weighed
"""

POSTERIOR_WALK_FORWARD = f"""
WITH {CALLS_CTE}, {_cases_cte("ds >= event_date")},
known AS (
    SELECT *, sum(n) OVER (PARTITION BY event_date, seller_id) AS total
    FROM (SELECT d.event_date, d.seller_id, h.appkey, count(DISTINCT h.order_id) AS n
          FROM (SELECT DISTINCT event_date, seller_id FROM cases) d
          JOIN calls h ON h.seller_id = d.seller_id AND h.ds < d.event_date GROUP BY ALL)),
evidence AS (
    SELECT event_date, seller_id, appkey, {ratio("c.n", "c.total", 5)} AS case_share,
           coalesce({ratio("k.n", "k.total", 5)}, 1) AS prior
    FROM cases c LEFT JOIN known k USING (event_date, seller_id, appkey)),
{_WEIGHTED_CTE}
SELECT * EXCLUDE (mass), {_POSTERIOR} AS posterior FROM weighed
"""

APP_SUSPICION_RANKING = f"""
SELECT appkey, count(DISTINCT seller_id) AS sellers, count(*) AS seller_days,
       count(*) FILTER (suspect_rank = 1) AS top_days, count(DISTINCT seller_id) FILTER (new_app) AS new_app_sellers,
       sum(posterior)::DECIMAL(28,3) AS posterior_sum, rank() OVER (ORDER BY sum(posterior) DESC) AS app_rank
FROM ({POSTERIOR_BY_SELLER_ID}) WHERE posterior IS NOT NULL AND appkey <> '900000001' GROUP BY appkey
"""

ALERTED_APP_SELLERS = f"""
SELECT appkey, seller_id, count(*) AS case_days, min(event_date) AS first_date, max(event_date) AS last_date,
       max(posterior) AS max_posterior, count(posterior) FILTER (suspect_rank = 1) AS top_days
FROM ({POSTERIOR_BY_SELLER_ID}) WHERE appkey IN (SELECT appkey FROM ({APP_CASE_ALERT})) GROUP BY ALL
"""

NEW_APP_SPREAD = f"""
WITH {CALLS_CTE},
history AS (SELECT * FROM calls WHERE {HISTORY_FILTER}),
sorted AS (
    SELECT *, CASE
        WHEN EXISTS (SELECT 1 FROM history h WHERE h.seller_id = c.seller_id AND h.appkey = c.appkey) THEN 'known'
        WHEN seller_id IN (SELECT seller_id FROM history) THEN 'switched' ELSE 'first' END AS kind
    FROM calls c WHERE {CURRENT_FILTER})
SELECT appkey, count(DISTINCT seller_id) FILTER (kind = 'known') AS known_sellers,
       count(DISTINCT seller_id) FILTER (kind = 'switched') AS switched_sellers,
       count(DISTINCT seller_id) FILTER (kind = 'first') AS first_case_sellers,
       count(DISTINCT order_id) FILTER (kind = 'switched') AS switched_orders,
       appkey NOT IN (SELECT appkey FROM history) AS app_is_new
FROM sorted GROUP BY appkey
"""

POSTERIOR_BACKTEST = f"""
WITH scored AS ({POSTERIOR_BY_SELLER_ID}),
methods(method) AS (VALUES ('posterior'), ('case_share'), ('prior')),
scores AS (
    SELECT method, seller_id, appkey,
           CASE method WHEN 'posterior' THEN sum(coalesce(posterior, 0))::DECIMAL(28,5)
                       WHEN 'case_share' THEN sum(case_share) ELSE max(prior) END AS score
    FROM scored, methods WHERE seller_id IN (SELECT seller_id FROM case_verdicts WHERE appkey IS NOT NULL)
    GROUP BY method, seller_id, appkey),
picks AS (SELECT method, seller_id, first(appkey ORDER BY score DESC, appkey) AS appkey FROM scores GROUP BY ALL),
tally AS (
    SELECT method, count(DISTINCT p.seller_id) AS sellers, count(DISTINCT v.seller_id) AS hits
    FROM methods LEFT JOIN picks p USING (method)
    LEFT JOIN case_verdicts v ON v.seller_id = p.seller_id AND v.appkey = p.appkey GROUP BY method)
SELECT *, hits / nullif(sellers, 0) AS hit_rate FROM tally
"""

SELLER_NICK_HISTORY = """
WITH counts AS (
    SELECT seller_id, ds, seller_nick, count(DISTINCT order_id) AS n FROM case_calls
    WHERE seller_id IS NOT NULL AND seller_nick IS NOT NULL GROUP BY ALL),
daily AS (SELECT seller_id, ds, first(seller_nick ORDER BY n DESC, seller_nick) AS nick FROM counts GROUP BY ALL),
starts AS (SELECT * FROM daily QUALIFY nick IS DISTINCT FROM lag(nick) OVER (PARTITION BY seller_id ORDER BY ds))
SELECT s.seller_id, s.ds AS valid_from, min(later.ds) AS valid_to, s.nick AS seller_nick
FROM starts s LEFT JOIN starts later ON later.seller_id = s.seller_id AND later.ds > s.ds GROUP BY ALL
"""

APP_PAIR_OVERLAP = """
WITH reads AS (
    SELECT *, count(*) OVER (PARTITION BY appkey) AS orders
    FROM (SELECT DISTINCT appkey, order_id FROM case_calls WHERE appkey <> '900000001' AND order_id IS NOT NULL)),
pairs AS (
    SELECT a.appkey AS app_a, b.appkey AS app_b, a.orders AS orders_a, b.orders AS orders_b, count(*) AS shared_orders
    FROM reads a JOIN reads b ON a.order_id = b.order_id AND a.appkey < b.appkey GROUP BY ALL)
SELECT *, shared_orders / (orders_a + orders_b - shared_orders) AS jaccard,
       shared_orders / least(orders_a, orders_b) AS containment
FROM pairs
"""

SMOOTHED_PRIORS = f"""
WITH {CALLS_CTE},
counts AS (
    SELECT seller_id, appkey, until, count(DISTINCT order_id) FILTER (ds <= until) AS n,
           count(DISTINCT order_id) FILTER ({HISTORY_FILTER}) AS history
    FROM calls, (VALUES ('20141018'), ('20141025')) periods(until) GROUP BY ALL),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY until, seller_id) AS s,
           sum(n) OVER (PARTITION BY until, appkey) / greatest(sum(n) OVER (PARTITION BY until), 1) AS g
    FROM counts),
smoothed AS (
    SELECT *, (n + alpha * g) / (s + alpha) AS smoothed_prior
    FROM margins, (SELECT pow(2, range) AS alpha FROM range(-2, 5))),
best AS (
    SELECT alpha FROM smoothed WHERE until = '20141018' GROUP BY alpha
    ORDER BY round(sum((history - n) * ln(if(g > 0, smoothed_prior, 1))), 9) DESC, alpha LIMIT 1)
SELECT seller_id, appkey, alpha, smoothed_prior FROM smoothed JOIN best USING (alpha) WHERE until = '20141025'
"""

SORTED_CALL_DELAYS = """
SELECT appkey, list_sort(list(date_diff('second', gmt_create, call_time)))
FROM (SELECT DISTINCT appkey, order_id, gmt_create, call_time FROM case_calls)
WHERE appkey IS NOT NULL AND order_id IS NOT NULL AND call_time >= gmt_create GROUP BY ALL
"""
