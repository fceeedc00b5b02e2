"""Reference SQL queries that define the expected output of the location jobs."""

from leaktrace.plans.sql import LOCATION_REPORTS_CTE, date_of, day_of, ratio

DEVICE_CITY_EXPORT = f"""
WITH {LOCATION_REPORTS_CTE}
SELECT DISTINCT cuid, city FROM sightings WHERE event_day = '20141226' AND event_product = 'lbs'
"""

LOCATION_LOG_LOAD = r"""
WITH fields AS (
    SELECT line_id, raw_line, len(f) AS width, nullif(f[1], '\N') AS cuid, nullif(f[2], '\N') AS city,
           nullif(f[3], '\N') AS day, nullif(f[4], '\N') AS product, nullif(f[5], '\N') AS moment
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM location_dump)),
judged AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN width <> 5 THEN 'field_count'
        WHEN day IS NULL OR day LIKE '0000%'
          OR strftime(try_strptime(day, '%Y%m%d'), '%Y%m%d') IS DISTINCT FROM day THEN 'bad_day'
        WHEN moment LIKE '0000%'
          OR strftime(try_strptime(moment, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM moment
          THEN 'bad_time'
        ELSE 'loaded' END AS status
    FROM fields)
SELECT j.line_id, j.status, l.cuid, l.city AS location_city, l.day AS event_day, l.product AS event_product,
       try_cast(l.moment AS TIMESTAMP) AS event_time
FROM judged j LEFT JOIN judged l ON l.line_id = j.line_id AND l.status = 'loaded'
"""

CITY_DEVICE_DISTRIBUTION = f"""
WITH {LOCATION_REPORTS_CTE},
present AS (
    SELECT DISTINCT event_day, {date_of("event_day")} AS date, city, cuid
    FROM sightings WHERE event_product = 'lbs'),
cities AS (
    SELECT t.event_day, t.city, count(*) AS devices, count(*) - count(y.cuid) AS new_devices
    FROM present t LEFT JOIN present y ON y.date = t.date - 1 AND y.city = t.city AND y.cuid = t.cuid
    GROUP BY ALL)
SELECT event_day, city, devices, {ratio("devices", "total", 5)} AS device_share, new_devices
FROM (SELECT *, sum(devices) OVER (PARTITION BY event_day) AS total FROM cities)
"""

DEVICE_HOME_CITY = f"""
WITH {LOCATION_REPORTS_CTE},
stays AS (SELECT cuid, city, count(DISTINCT event_day) AS n, max(event_day) AS last_day FROM sightings GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (device ORDER BY n DESC, last_day DESC, city) AS place,
           count(*) OVER device AS cities, sum(n) OVER device AS total
    FROM stays WINDOW device AS (PARTITION BY cuid))
SELECT cuid, city AS home_city, n AS home_days, cities, {ratio("n", "total", 5)} AS home_share
FROM placed WHERE place = 1
"""

CITY_MOVE_FLOWS = f"""
WITH {LOCATION_REPORTS_CTE},
steps AS (
    SELECT *, lag(city) OVER (PARTITION BY cuid ORDER BY event_time, city) AS from_city
    FROM (SELECT DISTINCT cuid, event_time, city FROM sightings WHERE event_time IS NOT NULL))
SELECT {day_of("event_time")} AS move_date, from_city, city AS to_city, count(*) AS moves,
       count(DISTINCT cuid) AS devices
FROM steps WHERE from_city <> city GROUP BY ALL
"""

DEVICE_CURRENT_CITY = f"""
WITH {LOCATION_REPORTS_CTE}
SELECT cuid, first(city ORDER BY event_time DESC, city) AS city, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM sightings WHERE event_product = 'lbs' AND event_time IS NOT NULL GROUP BY cuid
"""
