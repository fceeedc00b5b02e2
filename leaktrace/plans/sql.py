"""Shared expressions and CTEs for the jobs' reference SQL queries.

Each subpackage has an ``sql`` module of unoptimized DuckDB queries that define the expected output of its
jobs on the default run days. The tests compare every job with its reference query.
"""

from __future__ import annotations


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the quotient of two integers, scaled by ``10**scale`` and rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    rounded = f"((2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"(sign({dividend}) * sign({divisor}) * {rounded})"


def ratio(numerator: str, denominator: str, scale: int, precision: int = 20) -> str:
    """Return SQL for the quotient of two integers as a decimal rounded to ``scale`` places."""
    unit = f"0.{1:0{scale}d}"
    return f"({divide_half_up(numerator, denominator, scale)}::DECIMAL(28,0) * {unit})::DECIMAL({precision},{scale})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL that formats the quotient of two integers as a whole-number percentage."""
    return f"({divide_half_up(numerator, denominator, 2)}::VARCHAR || '%')"


def growth(count: str, baseline: str) -> str:
    """Return SQL for the percentage growth over a baseline, formatted as in the reports."""
    return f"CASE WHEN {baseline} = 0 THEN '+∞' ELSE {percent(f'{count} - {baseline}', baseline)} END"


def date_of(day: str) -> str:
    return f"strptime({day}, '%Y%m%d')::DATE"


def day_of(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m%d')"


PULLS_CTE = f"""pulls AS (
    SELECT *, dst_addr AS src_ip, coalesce(user_id <> owner_id, false) AS is_foreign, {date_of("ds")} AS date
    FROM order_events
    WHERE event_type = 'order_id' AND dest_type = 'IP' AND src_channel = 'WEB_A' AND ext_type = 'WEB_A_URL'
      AND dst_addr IS NOT NULL)"""

SERIES_CTE = f"""series AS (
    SELECT src_ip, event_date, {date_of("event_date")} AS date,
           CASE WHEN regexp_full_match(trim(order_id_cnt_uv, ' '), '[0-9]+')
                THEN try_cast(trim(order_id_cnt_uv, ' ') AS BIGINT) END AS order_cnt
    FROM source_day_series)"""

CALLS_CTE = f"""calls AS (
    SELECT *, {day_of("gmt_create")} AS event_date FROM case_calls
    WHERE seller_id IS NOT NULL AND appkey IS NOT NULL AND order_id IS NOT NULL)"""

LOCATION_REPORTS_CTE = """sightings AS (
    SELECT *, left(location_city, -1) AS city FROM device_locations
    WHERE cuid <> '' AND length(location_city) > 1)"""

# ``nano`` is the share scaled by 10^9, so that it can be used in integer division.
APP_REPORTS_CTE = """reports AS (
    SELECT *, (share * 1000000000)::HUGEINT AS nano
    FROM (SELECT * EXCLUDE (number),
                 CASE WHEN regexp_full_match(number, '[0-9]+([.][0-9]+)?')
                      THEN try_cast(number AS DECIMAL(23,9)) END AS share
          FROM (SELECT *, trim(split_part(caseo_ratio, '%', 1), ' ') AS number FROM app_day_reports)))"""
