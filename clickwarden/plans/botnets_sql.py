"""DuckDB reference queries for the jobs in :mod:`clickwarden.plans.botnets`."""

from clickwarden.plans.common_sql import floor_div, seconds

_LINKS_CTES = f"""hits AS (
    SELECT DISTINCT ip, url, {seconds("event_time")} AS second_s
    FROM site_events
    WHERE ip IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL),
traces AS (
    SELECT ip, {floor_div("second_s", 60)} * 60 AS minute_s,
           list_sort(list((url, second_s))) AS trace
    FROM hits
    GROUP BY ip, minute_s
    HAVING count(*) >= 5),
links AS MATERIALIZED (
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_minutes,
           sum(len(trace))::BIGINT AS shared_hits,
           make_timestamp(min(minute_s) * 1000000) AS first_minute
    FROM traces a JOIN traces b USING (minute_s, trace)
    WHERE a.ip <> b.ip
    GROUP BY ALL)"""

LOCKSTEP_PAIRS = f"WITH {_LINKS_CTES} SELECT * FROM links WHERE ip_a < ip_b"

BOTNET_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTES},
reach AS (
    SELECT DISTINCT ip_a AS ip, ip_a AS other FROM links
    UNION
    SELECT ip, ip_b FROM reach JOIN links ON ip_a = other)
SELECT ip, min(other) AS group_ip, count(*) AS group_size FROM reach GROUP BY ip
"""

HOPS_FROM_LISTED = f"""
WITH RECURSIVE {_LINKS_CTES},
walks AS (
    SELECT DISTINCT ip, 0 AS hops, ip AS nearest_ip FROM registry_entries
    UNION ALL
    SELECT ip_b, hops + 1, min(nearest_ip)
    FROM walks JOIN links ON ip_a = ip
    WHERE hops < (SELECT count(DISTINCT ip_a) FROM links)
    GROUP BY ALL)
SELECT * FROM walks QUALIFY hops = min(hops) OVER (PARTITION BY ip) AND hops > 0
"""

_RISK_ITERATION_CTES = ",\n".join(f"""risk_{iteration + 1} AS MATERIALIZED (
    SELECT ip, known, count(*) AS slots, if(known, 1, 0.85 * avg(slot_value)) AS risk
    FROM (SELECT *, avg(risk) OVER (PARTITION BY url, minute_no) AS slot_value
          FROM visits JOIN risk_{iteration} USING (ip))
    GROUP BY ip, known)""" for iteration in range(10))

RISK_PROPAGATION = f"""
WITH visits AS MATERIALIZED (
    SELECT DISTINCT ip, url, {floor_div(seconds("arrived_at"), 60)} AS minute_no
    FROM site_events
    WHERE ip IS NOT NULL AND url IS NOT NULL),
risk_0 AS (
    SELECT *, known::DOUBLE AS risk
    FROM (SELECT DISTINCT ip, ip IN (SELECT ip FROM registry_entries) AS known FROM visits)),
{_RISK_ITERATION_CTES}
SELECT * FROM risk_10
"""
