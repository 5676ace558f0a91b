"""DuckDB reference queries for the jobs in :mod:`clickwarden.plans.ban_effects`."""

from clickwarden.plans.common_sql import (
    COUNTED_CTE,
    SERVED_CTE,
    LABELS_CTE,
    listed,
    over_limit,
    utc,
)

BAN_COLLATERAL = f"""
WITH {SERVED_CTE}, {LABELS_CTE}
SELECT site, {utc("arrived_at")}::DATE AS arrival_day,
       count(*) FILTER (is_bot) AS bot_events,
       count(*) FILTER (NOT is_bot) AS people_events,
       count(*) FILTER (is_bot IS NULL) AS undecided_events,
       count(DISTINCT ip) FILTER (NOT is_bot) AS people_ips
FROM served LEFT JOIN verdicts USING (ip)
WHERE {listed("served.ip", "epoch_us(arrived_at)")}
GROUP BY ALL
"""

BAN_RELAPSES = f"""
WITH {COUNTED_CTE},
entries AS (SELECT DISTINCT ip, epoch_us(registered_at) AS from_us FROM registry_entries),
starts AS (SELECT * FROM entries WHERE NOT {listed("entries.ip", "from_us - 1")}),
ends AS (
    SELECT ip, from_us + 600000000 AS until_us
    FROM entries
    WHERE NOT {listed("entries.ip", "from_us + 600000000")}),
bans AS (
    SELECT ip, from_us, min(until_us) AS until_us
    FROM starts JOIN ends USING (ip)
    WHERE until_us > from_us
    GROUP BY ALL),
returns AS (
    SELECT bans.ip, until_us, epoch_us(arrived_at) AS arrived_us, event_s
    FROM bans JOIN counted
      ON counted.ip = bans.ip AND epoch_us(arrived_at) - until_us BETWEEN 0 AND 599999999),
windows AS (
    SELECT ip, until_us, (until_us // 10000000 + tick_no) * 10000000 AS tick_us,
           min(arrived_us - until_us) // 1000 AS silent_ms, count(*) AS cnt,
           {over_limit("count(*)", "max(event_s) - min(event_s)")} AS is_over
    FROM returns, range(1, 61) AS numbers(tick_no)
    WHERE arrived_us < tick_us
    GROUP BY ALL)
SELECT ip, make_timestamp(from_us) AS banned_at, make_timestamp(until_us) AS released_at,
       min(silent_ms) AS silent_ms, coalesce(max(cnt), 0) AS cnt,
       coalesce(bool_or(is_over), false) AS relapsed,
       make_timestamp(min(tick_us) FILTER (is_over)) AS relapsed_at
FROM bans LEFT JOIN windows USING (ip, until_us)
GROUP BY ALL
"""
