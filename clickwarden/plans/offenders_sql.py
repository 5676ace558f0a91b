"""Reference SQL for the jobs in :mod:`clickwarden.plans.offenders`."""

from clickwarden.plans.common_sql import COUNTED_CTE, over_limit, utc

REPEAT_OFFENDERS = """
WITH starts AS (SELECT DISTINCT ip, epoch_us(registered_at) AS us FROM registry_entries),
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY ip ORDER BY us) AS gap FROM starts),
streaks AS (
    SELECT *, count(*) FILTER (gap > 660000000) OVER (PARTITION BY ip ORDER BY us) AS streak_no
    FROM gaps)
SELECT ip, count(*) AS listings,
       make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at,
       count(DISTINCT make_timestamp(us)::DATE) AS listed_days,
       (sum(least(gap, 600000000)) // 1000000)::BIGINT AS banned_s,
       max(streak) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY ip, streak_no) AS streak FROM streaks)
GROUP BY ip
HAVING listings >= 2
"""

REGISTRY_EVIDENCE = f"""
WITH {COUNTED_CTE}
SELECT entry.ip, {utc("entry.registered_at")} AS registered_at,
       count(event_s) AS cnt, count(DISTINCT url) AS urls, max(event_s) - min(event_s) AS span_s,
       {over_limit("cnt", "span_s")} AS supported
FROM (SELECT DISTINCT ip, registered_at FROM registry_entries) entry
LEFT JOIN counted
       ON counted.ip = entry.ip
      AND epoch_us(entry.registered_at) - epoch_us(arrived_at) BETWEEN 1 AND 600000000
GROUP BY entry.ip, entry.registered_at
"""
