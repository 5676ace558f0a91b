"""Reference SQL for the results of the jobs in :mod:`clickwarden.services.monitors`."""

from clickwarden.plans.common_sql import SERVED_CTE, decoded, seconds, utc

ACTIVITY_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(arrived_at) AS us, {seconds("event_time")} AS event_s,
           us - lag(us) OVER (PARTITION BY ip ORDER BY us) AS gap
    FROM site_events
    WHERE ip IS NOT NULL)
SELECT ip, make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at,
       count(*) AS events, count(*) FILTER (event_type = 'click') AS clicks,
       max(event_s) - min(event_s) AS span_s
FROM (SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY ip ORDER BY us) AS spell
      FROM gaps)
GROUP BY ip, spell
"""

SITE_MINUTES = f"""
WITH {SERVED_CTE}
SELECT site, minute_start, count(*) AS events, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER ({utc("arrived_at")} >= minute_start + INTERVAL 1 MINUTE) AS stragglers
FROM (SELECT *, date_trunc('minute', {utc("event_time")}) AS minute_start FROM served)
WHERE abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 600000000
GROUP BY site, minute_start
"""

REJECT_RATES = f"""
WITH {decoded("topic_messages")}
SELECT time_bucket(INTERVAL 10 MINUTE, {utc("arrived_at")}) AS period_start,
       count(*) AS messages, count(reason) AS rejected,
       rejected >= 5 AND rejected * 20 > messages AS alert
FROM classified
GROUP BY period_start
"""
