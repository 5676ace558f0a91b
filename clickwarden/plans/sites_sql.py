"""Reference SQL for the expected results of the jobs in :mod:`clickwarden.plans.sites`."""

from clickwarden.plans.common_sql import SERVED_CTE, listed, millis, utc

CLEAN_SITE_TRAFFIC = f"""
WITH {SERVED_CTE}
SELECT site, {utc("arrived_at")}::DATE AS arrival_day,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (bot AND event_type = 'click') AS bot_clicks,
       count(*) FILTER (bot AND event_type = 'impression') AS bot_impressions,
       count(DISTINCT ip) FILTER (bot) AS bot_ips,
       (clicks - bot_clicks) / nullif(impressions - bot_impressions, 0) AS clean_ctr
FROM (SELECT *, {listed("served.ip", "epoch_us(arrived_at)", lead_s=600)} AS bot FROM served)
WHERE event_type IN ('click', 'impression')
GROUP BY site, arrival_day
"""

ARRIVAL_LAG_PROFILE = f"""
WITH {SERVED_CTE}
SELECT site, date_trunc('hour', {utc("arrived_at")}) AS hour_start, count(*) AS events,
       count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 600000) AS late,
       list_sort(list(lag_ms))[(count(*) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(lag_ms))[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(lag_ms) AS max_ms
FROM (SELECT *, {millis("arrived_at")} - {millis("event_time")} AS lag_ms FROM served)
WHERE event_time IS NOT NULL
GROUP BY site, hour_start
"""

TRAFFIC_ROLLUP = f"""
WITH {SERVED_CTE},
per_address AS (
    SELECT grain,
           CASE WHEN grain <> 'all' THEN date_trunc(grain, {utc("arrived_at")}) END AS period_start,
           site, ip, count(*) AS sent, count(*) FILTER (event_type = 'click') AS clicked,
           count(*) FILTER (event_type = 'impression') AS shown
    FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM served)
    GROUP BY grain, period_start, ip, ROLLUP (site))
SELECT grain, period_start, site, sum(sent)::BIGINT AS events, sum(clicked)::BIGINT AS clicks,
       sum(shown)::BIGINT AS impressions, count(ip) AS ips,
       coalesce(max(sent) FILTER (ip IS NOT NULL), 0) AS top_ip_events
FROM per_address
GROUP BY ALL
"""

SITE_TRAFFIC_SPIKES = f"""
WITH {SERVED_CTE},
senders AS (
    SELECT site, date_trunc('minute', {utc("arrived_at")}) AS minute_start, ip, count(*) AS sent
    FROM served
    WHERE ip IS NOT NULL
    GROUP BY ALL),
totals AS (
    SELECT site, minute_start, sum(sent)::BIGINT AS events, count(*) AS ips,
           first(ip ORDER BY sent DESC, ip) AS top_ip, max(sent) AS top_ip_events
    FROM senders
    GROUP BY ALL)
SELECT site, minute_start, events, coalesce(sum(events) OVER baseline, 0)::BIGINT AS prior_events,
       ips, top_ip, top_ip_events
FROM totals
WINDOW baseline AS (PARTITION BY site ORDER BY minute_start
                    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY events >= 100 AND events * 60 > 5 * prior_events
"""
