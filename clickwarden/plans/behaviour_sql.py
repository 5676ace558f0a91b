"""DuckDB reference queries for the jobs in :mod:`clickwarden.plans.behaviour`."""

from clickwarden.plans.common_sql import millis

_TIMED_CTE = f"""timed AS (
    SELECT *, epoch_us(event_time) AS us, {millis("event_time")} AS ms
    FROM site_events
    WHERE ip IS NOT NULL AND event_time IS NOT NULL)"""

IP_PEAK_BURSTS = f"""
WITH {_TIMED_CTE}
SELECT ip, count(*) AS events, max(in_1s) AS peak_1s, max(in_60s) AS peak_60s,
       max(in_600s) AS peak_600s, min(burst_ms) AS fastest_1000_ms
FROM (
    SELECT ip, lead(ms, 999) OVER own - ms AS burst_ms,
           count(*) OVER (own RANGE BETWEEN CURRENT ROW AND 999 FOLLOWING) AS in_1s,
           count(*) OVER (own RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_60s,
           count(*) OVER (own RANGE BETWEEN CURRENT ROW AND 599999 FOLLOWING) AS in_600s
    FROM timed
    WINDOW own AS (PARTITION BY ip ORDER BY ms))
GROUP BY ip
"""

IP_BEHAVIOUR = f"""
WITH {_TIMED_CTE},
measured AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY ip ORDER BY ms) AS pause,
           CASE WHEN pause <= 600000 THEN pause END AS gap,
           count(url) OVER (PARTITION BY ip)
               / nullif(count(url) OVER (PARTITION BY ip, url), 0) AS rarity
    FROM timed)
SELECT ip, count(*) AS events, count(*) FILTER (event_type = 'click') / count(*) AS click_share,
       count(DISTINCT url) AS urls, coalesce(avg(log2(rarity)), 0) AS url_entropy,
       avg(gap) AS mean_gap_ms, list_sort(list(gap))[(count(gap) + 1) // 2] AS median_gap_ms,
       stddev_pop(gap) / nullif(avg(gap), 0) AS gap_cv
FROM measured
GROUP BY ip
"""

IP_SESSIONS = f"""
WITH {_TIMED_CTE},
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY ip ORDER BY us) AS gap FROM timed),
visits AS (
    SELECT ip, min(us) AS first_us, max(us) AS last_us, count(*) AS events,
           count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT url) AS urls
    FROM (SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY ip ORDER BY us) AS visit
          FROM gaps)
    GROUP BY ip, visit)
SELECT ip, make_timestamp(first_us) AS started_at, make_timestamp(last_us) AS ended_at,
       events, clicks, urls,
       EXISTS (FROM registry_entries entry
               WHERE entry.ip = visits.ip
                 AND epoch_us(registered_at) BETWEEN first_us - 599999999 AND last_us) AS banned
FROM visits
"""

CLICKS_WITHOUT_IMPRESSION = f"""
WITH {_TIMED_CTE}
SELECT clicked.ip, clicked.url, count(*) AS clicks,
       count(*) FILTER (shown.us IS NULL OR clicked.us - shown.us > 600000000) AS orphan_clicks,
       count(*) FILTER (clicked.us - shown.us < 1000000) AS hasty_clicks
FROM (SELECT * FROM timed WHERE event_type = 'click' AND url IS NOT NULL) clicked
ASOF LEFT JOIN (SELECT * FROM timed WHERE event_type = 'impression') shown
  ON shown.ip = clicked.ip AND shown.url = clicked.url AND shown.us <= clicked.us
GROUP BY clicked.ip, clicked.url
HAVING orphan_clicks + hasty_clicks > 0
"""

SITE_PATH_SURPRISE = f"""
WITH {_TIMED_CTE},
steps AS (
    SELECT ip, lag([url, event_type]) OVER path AS origin, [url, event_type] AS target
    FROM timed JOIN site_list ON url = site
    WHERE event_type IN ('click', 'impression')
    WINDOW path AS (PARTITION BY ip ORDER BY us, url, event_type DESC)
    QUALIFY us - lag(us) OVER path <= 600000000),
chain AS (
    SELECT origin, target,
           (count(DISTINCT ip) + 1) / (sum(count(DISTINCT ip)) OVER (PARTITION BY origin)
                                       + (SELECT 2 * count(*) FROM site_list)) AS probability
    FROM steps
    GROUP BY origin, target)
SELECT ip, count(*) AS step_count, avg(-log2(probability)) AS surprise_bits
FROM steps JOIN chain USING (origin, target)
GROUP BY ip
"""
