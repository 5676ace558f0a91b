"""Reference SQL for the jobs in :mod:`clickwarden.plans.listings`."""

from clickwarden.plans.common_sql import (
    COUNTED_CTE,
    PRODUCTION_PROFILE,
    SELECT_LISTINGS,
    listings,
    seconds,
)

_BASE_CTES = f"WITH RECURSIVE {PRODUCTION_PROFILE}, {COUNTED_CTE}"

REPLAY_LISTINGS = f"{_BASE_CTES}, {listings('counted')} {SELECT_LISTINGS}"

EVENT_TIME_DETECTION = (
    f"{_BASE_CTES}, {listings('counted', clock='event_time')} {SELECT_LISTINGS}"
)

REPEAT_SENSITIVITY = f"""
{_BASE_CTES},
firsts AS (
    SELECT ip, event_s, min(arrived_at) AS arrived_at, count(*) - 1 AS copies
    FROM counted
    GROUP BY ip, event_type, event_time, event_s, url),
{listings("counted", "raw")},
{listings("firsts", "deduped")}
SELECT ip,
       (SELECT count(*) FROM raw WHERE raw.ip = either.ip) AS listings_raw,
       (SELECT count(*) FROM deduped WHERE deduped.ip = either.ip) AS listings_deduped,
       (SELECT sum(copies) FROM firsts WHERE firsts.ip = either.ip)::BIGINT AS copies
FROM (SELECT ip FROM raw UNION SELECT ip FROM deduped) either
"""

LISTING_IMPACT = f"""
{_BASE_CTES}, {listings("counted")}
SELECT ip, registered_s, cnt,
       registered_s - min({seconds("arrived_at")}) AS delay_s,
       count(*) FILTER (tick_s > registered_s) AS dropped,
       count(*) FILTER (tick_s > registered_s AND event_type = 'click') AS dropped_clicks,
       count(DISTINCT url) FILTER (tick_s > registered_s) AS dropped_urls
FROM (
    SELECT *, lag(expires_s) OVER (PARTITION BY ip ORDER BY registered_s) AS free_from_s
    FROM listings)
JOIN counted USING (ip)
WHERE tick_s >= greatest(registered_s - 599, free_from_s) AND tick_s < expires_s
GROUP BY ip, registered_s, cnt
"""
