"""Reference SQL for the jobs in :mod:`clickwarden.plans.evasion`."""

from clickwarden.plans.common_sql import COUNTED_CTE, PLAIN_IP, over_limit, windows

LATE_EVENT_MASKING = f"""
WITH {COUNTED_CTE},
timely_events AS (SELECT * FROM counted WHERE abs(event_s - tick_s) <= 600),
{windows("counted", "whole")},
{windows("timely_events", "timely")}
SELECT ip, tick_s, whole.cnt, whole.last_s - whole.first_s AS span_s,
       timely.cnt AS timely_cnt, timely.last_s - timely.first_s AS timely_span_s
FROM whole JOIN timely USING (ip, tick_s)
WHERE {over_limit("timely_cnt", "timely_span_s")} AND NOT {over_limit("whole.cnt", "span_s")}
"""

NEAR_MISS_IPS = f"""
WITH {COUNTED_CTE}, {windows("counted")}
SELECT ip, tick_s, cnt, last_s - first_s AS span_s, if(cnt < 1000, 'count', 'rate') AS stays_under
FROM windows
WHERE cnt >= 500 AND ip NOT IN (SELECT ip FROM windows WHERE {over_limit()})
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY cnt DESC, tick_s) = 1
"""

SUBNET_BOT_WINDOWS = f"""
WITH {COUNTED_CTE}, plain AS (SELECT * FROM counted WHERE {PLAIN_IP}), {windows("plain")}
SELECT *
FROM (
    SELECT regexp_replace(ip, '[0-9]+$', '0/24') AS subnet, tick_s, sum(cnt)::BIGINT AS cnt,
           max(last_s) - min(first_s) AS span_s, count(*) AS ips
    FROM windows
    GROUP BY ALL
    HAVING NOT bool_or({over_limit("windows.cnt")}))
WHERE {over_limit("cnt", "span_s")}
"""

IP_ADDRESS_AUDIT = rf"""
WITH counts AS (SELECT ip, count(*) AS events FROM site_events WHERE ip IS NOT NULL GROUP BY ip),
odd AS (
    SELECT *,
           regexp_replace(trim(split_part(ip, ',', 1), ' "'), '^::[fF]{{4}}:', '') AS unmapped,
           regexp_replace(unmapped, ':[0-9]+$', '') AS bare,
           [try_cast(part AS INT) FOR part IN string_split(bare, '.')] AS octets,
           CASE WHEN regexp_full_match(bare, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
                 AND list_max(octets) <= 255 THEN array_to_string(octets, '.') END AS plain_ip
    FROM counts
    WHERE NOT {PLAIN_IP})
SELECT odd.ip, odd.events, plain_ip, coalesce(counts.events, 0) AS plain_events
FROM odd LEFT JOIN counts ON counts.ip = plain_ip
"""
