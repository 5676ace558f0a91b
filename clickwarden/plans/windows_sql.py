"""Reference SQL for the jobs in :mod:`clickwarden.plans.windows`."""

from clickwarden.plans.common_sql import COUNTED_CTE, listed, over_limit, windows

_UNLISTED_WINDOWS_CTES = f"""{COUNTED_CTE},
kept AS (SELECT * FROM counted WHERE NOT {listed("counted.ip", "tick_s * 1000000")}),
{windows("kept")},
unlisted AS (SELECT * FROM windows WHERE NOT {listed("windows.ip", "tick_s * 1000000")})"""

IP_BATCH_STATS = f"""
WITH {COUNTED_CTE}
SELECT ip, tick_s, count(*) AS cnt, min(event_s) AS first_s, max(event_s) AS last_s
FROM counted
GROUP BY ALL
"""

IP_WINDOW_STATS = f"""
WITH {COUNTED_CTE}, {windows("counted")}
SELECT *, if(last_s = first_s, 'inf'::DOUBLE, cnt / (1000 * (last_s - first_s))) AS rate_per_ms
FROM windows
"""

BOT_WINDOWS = f"""
WITH {COUNTED_CTE}, {windows("counted")}
SELECT ip, min(tick_s) AS from_tick_s, max(tick_s) AS to_tick_s, max(cnt) AS peak_cnt
FROM (
    SELECT *, tick_s - 10 * row_number() OVER (PARTITION BY ip ORDER BY tick_s) AS stretch
    FROM windows
    WHERE {over_limit()})
GROUP BY ip, stretch
"""

UNLISTED_WINDOW_STATS = f"WITH {_UNLISTED_WINDOWS_CTES} SELECT * FROM unlisted"

TOP_ACTIVE_IPS = f"""
WITH {_UNLISTED_WINDOWS_CTES}
SELECT tick_s, row_number() OVER (PARTITION BY tick_s ORDER BY cnt DESC, ip)::INT AS place, ip, cnt
FROM unlisted
QUALIFY place <= 5
"""
