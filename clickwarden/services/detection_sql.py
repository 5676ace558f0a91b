"""Reference SQL for the jobs with exact results in :mod:`clickwarden.services.detection`."""

from clickwarden.plans.common_sql import (
    PRODUCTION_PROFILE,
    SELECT_LISTINGS,
    TEST_PROFILE,
    decoded,
    listed,
    listings,
    over_limit,
    windows,
)

_DECODED_CTES = decoded("topic_messages")

TOPIC_LISTINGS = f"""
WITH RECURSIVE {PRODUCTION_PROFILE}, {_DECODED_CTES}, {listings("decoded")}
{SELECT_LISTINGS}
"""

SHARED_REGISTRY_LISTINGS = f"""
WITH RECURSIVE {PRODUCTION_PROFILE}, {_DECODED_CTES},
kept AS (SELECT * FROM decoded WHERE NOT {listed("decoded.ip", "tick_s * 1000000")}),
{listings("kept", only_where="NOT " + listed("candidate.ip", "end_s * 1000000"))}
{SELECT_LISTINGS}
"""

BACKLOG_LISTINGS = f"""
WITH RECURSIVE {PRODUCTION_PROFILE},
starts AS (
    SELECT partition_no, last(next_offset ORDER BY committed_at, next_offset) AS start_offset
    FROM offset_commits
    WHERE consumer_group = 'app_group'
    GROUP BY partition_no),
backlog AS (
    SELECT * FROM topic_messages JOIN starts USING (partition_no) WHERE msg_offset >= start_offset),
{decoded("backlog")},
{listings("decoded")}
{SELECT_LISTINGS}
"""

TICK_REPORTS = f"""
WITH RECURSIVE {TEST_PROFILE}, {_DECODED_CTES}, {listings("decoded")},
banned AS (SELECT ip, registered_s, unnest(range(registered_s, expires_s, 10)) AS tick_s
           FROM listings),
kept AS (
    SELECT *
    FROM decoded ANTI JOIN (SELECT * FROM banned WHERE tick_s > registered_s) USING (ip, tick_s)),
{windows("kept", window_s=60)}
SELECT tick_s, 'top' AS report, ip,
       row_number() OVER (PARTITION BY tick_s ORDER BY cnt DESC, ip)::INT AS place,
       cnt, first_s, last_s
FROM windows ANTI JOIN banned USING (ip, tick_s)
QUALIFY place <= 5
UNION ALL
SELECT tick_s, 'listed', ip, NULL, NULL, NULL, NULL FROM banned
"""

TOPIC_WINDOW_STATS = f"""
WITH {_DECODED_CTES}, {windows("decoded")}
SELECT *, {over_limit()} AS over_limit FROM windows
"""
