"""Reference SQL for the jobs in :mod:`clickwarden.plans.registry`."""

from clickwarden.plans.common_sql import listed, utc

_ENTRY_COLUMNS = f"""ip, {utc("registered_at")} AS registered_at, {utc("last_seen")} AS last_seen,
       {utc("registered_at")} + INTERVAL 600 SECOND AS expires_at"""

REGISTRY_INSERT_IF_ABSENT = f"""
WITH RECURSIVE unopposed AS (
    SELECT *
    FROM registry_writes request
    WHERE NOT {listed("request.ip", "epoch_us(written_at)")}),
accepted AS (
    SELECT ip, min({{'registered_at': written_at, 'last_seen': last_seen}}) AS winner
    FROM unopposed
    GROUP BY ip
    UNION ALL
    SELECT ip, min({{'registered_at': written_at, 'last_seen': last_seen}})
    FROM accepted JOIN unopposed USING (ip)
    WHERE written_at >= winner.registered_at + INTERVAL 600 SECOND
    GROUP BY ip)
SELECT DISTINCT {_ENTRY_COLUMNS}, 'stored' AS origin FROM registry_entries
UNION ALL
SELECT {_ENTRY_COLUMNS}, 'inserted' FROM (SELECT ip, winner.* FROM accepted)
"""

REGISTRY_EXPIRY_SWEEP = f"""
WITH entries AS (SELECT DISTINCT {_ENTRY_COLUMNS} FROM registry_entries),
timed AS (
    SELECT *, CASE WHEN registered_at > TIMESTAMP '2024-03-05 12:00:00' THEN 'pending'
                   WHEN expires_at <= TIMESTAMP '2024-03-05 12:00:00' THEN 'expired' END AS idle
    FROM entries)
SELECT * EXCLUDE (idle), coalesce(idle, if(row_number() OVER age = 1, 'live', 'shadowed')) AS status
FROM timed
WINDOW age AS (PARTITION BY ip, idle ORDER BY registered_at, last_seen)
"""

SUPPRESS_LISTED_EVENTS = f"""
SELECT ip, event_type, {utc("event_time")} AS event_time, url, {utc("arrived_at")} AS arrived_at
FROM site_events
WHERE NOT {listed("site_events.ip", "epoch_us(site_events.arrived_at)")}
"""
