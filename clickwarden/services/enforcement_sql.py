"""Reference SQL for the results of the jobs in :mod:`clickwarden.services.enforcement`."""

from clickwarden.plans.common_sql import decoded, listed

CLEAN_MESSAGES = f"""
WITH {decoded("topic_messages")}
SELECT partition_no, msg_offset, event_type, ip, unix_time_s, url
FROM decoded
WHERE NOT {listed("decoded.ip", "epoch_us(arrived_at)")}
"""

CURRENT_ENTRIES = """
WITH RECURSIVE requests AS (
    SELECT ip, [epoch_us(written_at), epoch_us(last_seen)] AS request FROM registry_writes),
winners AS (
    SELECT ip, min(request) AS winner FROM requests GROUP BY ip
    UNION ALL
    SELECT ip, min(request)
    FROM winners JOIN requests USING (ip)
    WHERE request[1] >= winner[1] + 600000000
    GROUP BY ip)
SELECT ip, make_timestamp(max(winner)[1]) AS registered_at,
       make_timestamp(max(winner)[2]) AS last_seen,
       make_timestamp(max(winner)[1] + 600000000) AS expires_at,
       count(*) AS accepted, writes - count(*) AS ignored
FROM winners JOIN (SELECT ip, count(*) AS writes FROM requests GROUP BY ip) USING (ip)
GROUP BY ip, writes
"""
