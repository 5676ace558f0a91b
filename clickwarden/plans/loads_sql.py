"""Reference SQL for the jobs in :mod:`clickwarden.plans.loads`."""

from clickwarden.plans.common_sql import COUNTED_CTE, decoded, utc

MERGE_IP_STATS = f"""
WITH {COUNTED_CTE}
SELECT ip, count(*) AS cnt, min(event_s) AS first_s, max(event_s) AS last_s,
       count(DISTINCT {utc("arrived_at")}::DATE) AS active_days
FROM counted
GROUP BY ip
"""

ARCHIVE_TOPIC_EVENTS = f"""
WITH {decoded("topic_messages")}
SELECT {utc("arrived_at")}::DATE AS arrival_day, partition_no, event_type,
       count(*) AS events, count(DISTINCT ip) AS ips,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       min(unix_time_s) AS first_s, max(unix_time_s) AS last_s
FROM decoded
GROUP BY ALL
"""
