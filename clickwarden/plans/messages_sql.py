"""Reference SQL for the jobs in :mod:`clickwarden.plans.messages`."""

from clickwarden.plans.common_sql import decoded, utc

_BASE_CTES = f"WITH {decoded('topic_messages')}"

DECODE_MESSAGES = f"""
{_BASE_CTES}
SELECT partition_no, msg_offset, event_type, ip, unix_time_s, url FROM decoded
"""

QUARANTINE_MESSAGES = f"""
{_BASE_CTES}
SELECT partition_no, msg_offset, reason, msg_value FROM classified WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_CENSUS = f"""
{_BASE_CTES}
SELECT field_name, json_type, count(*) AS messages,
       min({utc("arrived_at")}) AS first_at, max({utc("arrived_at")}) AS last_at,
       field_name IN ('type', 'ip', 'unix_time', 'url') AND json_type = 'string' AS expected
FROM (
    SELECT *, lower(types[list_position(names, field_name)]) AS found,
           CASE WHEN found = 'varchar' THEN 'string'
                WHEN found IN ('boolean', 'null', 'array', 'object') THEN found
                ELSE 'number' END AS json_type
    FROM (SELECT arrived_at, names, types, unnest(list_distinct(names)) AS field_name
          FROM members
          WHERE is_object))
GROUP BY field_name, json_type
"""

ROUTING_KEY_AUDIT = f"""
{_BASE_CTES}
SELECT partition_no, msg_offset, msg_key, ip, if(msg_key IS NULL, 'no_key', 'wrong_key') AS problem
FROM decoded
WHERE msg_key IS DISTINCT FROM ip
"""
