"""Reference SQL for the expected results of the jobs in :mod:`clickwarden.plans.topic`."""

from clickwarden.plans.common_sql import utc

KEY_COLOCATION = f"""
WITH homes AS (
    SELECT msg_key, partition_no AS home_partition
    FROM topic_messages
    GROUP BY msg_key, partition_no
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY count(*) DESC, partition_no) = 1)
SELECT msg_key, count(DISTINCT partition_no) AS partition_count, count(*) AS messages,
       home_partition, count(*) FILTER (partition_no <> home_partition) AS strays,
       min({utc("arrived_at")}) FILTER (partition_no <> home_partition) AS first_stray_at
FROM topic_messages JOIN homes USING (msg_key)
GROUP BY msg_key, home_partition
HAVING partition_count > 1
"""

PARTITION_HEALTH = f"""
WITH neighbours AS (
    SELECT *, date_trunc('hour', {utc("arrived_at")}) AS hour_start,
           msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
           arrived_at < lag(arrived_at) OVER by_offset AS steps_back,
           count(msg_key) OVER (PARTITION BY partition_no, hour_start, msg_key) AS key_messages
    FROM topic_messages
    WINDOW by_offset AS (PARTITION BY partition_no ORDER BY msg_offset))
SELECT partition_no, hour_start, count(*) AS messages,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(msg_key) AS keyless, max(key_messages) AS top_key_messages,
       coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets,
       count(*) FILTER (steps_back) AS out_of_order
FROM neighbours
GROUP BY partition_no, hour_start
"""

CONSUMER_LAG = f"""
WITH ends AS (
    SELECT DISTINCT partition_no, arrived_at,
           max(msg_offset) OVER (PARTITION BY partition_no ORDER BY arrived_at) + 1 AS end_offset
    FROM topic_messages),
commits AS (
    SELECT DISTINCT *, coalesce(max(next_offset) OVER earlier > next_offset, false) AS rewound
    FROM offset_commits
    WINDOW earlier AS (PARTITION BY consumer_group, partition_no ORDER BY epoch_us(committed_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT consumer_group, commits.partition_no, {utc("committed_at")} AS committed_at, next_offset,
       end_offset, if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets, rewound
FROM commits
ASOF LEFT JOIN ends ON ends.partition_no = commits.partition_no AND arrived_at <= committed_at
"""
