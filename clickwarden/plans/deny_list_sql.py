"""Reference SQL for the jobs with exact results in :mod:`clickwarden.plans.deny_list`."""

from clickwarden.plans.common_sql import PLAIN_IP, tick, utc

REGISTRY_LISTING = f"""
SELECT *, count(*) OVER (PARTITION BY tick_s) AS listed_ips
FROM (
    SELECT DISTINCT tick_s, ip
    FROM (SELECT *, {tick("registered_at")} + unnest(range(-10, 610, 10)) AS tick_s
          FROM registry_entries)
    WHERE tick_s * 1000000 - epoch_us(registered_at) BETWEEN 0 AND 599999999)
"""

REGISTRY_CHANGE_FEED = f"""
WITH starts AS (SELECT DISTINCT ip, {utc("registered_at")} AS since FROM registry_entries),
neighbours AS (
    SELECT *, since + INTERVAL 600 SECOND AS until,
           lag(since) OVER own + INTERVAL 600 SECOND AS previous_until,
           lead(since) OVER own AS next_since
    FROM starts
    WINDOW own AS (PARTITION BY ip ORDER BY since)),
commands AS (
    SELECT ip, since AS changed_at, 'block' AS command
    FROM neighbours
    WHERE previous_until IS NULL OR previous_until < since
    UNION ALL
    SELECT ip, until, 'unblock' FROM neighbours WHERE next_since IS NULL OR next_since > until)
SELECT *, sum(if(command = 'block', 1, -1)) OVER (ORDER BY changed_at)::BIGINT AS listed_ips
FROM commands
"""

DENY_LIST_BLOCKS = f"""
WITH numbers AS (
    SELECT DISTINCT {utc("registered_at")}::DATE AS listed_day,
           list_reduce(try_cast(string_split(ip, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS n
    FROM registry_entries
    WHERE {PLAIN_IP}),
full_blocks AS (
    SELECT *, (n >> bits) << bits AS base
    FROM (SELECT *, unnest(range(33)) AS bits FROM numbers)
    QUALIFY count(*) OVER (PARTITION BY listed_day, bits, n >> bits) = 1::BIGINT << bits)
SELECT DISTINCT listed_day,
       concat_ws('.', base >> 24, (base >> 16) & 255, (base >> 8) & 255, base & 255)
           || '/' || (32 - bits) AS cidr,
       1::BIGINT << bits AS addresses
FROM full_blocks
QUALIFY bits = max(bits) OVER (PARTITION BY listed_day, n)
"""
