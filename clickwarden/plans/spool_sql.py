"""Reference SQL for the expected results of the jobs in :mod:`clickwarden.plans.spool`."""

from clickwarden.plans.common_sql import SPOOL_LINES_CTE, decoded, seconds, utc

_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_NAMED_CTE = f"""named AS (
    SELECT * EXCLUDE (parts), nullif(parts.site, '') AS site, parts.run_id,
           try_cast(parts.n AS BIGINT) AS n
    FROM (
        SELECT *, regexp_extract(file_name, '(?s)^(.+)_({_UUID})_([1-9][0-9]{{0,17}})$',
                                 ['site', 'run_id', 'n']) AS parts
        FROM spool_files))"""

SPOOL_SEQUENCE_GAPS = f"""
WITH {_NAMED_CTE}
SELECT site, run_id,
       lag(n, 1, 0) OVER (PARTITION BY site, run_id ORDER BY n) + 1 AS missing_from,
       n - 1 AS missing_to, {utc("arrived_at")} AS next_arrived_at
FROM named
WHERE site IS NOT NULL
QUALIFY missing_from <= missing_to
"""

SPOOL_FILE_AUDIT = f"""
WITH {SPOOL_LINES_CTE}, {decoded("spool_lines")},
checked AS (
    SELECT file_name, count(*) AS lines, count(*) - count(reason) AS valid,
           arg_max(reason IS NOT NULL, line_no) AS ends_badly
    FROM classified
    GROUP BY file_name)
SELECT file_name, coalesce(lines, 0) AS line_count, coalesce(valid, 0) AS valid_lines,
       coalesce(ends_badly, false) AS bad_ending,
       CASE WHEN file_text <> '' THEN nullif(first(file_name) OVER alike, file_name) END AS copy_of
FROM spool_files LEFT JOIN checked USING (file_name)
WINDOW alike AS (PARTITION BY file_text ORDER BY arrived_at, file_name)
"""

SPOOL_HANDOVER_DELAY = f"""
WITH {_NAMED_CTE}, {SPOOL_LINES_CTE}, {decoded("spool_lines")},
regular AS (
    SELECT *, date_trunc('hour', {utc("arrived_at")}) AS hour_start,
           {seconds("arrived_at")} AS arrived_s,
           CASE WHEN lag(n) OVER run = n - 1 THEN arrived_s - lag(arrived_s) OVER run END AS gap_s
    FROM named
    WHERE site IS NOT NULL
    WINDOW run AS (PARTITION BY site, run_id ORDER BY n)),
gaps AS (
    SELECT site, hour_start, count(*) AS files, quantile_disc(gap_s, 0.5) AS median_gap_s,
           max(gap_s) AS longest_gap_s
    FROM regular
    GROUP BY ALL),
waits AS (
    SELECT site, hour_start, arrived_s - unix_time_s AS wait_s,
           wait_s BETWEEN 0 AND 172800 AS plausible
    FROM decoded JOIN regular USING (file_name))
SELECT gaps.*, count(*) FILTER (plausible) AS events,
       count(*) FILTER (plausible AND wait_s > 600) AS stale_events,
       count(*) FILTER (NOT plausible) AS misdated_events,
       quantile_disc(wait_s, 0.5) FILTER (plausible) AS median_wait_s,
       quantile_disc(wait_s, 0.95) FILTER (plausible) AS p95_wait_s,
       coalesce(median_wait_s, 0) > 60 AS held_back
FROM gaps LEFT JOIN waits USING (site, hour_start)
GROUP BY gaps.site, gaps.hour_start, files, median_gap_s, longest_gap_s
"""

COMPACT_SPOOL = f"""
WITH {_NAMED_CTE}, {SPOOL_LINES_CTE}
SELECT site, date_trunc('hour', {utc("named.arrived_at")}) AS hour_start,
       count(DISTINCT file_name) AS source_files, count(msg_value) AS line_count,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS line_bytes
FROM named LEFT JOIN spool_lines USING (file_name)
GROUP BY ALL
"""
