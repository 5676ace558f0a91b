"""Shared fragments of the DuckDB reference queries that define each job's expected output.

The queries use the production settings and are written for clarity, not speed. The tests run them
against the same tables as the jobs. Most constants here are CTEs for use in a WITH clause.
"""

from clickwarden.config import PRODUCTION, TEST


def floor_div(value: str, divisor: int | str) -> str:
    """Return SQL for integer division that rounds toward negative infinity."""
    return f"((({value}) - ((({value}) % {divisor}) + {divisor}) % {divisor}) // {divisor})"


def seconds(timestamp: str) -> str:
    """Return SQL that floors a timestamp to epoch seconds."""
    return floor_div(f"epoch_us({timestamp})", 1_000_000)


def millis(timestamp: str) -> str:
    """Return SQL that floors a timestamp to epoch milliseconds."""
    return floor_div(f"epoch_us({timestamp})", 1000)


def tick(timestamp: str, slide_s: int | str = 10) -> str:
    """Return SQL for the first tick strictly after a timestamp."""
    return f"(({floor_div(seconds(timestamp), slide_s)} + 1) * {slide_s})"


def utc(timestamp: str) -> str:
    """Return SQL for a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def over_limit(event_count: str = "cnt", span_s: str = "last_s - first_s") -> str:
    """Return a SQL predicate that checks whether the rate limit is exceeded."""
    return (
        f"({event_count} >= 1000 AND {event_count} * 600 > 10000 * ({span_s})::HUGEINT)"
    )


def listed(ip: str, timestamp_us: str, lead_s: int = 0) -> str:
    """Return SQL that checks if the IP has an active registry entry at an epoch microsecond."""
    return f"""EXISTS (
        FROM registry_entries entry
        WHERE entry.ip = {ip}
          AND {timestamp_us} - epoch_us(entry.registered_at) BETWEEN -{lead_s}000000 AND 599999999)"""


_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PLAIN_IP = rf"regexp_full_match(ip, '{_OCTET}(\.{_OCTET}){{3}}')"

SERVED_CTE = "served AS (SELECT * FROM site_events JOIN site_list ON url = site)"

COUNTED_CTE = f"""counted AS (
    SELECT *, {seconds("event_time")} AS event_s, {tick("arrived_at")} AS tick_s
    FROM site_events
    WHERE ip IS NOT NULL AND event_time IS NOT NULL)"""

LABELS_CTE = """verdicts AS (
    SELECT ip, is_bot, labeled_at
    FROM ip_labels
    WHERE is_bot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, is_bot DESC) = 1)"""

PRODUCTION_PROFILE, TEST_PROFILE = (f"""profiles AS (
    SELECT '{p.name}' AS profile_name, {p.window_s} AS window_s, {p.slide_s} AS slide_s,
           {p.expiry_s} AS expiry_s, {p.window_threshold} AS window_threshold,
           {p.min_count} AS min_count)""" for p in (PRODUCTION, TEST))

SPOOL_LINES_CTE = """spool_lines AS (
    SELECT file_name, arrived_at, line_no, msg_value
    FROM (
        SELECT file_name, arrived_at, len(pieces) AS last_no,
               generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS msg_value
        FROM (SELECT *, string_split(file_text, chr(10)) AS pieces FROM spool_files))
    WHERE line_no < last_no OR msg_value <> '')"""


def windows(
    events_table: str, cte_name: str = "windows", key: str = "ip", window_s: int = 600
) -> str:
    """Build the CTE ``cte_name``, which holds each key's non-empty sliding window at each tick."""
    return f"""{cte_name} AS (
    SELECT {key}, tick_s + ahead AS tick_s, sum(cnt)::BIGINT AS cnt,
           min(first_s) AS first_s, max(last_s) AS last_s
    FROM (
        SELECT {key}, tick_s, count(*) AS cnt, min(event_s) AS first_s, max(event_s) AS last_s,
               unnest(range(0, {window_s}, 10)) AS ahead
        FROM {events_table}
        GROUP BY {key}, tick_s)
    GROUP BY {key}, tick_s + ahead)"""


def listings(
    events_table: str,
    cte_name: str = "listings",
    clock: str = "arrived_at",
    only_where: str = "true",
) -> str:
    """Build the CTE ``cte_name``, which runs detection for ``profiles``; needs WITH RECURSIVE.

    Each step finds an IP's first window over the rate limit among the events since its last ban.
    ``only_where`` restricts the ticks ``end_s`` at which a ``candidate.ip`` may be listed.
    """
    return f"""{cte_name}_ticks AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT profile.*, ip, {tick(clock, "profile.slide_s")} AS tick_s,
               count(*) AS cnt, min(event_s) AS first_s, max(event_s) AS last_s
        FROM (SELECT *, unnest((SELECT list(profiles) FROM profiles)) AS profile FROM {events_table})
        GROUP BY ALL)
    QUALIFY sum(cnt) OVER (PARTITION BY profile_name, ip) >= min_count),
{cte_name}_steps AS (
    SELECT DISTINCT profile_name, ip, NULL::BIGINT AS registered_s,
           (-1e15)::BIGINT AS expires_s, 0::BIGINT AS cnt, 0::BIGINT AS last_seen_s
    FROM {cte_name}_ticks
    UNION ALL
    SELECT profile_name, ip, end_s, end_s + expiry_s, sum(cnt)::BIGINT, max(last_s)
    FROM (
        SELECT ticks.*, tick_s + unnest(range(0, window_s, slide_s)) AS end_s
        FROM {cte_name}_steps previous JOIN {cte_name}_ticks ticks USING (profile_name, ip)
        WHERE tick_s >= previous.expires_s) candidate
    WHERE {only_where}
    GROUP BY profile_name, ip, end_s, expiry_s, window_s, window_threshold, min_count
    HAVING sum(cnt) >= min_count
       AND sum(cnt) * window_s > window_threshold * (max(last_s) - min(first_s))::HUGEINT
    QUALIFY row_number() OVER (PARTITION BY profile_name, ip ORDER BY end_s) = 1),
{cte_name} AS (SELECT * FROM {cte_name}_steps WHERE registered_s IS NOT NULL)"""


SELECT_LISTINGS = "SELECT ip, registered_s, expires_s, cnt, last_seen_s FROM listings"

_JSON_STRING = r'"([^"\\\x00-\x1f]|\\["\\/bfnrtu])*"'
_JSON_OUTLINE = r"([][{}:, \t\r\n$]|-?[0-9][-+.eE0-9]*|true|false|null)*"


def decoded(messages_table: str) -> str:
    """Build the CTEs ``members``, ``classified`` (with the rejection ``reason``) and ``decoded``.

    DuckDB's parser accepts NaN and trailing commas, so the query checks for them outside strings.
    """

    def get_last_occurrence(column: str, field: str) -> str:
        return f"{column}[list_position(names, '{field}')]"

    field_types = ", ".join(
        get_last_occurrence("types", field)
        for field in ("type", "ip", "unix_time", "url")
    )
    return rf"""documents_read AS MATERIALIZED (
    SELECT * EXCLUDE (outline),
           CASE WHEN regexp_full_match(outline, '{_JSON_OUTLINE}')
                 AND NOT regexp_matches(outline, ',[ \t\r\n]*[]}}]')
                 AND json_valid(msg_value) THEN msg_value END AS document
    FROM (SELECT *, regexp_replace(msg_value, '{_JSON_STRING}', '$', 'g') AS outline
          FROM {messages_table})),
members AS MATERIALIZED (
    SELECT *, json_type(document) = 'OBJECT' AS is_object,
           list_reverse(json_keys(document)) AS names,
           list_reverse(json_type(document, '$.*')) AS types,
           list_reverse(json_extract_string(document, '$.*')) AS texts
    FROM documents_read),
classified AS MATERIALIZED (
    SELECT *, {get_last_occurrence("texts", "type")} AS event_type, {get_last_occurrence("texts", "ip")} AS ip,
           {get_last_occurrence("texts", "unix_time")} AS unix_time, {get_last_occurrence("texts", "url")} AS url,
           [{field_types}] AS found,
           CASE WHEN coalesce(regexp_full_match(msg_value, '[ \t\r\n]*'), true) THEN 'empty'
                WHEN document IS NULL THEN 'not_json'
                WHEN NOT is_object THEN 'not_object'
                WHEN list_count(found) < 4 OR list_contains(found, 'NULL') THEN 'missing_field'
                WHEN list_distinct(found) <> ['VARCHAR'] THEN 'not_string'
                WHEN event_type NOT IN ('click', 'impression') THEN 'bad_type'
                WHEN NOT regexp_full_match(unix_time, '[+-]?[0-9]{{1,15}}') THEN 'bad_time'
           END AS reason
    FROM members),
decoded AS (
    SELECT *, try_cast(unix_time AS BIGINT) AS unix_time_s, unix_time_s AS event_s,
           {tick("arrived_at")} AS tick_s
    FROM classified
    WHERE reason IS NULL)"""
