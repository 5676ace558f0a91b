"""Reference SQL for the expected results of the jobs in :mod:`clickwarden.plans.tuning`."""

from clickwarden.plans.common_sql import COUNTED_CTE, LABELS_CTE, listings, windows

_SWEEP_CTES = f"""
WITH RECURSIVE profiles AS (
    SELECT *
    FROM detector_profiles
    WHERE window_s > 0 AND slide_s > 0 AND window_threshold > 0 AND min_count > 0
      AND window_s % nullif(slide_s, 0) = 0 AND expiry_s >= window_s),
{COUNTED_CTE},
{listings("counted")}"""

PROFILE_SWEEP = f"{_SWEEP_CTES} SELECT * FROM listings"

DETECTOR_ACCURACY = f"""
{_SWEEP_CTES}, {LABELS_CTE},
known AS (SELECT * FROM verdicts WHERE ip IN (SELECT ip FROM counted))
SELECT profile_name,
       count(DISTINCT ip) FILTER (is_bot) AS true_pos,
       count(DISTINCT ip) FILTER (NOT is_bot) AS false_pos,
       (SELECT count(*) FROM known WHERE is_bot) - true_pos AS false_neg,
       (SELECT count(*) FROM known WHERE NOT is_bot) - false_pos AS true_neg
FROM profiles LEFT JOIN (listings JOIN known USING (ip)) USING (profile_name)
GROUP BY profile_name
"""

LEARN_COUNT_THRESHOLD = f"""
WITH {COUNTED_CTE}, {windows("counted")}, {LABELS_CTE},
peaks AS (SELECT ip, is_bot, max(cnt) AS peak FROM windows JOIN verdicts USING (ip) GROUP BY ALL),
curve AS (
    SELECT DISTINCT peak AS min_count,
           count(*) FILTER (is_bot) OVER (ORDER BY peak DESC) AS true_pos,
           count(*) FILTER (NOT is_bot) OVER (ORDER BY peak DESC) AS false_pos,
           count(*) FILTER (is_bot) OVER () - true_pos AS false_neg,
           2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1
    FROM peaks)
SELECT *, row_number() OVER (ORDER BY f1 DESC, min_count DESC) = 1 AS chosen FROM curve
"""
