"""Reference SQL for the results of the jobs in :mod:`clickwarden.services.lookback`."""

from clickwarden.plans.common_sql import utc

DEDUPLICATED_EVENTS = f"""
WITH RECURSIVE deliveries AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY ip, event_type, event_time, url) AS event_no
    FROM site_events),
kept AS (
    SELECT event_no, min(arrived_at) AS arrived_at FROM deliveries GROUP BY event_no
    UNION ALL
    SELECT event_no, min(deliveries.arrived_at)
    FROM kept JOIN deliveries USING (event_no)
    WHERE deliveries.arrived_at >= kept.arrived_at + INTERVAL 600 SECOND
    GROUP BY event_no)
SELECT DISTINCT ip, event_type, {utc("event_time")} AS event_time, url,
       {utc("arrived_at")} AS arrived_at
FROM kept JOIN deliveries USING (event_no, arrived_at)
"""

CLICK_MATCHES = f"""
WITH usable AS (SELECT * FROM site_events WHERE ip IS NOT NULL AND url IS NOT NULL)
SELECT clicked.ip, clicked.url, {utc("clicked.arrived_at")} AS clicked_at,
       CASE WHEN shown.arrived_at >= clicked.arrived_at - INTERVAL 600 SECOND
            THEN {utc("shown.arrived_at")} END AS shown_at
FROM (SELECT * FROM usable WHERE event_type = 'click') clicked
ASOF LEFT JOIN (SELECT * FROM usable WHERE event_type = 'impression') shown
  ON shown.ip = clicked.ip AND shown.url = clicked.url AND shown.arrived_at <= clicked.arrived_at
"""
