"""Reference SQL for the output of the job in :mod:`clickwarden.services.site_writer`."""

ACCEPTED_CTE = """accepted AS (
    SELECT *, epoch_us(event_time) // 1000000 AS event_s
    FROM site_events JOIN site_list ON url = site
    WHERE ip IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('click', 'impression'))"""

SITE_LINES = f"""
WITH {ACCEPTED_CTE}
SELECT site,
       json_object('type', event_type, 'ip', ip, 'unix_time', event_s::VARCHAR, 'url', url)::VARCHAR
           AS line
FROM accepted
"""
