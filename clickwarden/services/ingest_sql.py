"""Reference SQL for the job in :mod:`clickwarden.services.ingest` that has an exact result."""

from clickwarden.plans.common_sql import SPOOL_LINES_CTE, decoded

DECODED_LINES = f"""
WITH {SPOOL_LINES_CTE}, {decoded("spool_lines")}
SELECT file_name, line_no, event_type, ip, unix_time_s, url FROM decoded
"""
