"""Reference SQL for the jobs in :mod:`clickwarden.services.chain`."""

from clickwarden.plans.common_sql import (
    PRODUCTION_PROFILE,
    SELECT_LISTINGS,
    SPOOL_LINES_CTE,
    decoded,
    listings,
)
from clickwarden.services.site_writer_sql import ACCEPTED_CTE

SPOOL_LISTINGS = f"""
WITH RECURSIVE {PRODUCTION_PROFILE}, {SPOOL_LINES_CTE}, {decoded("spool_lines")}, {listings("decoded")}
{SELECT_LISTINGS}
"""

SITE_EVENT_LISTINGS = f"""
WITH RECURSIVE {PRODUCTION_PROFILE}, {ACCEPTED_CTE}, {listings("accepted")}
{SELECT_LISTINGS}
"""
