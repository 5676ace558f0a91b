"""Rate limit expressions over the aggregate columns ``cnt``, ``first_s`` and ``last_s``.

Pass ``prefix`` to use a prefixed set of these columns in the same row, such as ``timely_cnt``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwarden.config import Profile
from clickwarden.functions.times import MILLIS_PER_SECOND, int_div


def span_s(prefix: str = "") -> Column:
    """Return the seconds between the earliest and latest events."""
    return F.col(f"{prefix}last_s") - F.col(f"{prefix}first_s")


def rate_per_ms() -> Column:
    """Return events per millisecond, or infinity if all events fall in the same second."""
    return F.coalesce(
        F.try_divide("cnt", span_s().cast("double") * MILLIS_PER_SECOND),
        F.lit(math.inf),
    )


def over_limit(profile: Profile, prefix: str = "") -> Column:
    """Return :meth:`Profile.is_over_limit` as a column expression.

    The inequality is solved for the span, because client clock skew can make the span large
    enough to overflow when multiplied.
    """
    event_count = F.col(f"{prefix}cnt")
    max_span_s = int_div(event_count * profile.window_s - 1, profile.window_threshold)
    return (event_count >= profile.min_count) & (span_s(prefix) <= max_span_s)
