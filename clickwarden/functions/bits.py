"""Small sets stored as 64-bit bitmasks, which ``bit_or`` can pre-aggregate before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_at(place: Column) -> Column:
    """Return a long bitmask with only the bit at index ``place`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
