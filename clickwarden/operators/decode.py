"""Split files into lines and parse messages into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.spool_files import split_file_text
from clickwarden.functions.wire import parse_canonical_message, parse_unusual

EVENT_COLUMNS = ["event_type", "ip", "unix_time_s", "url"]


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per line, with a 1-based ``line_no`` and ``msg_value``."""
    lines = F.posexplode(split_file_text(F.col("file_text"))).alias(
        "line_no", "msg_value"
    )
    numbered = files.select("*", lines).withColumn(
        "line_no", F.col("line_no").cast("long") + 1
    )
    return numbered.drop("file_text")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_type``, ``ip``, ``unix_time_s`` and ``url``, or a ``reason`` if parsing fails.

    The parse result goes through a generator (``explode``) to block predicate pushdown. With a
    plain projection, each filter on the result would parse ``msg_value`` again.
    """
    parsed = F.col("parsed")
    fields = (
        F.when(parsed.isNull(), canonical_value)
        .otherwise(parsed["event"][name])
        .alias(name)
        for name, canonical_value in zip(
            EVENT_COLUMNS, parse_canonical_message(F.col("msg_value"))
        )
    )
    return (
        messages.withColumn("parsed", F.explode(F.array(parse_unusual("msg_value"))))
        .select("*", "parsed.reason", *fields)
        .drop("parsed")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their decoded fields."""
    return parse_messages(messages).filter(F.col("reason").isNull()).drop("reason")
