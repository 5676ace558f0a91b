"""Expressions for parsing spool file names and contents.

Valid names have the form ``SITE_RUN_N``, where RUN is the UUID of a site writer run and N is the
file's 1-based sequence number within that run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwarden.functions.binding import let

_RUN_AND_NUMBER_PATTERN = (
    r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}_[1-9][0-9]{0,17}\z"
)


def parse_file_name(file_name: Column) -> Column:
    """Parse a file name into a ``(site, run_id, number)`` struct, or null if it is invalid."""

    def parse_with_suffix(suffix: Column) -> Column:
        site_length = F.length(file_name) - F.length(suffix) - 1
        parts = F.struct(
            F.left(file_name, site_length).alias("site"),
            F.substring_index(suffix, "_", 1).alias("run_id"),
            F.substring_index(suffix, "_", -1).cast("long").alias("number"),
        )
        return F.when((site_length > 0) & suffix.rlike(_RUN_AND_NUMBER_PATTERN), parts)

    return let(F.substring_index(file_name, "_", -2), parse_with_suffix)


def extract_site(file_name: Column) -> Column:
    """Extract the site from a spool file name, or return null if the name is invalid."""
    return parse_file_name(file_name)["site"]


def site_label(site: Column) -> Column:
    """Return a path-safe site label, keeping standard hostnames and hashing other strings."""
    return (
        F.when(site.isNull(), "~unknown")
        .when(site.rlike(r"\A[a-z0-9][a-z0-9._-]{0,150}\z"), site)
        .otherwise(F.concat(F.lit("~"), F.sha2(site, 256)))
    )


def split_file_text(text: Column) -> Column:
    """Split file contents into lines on LF only. A trailing newline does not add an empty line."""
    without_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    )
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.split(without_last_byte.cast("string"), "\n"))
        .otherwise(F.split(text, "\n"))
    )
