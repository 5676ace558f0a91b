"""Wire format encoding and parsing. Each event is a JSON object with four string fields."""

from __future__ import annotations

from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwarden.functions import strict_json
from clickwarden.functions.binding import let
from clickwarden.functions.times import MICROS_PER_SECOND, int_div

# Message fields in serialization order, and the allowed values of "type".
FIELDS = ("type", "ip", "unix_time", "url")
CLICK = "click"
IMPRESSION = "impression"
EVENT_TYPES = (CLICK, IMPRESSION)

_SECONDS_PATTERN = "[+-]?[0-9]{1,15}"
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*+'
_CANONICAL_MESSAGE_PATTERN = (
    rf'\A\{{"type":"(?:{CLICK}|{IMPRESSION})","ip":"{_UNESCAPED_PATTERN}",'
    rf'"unix_time":"{_SECONDS_PATTERN}","url":"{_UNESCAPED_PATTERN}"'
)
_ARRIVAL_FIELD = "arrived_us"
_ARRIVAL_TIME_PATTERN = rf'"{_ARRIVAL_FIELD}":"(-?[0-9]{{1,18}})"'


def is_click() -> Column:
    """Return whether ``event_type`` is click, using null-safe equality."""
    return F.col("event_type").eqNullSafe(CLICK)


def is_impression() -> Column:
    """Return whether ``event_type`` is impression, using null-safe equality."""
    return F.col("event_type").eqNullSafe(IMPRESSION)


def encode_event(stamp_arrival: bool = False) -> Column:
    """Serialize a row's ``event_type``, ``ip``, ``event_time`` and ``url`` as a JSON message.

    ``stamp_arrival`` adds the row's ``arrived_at`` as a fifth field, which decoders ignore.
    """
    seconds = int_div(F.unix_micros("event_time"), MICROS_PER_SECOND).cast("string")
    values = (F.col("event_type"), F.col("ip"), seconds, F.col("url"))
    fields = [value.alias(name) for name, value in zip(FIELDS, values)]
    if stamp_arrival:
        fields.append(F.unix_micros("arrived_at").cast("string").alias(_ARRIVAL_FIELD))
    return F.to_json(F.struct(*fields))


def extract_arrival_time(message: Column) -> Column:
    """Extract the arrival time added by :func:`encode_event`, or return null if it is absent."""
    micros = F.regexp_extract(
        F.substring_index(message, ",", -1), rf"\A{_ARRIVAL_TIME_PATTERN}\}}\z", 1
    )
    return F.timestamp_micros(F.nullif(micros, F.lit("")).cast("long"))


def routing_key(line: Column) -> Column:
    """Return the raw contents of the first quoted string after the first ``"ip":``, or null."""
    return F.get(F.regexp_extract_all(line, F.lit('"ip":[^"]*+"([^"]*+)"'), 1), 0)


def _parse_members(message: Column, members: Column) -> Column:
    values = [strict_json.member(members, name) for name in FIELDS]
    event_type, ip, unix_time, url = (
        strict_json.string_value(value) for value in values
    )
    non_object_reason = (
        F.when(message.isNull() | message.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(strict_json.is_json(message), "not_object")
        .otherwise("not_json")
    )
    rejection_reason = (
        F.when(members.isNull(), non_object_reason)
        .when(reduce(or_, (value.isNull() for value in values)), "missing_field")
        .when(
            reduce(or_, (~strict_json.is_string(value) for value in values)),
            "not_string",
        )
        .when(~event_type.isin(*EVENT_TYPES), "bad_type")
        .when(~unix_time.rlike(rf"\A{_SECONDS_PATTERN}\z"), "bad_time")
    )
    event = F.struct(
        event_type.alias("event_type"),
        ip.alias("ip"),
        unix_time.cast("long").alias("unix_time_s"),
        url.alias("url"),
    )
    return let(
        rejection_reason,
        lambda reason: F.struct(
            reason.alias("reason"), F.when(reason.isNull(), event).alias("event")
        ),
    )


@cache
def parse_unusual(column: str) -> Column:
    """Parse a non-canonical message into a struct with its ``event`` or its rejection ``reason``.

    Nearly all messages match the canonical format written by :func:`encode_event`. A single regex
    validates those; they return null here and are handled by :func:`parse_canonical_message`.
    Only the remaining messages incur the cost of JSON parsing.
    """
    message = F.col(column)
    is_canonical = message.rlike(
        rf"{_CANONICAL_MESSAGE_PATTERN}(?:\}}|,{_ARRIVAL_TIME_PATTERN}\}})\z"
    )
    parsed = let(
        strict_json.parse_members(message, FIELDS), partial(_parse_members, message)
    )
    return F.when(is_canonical, None).otherwise(parsed)


def parse_canonical_message(message: Column) -> list[Column]:
    """Extract the four field values from a canonical message, casting the time to a long."""
    event_type, ip, unix_time, url = (
        F.substring_index(F.substring_index(message, '"', closing_quote), '"', -1)
        for closing_quote in range(4, 4 * len(FIELDS) + 1, 4)
    )
    return [event_type, ip, unix_time.cast("long"), url]


def field_types(message: Column) -> Column:
    """Return an array of ``(field_name, json_type)``, or null if the message is not an object."""
    canonical_types = (
        F.struct(F.lit(name).alias("field_name"), F.lit("string").alias("json_type"))
        for name in FIELDS
    )
    is_canonical = message.rlike(_CANONICAL_MESSAGE_PATTERN + r"\}\z")
    return F.when(is_canonical, F.array(*canonical_types)).otherwise(
        strict_json.member_types(message)
    )
