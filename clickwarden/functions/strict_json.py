"""Strict JSON object parsing built on Spark's ``from_json``.

By default, ``from_json`` ignores trailing content and coerces numbers to strings. Prefixing every
string in the input with a marker solves both problems. A parsed value without the marker was not
a string. An unmarked sentinel appended to the input cannot be forged by the sender, and is parsed
as the second element only if exactly one value precedes it.

Two parser limits are not configurable: field names are limited to 50,000 characters, and retained
values to a nesting depth of 1,000. The rare inputs long enough to reach these limits are first
rewritten to fit within them while preserving their top-level content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwarden.functions.binding import let

_MARKER = "s"
_STRING_BODY_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_MAX_SAFE_DEPTH = 900
_MAX_SAFE_NAME_LENGTH = 10_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NAME_PATTERN = rf'"(?:[^"\\]|\\.){{{_MAX_SAFE_NAME_LENGTH},}}+"(?=[ \t\r\n]*+:)'
_UP_TO_LONG_NAME_PATTERN = rf'(?s)\G((?:[^"]++|(?!{_LONG_NAME_PATTERN}){_STRING_PATTERN})*+)({_LONG_NAME_PATTERN})'
_BRACKET_TOKEN_PATTERN = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN}?)++'

# A member with an oversized name is split into two members with these unmarked keys.
_MOVED_NAME, _MOVED_VALUE = "name", "value"

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def _empty_nested_values(marked: Column) -> Column:
    """Empty all nested arrays and objects, or return null if any of them is invalid JSON."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_nested = F.least(depth, acc["depth"]) > 1
        output = F.when(is_nested, acc["kept"]).otherwise(F.concat(acc["kept"], token))
        return F.struct(depth.alias("depth"), output.alias("kept"))

    # The parser validates skipped values without a depth limit.
    document = F.concat(F.lit('{"unread":['), marked, F.lit('],"closing":"end"}'))
    is_valid = (
        F.from_json(document, "closing string", _STRICT_JSON_OPTIONS)["closing"]
        == "end"
    )
    tokens = F.regexp_extract_all(marked, F.lit(_BRACKET_TOKEN_PATTERN), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.when(is_valid, F.aggregate(tokens, initial_state, consume_token)["kept"])


def _fit_parser_limits(marked: Column) -> Column:
    """Rewrite marked JSON so oversized names become values and deeply nested values are emptied."""

    def limit_depth(text: Column) -> Column:
        may_exceed_depth = F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_SAFE_DEPTH
        return F.when(may_exceed_depth, _empty_nested_values(text)).otherwise(text)

    rewritten = F.regexp_replace(
        marked, _UP_TO_LONG_NAME_PATTERN, f'$1"{_MOVED_NAME}":$2,"{_MOVED_VALUE}"'
    )
    return F.when(
        F.octet_length(marked) > _MAX_SAFE_DEPTH, let(rewritten, limit_depth)
    ).otherwise(marked)


def _parse_with_sentinel(text: Column, element_type: str, sentinel: str) -> Column:
    """Parse ``[text, sentinel]``, returning null unless it is a valid two-element JSON array."""
    marked = let(
        F.regexp_replace(text, _STRING_BODY_PATTERN, f'"{_MARKER}$1'),
        _fit_parser_limits,
    )
    document = F.concat(F.lit('{"pair":['), marked, F.lit(f",{sentinel}]}}"))
    return let(
        F.from_json(
            document,
            f"pair array<{element_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            parsed["corrupt"].isNull() & (F.size(parsed["pair"]) == 2), parsed["pair"]
        ),
    )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    return _parse_with_sentinel(text, "string", '"end"')[1].eqNullSafe("end")


def _parse_single_object(text: Column, object_type: str) -> Column:
    """Parse exactly one JSON object into a struct or map; return null for any other input."""
    pair = _parse_with_sentinel(text, object_type, '{"closing":"end"}')
    parsed_object = let(
        pair, lambda items: F.when(items[1]["closing"] == "end", items[0])
    )
    return F.when(text.rlike(_OBJECT_START_PATTERN), parsed_object)


def parse_members(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level members, or return null unless the text is exactly one JSON object.

    Access the result only through :func:`member`. Other members are validated and discarded.
    """
    fields = "".join(f"{_MARKER}{name}:string," for name in names)
    return _parse_single_object(text, f"struct<{fields}closing:string>")


def member(members: Column, name: str) -> Column:
    """Return the last value for ``name``, or null if it is missing.

    Inspect the result with :func:`is_string` and :func:`string_value`.
    """
    return members[_MARKER + name]


def is_string(value: Column) -> Column:
    """Return whether a member's value is a JSON string."""
    return value.startswith(_MARKER)


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string member, without the marker."""
    return F.substr(value, F.lit(len(_MARKER) + 1))


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def member_types(text: Column) -> Column:
    """Return each distinct ``field_name`` in an object with the ``json_type`` of its last value."""

    def infer_member_types(members: Column) -> Column:
        values = F.map_values(members)

        def resolve_name(key: Column, index: Column) -> Column:
            return F.when(key == _MOVED_VALUE, values[index - 1]).when(
                key != _MOVED_NAME, key
            )

        def describe_distinct_fields(reversed_names: Column) -> Column:
            def describe_field(name: Column) -> Column:
                value = F.element_at(
                    values, -F.array_position(reversed_names, name).cast("int")
                )
                json_type = let(value, _json_type).alias("json_type")
                return F.struct(string_value(name).alias("field_name"), json_type)

            return F.transform(
                F.array_distinct(F.array_compact(reversed_names)), describe_field
            )

        return let(
            F.reverse(F.transform(F.map_keys(members), resolve_name)),
            describe_distinct_fields,
        )

    return let(_parse_single_object(text, "map<string,string>"), infer_member_types)
