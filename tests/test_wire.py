"""Test the wire format against Python's strict JSON parser. All corrupted messages are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

from pyspark.sql import functions as F

from clickwarden.functions.wire import (
    extract_arrival_time,
    encode_event,
    field_types,
    routing_key,
)
from clickwarden.operators.decode import (
    EVENT_COLUMNS,
    parse_messages,
    decode,
    split_lines,
)
from tests.support.awkward import BOT_IPS, EDGE_CASE_MESSAGES, OTHER_IPS, SITES
from tests.support.rules import get_routing_key, split_spool_lines, parse_message
from tests.support.tables import NOON_S, at, create_input_df, message, rows_of

JSON_FRAGMENTS = [
    *"{}[]\":,\\ \t\n\x00/-+.0e'é",
    "null",
    '"ip":',
    '"s"',
    "\\u0041",
    '\\"',
    "},{",
]


def generate_corrupted_messages(count: int) -> list[str]:
    rng = Random(7)
    seed_messages = [text for text in EDGE_CASE_MESSAGES if text] + [
        message("10.0.0.1")
    ] * 30
    corrupted_messages = []
    for _ in range(count):
        text = rng.choice(seed_messages)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice([*JSON_FRAGMENTS, ""])
                + text[position + rng.randrange(3) :]
            )
        corrupted_messages.append(text)
    return corrupted_messages


def create_messages_df(spark, messages):
    return spark.createDataFrame([(text,) for text in messages], "msg_value string")


def test_parse_messages_matches_strict_reference_parser(spark):
    valid_message = message("10.0.0.1")
    large_messages = [
        message("1" * 300_000),
        message("\\" * 50_000),
        f'{valid_message[:-1]},"deep":{"[" * 1500}{"]" * 1500}}}',
        f'{valid_message[:-1]},"long":{"9" * 3000}}}',
    ]
    rows = parse_messages(
        create_messages_df(
            spark,
            EDGE_CASE_MESSAGES + large_messages + generate_corrupted_messages(20_000),
        )
    ).collect()
    for row in rows:
        actual = row.reason or tuple(row[column] for column in EVENT_COLUMNS)
        assert actual == parse_message(row.msg_value), repr(row.msg_value)
    assert len({row.reason for row in rows}) == 8


def test_parses_long_keys_and_deeply_nested_values(spark):
    valid_message = message("10.0.0.1")
    long_key = "n" * 60_000
    nested_json = '[{"k":' * 800 + '"]"' + "}]" * 800
    extra_fields = [
        f'"{long_key}" : 1',
        f'"{long_key}":1,"name":2,"{long_key}\\n":[],"value":"{long_key}","{long_key}":null',
        f'"{long_key}":{nested_json}',
        f'"ip":{nested_json},"ip":"later"',
        f'"ip":{nested_json}',
        f'"wide":[{",".join(["{}"] * 2000)}],"brackets":"{"[" * 2000}"',
        f'"{long_key}\\q":1',
        f'"{long_key}\t":1',
        f'"x":["{long_key}":1]',
        f'"x":{nested_json.replace("}]", "]}", 1)}',
        f'"x":{nested_json.replace("}]", "},]", 1)}',
        f'"x":{nested_json}}}],"y":[{{"z":1',
    ]
    messages = [f"{valid_message[:-1]},{extra}}}" for extra in extra_fields] + [
        nested_json,
        nested_json[:-1],
        f'{nested_json}"',
    ]
    parsed_df = parse_messages(create_messages_df(spark, messages)).withColumn(
        "types", field_types(F.col("msg_value"))
    )
    json_type_names = {str: "string", int: "number", list: "array", type(None): "null"}
    for index, row in enumerate(parsed_df.collect()):
        actual = row.reason or tuple(row[column] for column in EVENT_COLUMNS)
        assert actual == parse_message(row.msg_value), index
        fields = (
            {} if actual in ("not_json", "not_object") else json.loads(row.msg_value)
        )
        expected_types = sorted(
            (key, json_type_names[type(value)]) for key, value in fields.items()
        )
        assert sorted(row.types or []) == expected_types, index


def test_extracts_routing_key_from_raw_line(spark):
    lines = [
        '"ip":',
        '"ip":"',
        '"ip":""',
        '"ip": 7, "url":"x"',
        *generate_corrupted_messages(5000),
    ]
    keyed_df = create_messages_df(spark, lines).select(
        "msg_value", routing_key(F.col("msg_value"))
    )
    for line, key in keyed_df.collect():
        assert key == get_routing_key(line), repr(line)


def test_event_encode_decode_round_trip(spark):
    events = [
        (ip, "click", at(3.9), url, at(5, 1))
        for ip in BOT_IPS + OTHER_IPS
        for url in SITES
    ]
    expected = sorted(
        (event_type, ip, NOON_S + 3, url) for ip, event_type, _, url, _ in events
    )
    for include_arrival_time in (False, True):
        encoded_df = create_input_df(spark, "site_events", events).select(
            encode_event(include_arrival_time).alias("msg_value")
        )
        assert sorted(rows_of(decode(encoded_df).select(EVENT_COLUMNS))) == expected
        arrival_times_df = encoded_df.select(
            extract_arrival_time(F.col("msg_value")).alias("stamp")
        ).distinct()
        assert rows_of(arrival_times_df) == [
            (at(5, 1) if include_arrival_time else None,)
        ]


def test_encode_event_emits_compact_json_and_truncates_timestamp_toward_zero(spark):
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC)
    events_df = create_input_df(
        spark, "site_events", [('é"\n/', "impression", just_before_epoch, "u", at())]
    )
    expected_fields = {
        "type": "impression",
        "ip": 'é"\n/',
        "unix_time": "-1",
        "url": "u",
    }
    line = events_df.select(encode_event()).first()[0]
    assert line == json.dumps(
        expected_fields, separators=(",", ":"), ensure_ascii=False
    )


def test_splits_lines_only_on_line_feeds(spark):
    file_contents = ["", "\n", "\n\n", "a", "a\n", "a\r\nb\r", "a\n\nb", "é \x85\n"]
    lines_df = split_lines(
        create_input_df(
            spark, "spool_files", [(text, at(), text) for text in file_contents]
        )
    )
    expected = [
        (text, *line)
        for text in file_contents
        for line in enumerate(split_spool_lines(text), start=1)
    ]
    assert rows_of(lines_df.drop("arrived_at")) == sorted(expected)
