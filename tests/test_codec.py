"""Test encoding and decoding of the event wire format. The malformed messages are synthetic."""

import json

from reeltally.functions.codec import decode_events, encode_events, parse_messages
from reeltally.schema import EVENT
from reeltally.sources import tables
from tests.builders import at, make_event, events, make_messages_df, collect_rows
from tests.compare import assert_same_frames


def decode_payloads(spark, payloads, *columns):
    parsed_df = parse_messages(make_messages_df(spark, *payloads))
    return [row[1:] for row in collect_rows(parsed_df, "message_offset", *columns)]


def test_all_fields_are_null_unless_payload_is_a_single_json_object(spark):
    payloads = [
        None,
        b"",
        b"  ",
        b"null",
        b"42",
        b'"text"',
        b"not json",
        b'[{"user_id": "u"}]',
        b'{"user_id": "u"',
        b'{"user_id": "u", "rating": "four", "movie_id": "m',
        b'{"user_id": "u"} and more',
        b'{"user_id": "u"}}',
        b'{"user_id": "u"}{"user_id": "v"}',
        b'{"user_id": "\xff"}',
        b'{"user_id": "u"},"x":1',
        b'{"user_id": "u"},"closed":true} rubbish',
        b'1,"event":{"user_id": "u"}',
        b'{"user_id": "u"},{"user_id": "v"}',
        b'{"user_id": "u"},{"seal": 1}] rubbish',
        b'{"user_id": "u"}]',
    ]
    assert decode_payloads(spark, payloads, "readable", *EVENT.names) == [
        (False, *[None] * 10)
    ] * len(payloads)


def test_invalid_field_does_not_affect_other_fields(spark):
    expected = {
        b"{}": (None, None, None),
        b'\n{"rating": 4,\n "user_id": " U "}\n': (" U ", 4, None),
        b'{"user_id": 7, "rating": "4", "watchlist_added": 1}': ("7", None, None),
        b'{"user_id": true, "rating": 4.5, "watchlist_added": "true"}': (
            "true",
            None,
            None,
        ),
        b'{"rating": 2147483648, "watchlist_added": false}': (None, None, False),
        b'{"rating": -2147483648, "USER_ID": "u"}': (None, -(2**31), None),
        b'{"player": {"rating": 3, "user_id": "x"}, "user_id": "u"}': ("u", None, None),
        b'{"rating": {"user_id": "x"}, "watchlist_added": true}': (None, None, True),
        b'{"seal": false, "event": {"rating": 1}, "rating": 2}': (None, 2, None),
    }
    actual = decode_payloads(
        spark, expected, "readable", "user_id", "rating", "watchlist_added"
    )
    assert actual == [(True, *fields) for fields in expected.values()]


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    expected = {
        "2025-06-01T10:00:00.123456": at(1, "10:00:00.123456"),
        "2025-06-01T10:00:00.5": at(1, "10:00:00.500"),
        "2025-06-01T10:00:00.123456789Z": at(1, "10:00:00.123456"),
        "2025-06-01T01:00:00+02:00": at(0, "23:00"),
        "2025-06-01T10:00-0330": at(1, "13:30"),
        "2025-06-01 10:00": at(1, "10:00"),
        "2025-06-01": at(1, "00:00"),
        "20250601T100000": at(1, "10:00"),
        "20250601T1030+02": at(1, "08:30"),
        "2025-06-01T10": at(1, "10:00"),
        "2025-06-01T10:00:00,5": at(1, "10:00:00.500"),
        "2025-0601T10:0000": None,
        "2025-02-30T10:00:00": None,
        "2025-06-01T25:00:00": None,
        "01/06/2025 10:15": None,
        "10:15:00": None,
        "now": None,
        "": None,
    }
    payloads = [json.dumps({"timestamp": text}).encode() for text in expected]
    assert decode_payloads(spark, payloads, "timestamp") == [
        (timestamp,) for timestamp in expected.values()
    ]


def test_encoding_writes_every_field_in_order(spark):
    event = make_event(
        timestamp=at(1, "23:59:59.000001"), platform='é "\n', country="", device=None
    )
    [(value,)] = collect_rows(encode_events(events(spark, event)))
    assert list(json.loads(value).items()) == list(
        (event | {"timestamp": "2025-06-01T23:59:59.000001"}).items()
    )


def test_encode_decode_round_trip(spark, awkward_dir):
    events_df = tables.events(spark, awkward_dir)
    assert_same_frames(decode_events(encode_events(events_df)), events_df)
