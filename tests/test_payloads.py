"""Test JSON parsing against Python's ``json`` module. The corrupted payloads are synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.support import collect_multiset, event, make_message_df, collect_tuples
from visitmart.operators.events import batch_events, parse_stream_events
from visitmart.quality.messages import field_profile, quarantine_messages


def make_corrupted_payloads(value, count=1500):
    """Yield copies of ``value`` as JSON, each with one character deleted or inserted, or one end truncated."""
    rng, text = random.Random(3), json.dumps(value)
    for _ in range(count):
        i = rng.randrange(len(text))
        char = rng.choice("{}[]\",:\\ x0.-'\t")
        yield rng.choice(
            [
                text[:i] + text[i + 1 :],
                text[:i] + char + text[i:],
                text[:i],
                text[i:],
                text + char,
            ]
        )


def loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def test_stream_parsing_accepts_exactly_the_valid_objects(spark):
    payloads = list(make_corrupted_payloads({**event(), "device": {"tags": ["a", 1]}}))
    expected = [
        (offset, integer(value.get("item_price"), 32), value["timestamp"])
        for offset, value in enumerate(map(loads, payloads))
        if isinstance(value, dict) and integer(value.get("timestamp"), 64) is not None
    ]
    parsed = parse_stream_events(
        make_message_df(spark, [text.encode() for text in payloads]), "msg_offset"
    )
    assert (
        sorted(collect_tuples(parsed.select("msg_offset", "item_price", "timestamp")))
        == expected
    )


def test_batch_parsing_accepts_exactly_the_valid_arrays(spark):
    payloads = list(make_corrupted_payloads([event("u1"), event("u2", item_price=7)]))
    batches = [
        value if isinstance(value, list) else [value] for value in map(loads, payloads)
    ]
    valid = [
        record
        for batch in batches
        if all(isinstance(record, dict) for record in batch)
        for record in batch
    ]
    parsed = batch_events(make_message_df(spark, [text.encode() for text in payloads]))
    expected = Counter(
        (record.get("uid"), integer(record.get("item_price"), 32)) for record in valid
    )
    assert collect_multiset(parsed.select("uid", "item_price")) == expected


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    mixed_payload = json.dumps([event("good"), event("bad", item_price="ten")]).encode()
    messages = make_message_df(spark, [mixed_payload, b"\xff\xfe", [None]])
    valid, quarantined = quarantine_messages(messages, str(tmp_path / "out"))
    assert collect_tuples(valid.select("uid")) == [("good",)]
    assert sorted(
        collect_tuples(quarantined.select("msg_offset", "event_no", "reason", "value"))
    ) == [
        (0, 1, "bad_price", mixed_payload),
        (1, None, "malformed", b"\xff\xfe"),
        (2, None, "malformed", b"[null]"),
    ]


@pytest.mark.parametrize(
    ("json_type", "literals"),
    [
        ("integer", ["0", "-0", "-12", "9" * 40]),
        ("fraction", ["1.0", "1e2", "-1E-2", "1e999"]),
        (
            "string",
            [
                '"12"',
                '""',
                '"true"',
                '"null"',
                '"[1]"',
                r'"say \"hi\" \\"',
                '"' + r"\n" * 20_000 + '"',
            ],
        ),
        ("boolean", ["true", "false"]),
        ("null", ["null"]),
        ("array", ["[]", '[{"a": "b"}]']),
        ("object", ["{}", '{"uid": 1, "uid": 2}']),
    ],
)
def test_field_profile_infers_type_from_last_duplicate_key(spark, json_type, literals):
    payloads = [
        f' {{"uid": [0], "\\u0075id" : {literal} }} '.encode() for literal in literals
    ]
    profile = field_profile(
        make_message_df(spark, [*payloads, b'[{"uid": 1}]', b'{"uid": 1'])
    )
    assert collect_tuples(profile) == [("uid", json_type, len(literals), 1.0, True)]


def test_field_profile_counts_exactly_the_valid_objects(spark):
    payloads = list(
        make_corrupted_payloads({"a": 'x"y', "b": [1, {"c": "z"}], "d": 15})
    )
    expected = Counter(
        name
        for value in map(loads, payloads)
        if isinstance(value, dict)
        for name in value
    )
    profile = field_profile(
        make_message_df(spark, [text.encode() for text in payloads])
    )
    assert dict(profile.groupBy("field_name").sum("messages").collect()) == expected
